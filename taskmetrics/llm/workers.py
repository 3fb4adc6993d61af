"""Memory of Python workers, which stay for later tasks."""

import functools
import gc
from collections.abc import Callable, Iterator

import pyarrow as pa


def frees_memory(*forget: Callable[[], None]) -> Callable:
    """Once a task's batches are done, call ``forget`` and give unused memory back.

    What a worker keeps counts against its executor through all later stages.
    """
    def decorate(run: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
        @functools.wraps(run)
        def whole(batches: Iterator) -> Iterator:
            try:
                yield from run(batches)
            finally:
                for call in forget:
                    call()
                gc.collect()  # functions that call themselves hold on to their tables
                pa.default_memory_pool().release_unused()
        return whole
    return decorate
