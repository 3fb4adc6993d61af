"""The endpoints as Spark data sources: ``spark.read.format("todo_endpoint")``.

Register a source once per session, then read responses like any other table::

    spark.dataSource.register(TodoEndpoint)
    attempts = (spark.read.format("todo_endpoint")
                .options(url="https://api.example.test", startId=1, endId=200, concurrency=5).load())

Every read sends the requests again, so write the rows before using them twice.
Rows are those of ``http_fetch``: one per attempt, retries included.
"""

from __future__ import annotations

import time
from collections.abc import Iterator

from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from taskmetrics import schemas
from taskmetrics.sources.http_fetch import request_with_retry, urllib_transport


class IdRange(InputPartition):
    """The ids from ``first`` to ``last``, asked for by one task, one at a time."""

    def __init__(self, first: int, last: int):
        self.first, self.last = first, last


class TodoEndpoint(DataSource):
    """``GET <url>/todos/<id>`` for every id from ``startId`` to ``endId``.

    Options: ``url``, ``startId``, ``endId``, ``runId`` (0), ``concurrency`` (5: ranges,
    so requests at a time), ``maxRetries`` (3), ``retryDelaySeconds`` (1). A subclass may
    bring another ``transport`` or ``sleep``.
    """

    transport = staticmethod(urllib_transport)
    sleep = staticmethod(time.sleep)

    @classmethod
    def name(cls) -> str:
        return "todo_endpoint"

    def schema(self) -> T.StructType:
        return schemas.FETCH_ATTEMPTS

    def reader(self, schema: T.StructType) -> DataSourceReader:
        return TodoReader(self)


class EndpointReader(DataSourceReader):
    def __init__(self, source: DataSource):
        options = source.options
        if not options.get("url"):
            raise ValueError("option url is missing")
        self.url = options["url"].rstrip("/")
        self.retries, self.delay = int(options.get("maxRetries", 3)), float(options.get("retryDelaySeconds", 1))
        if self.retries < 1:
            raise ValueError("maxRetries must be at least 1")
        self.transport, self.sleep, self.options = source.transport, source.sleep, options

    def attempts(self, path: str) -> list[tuple]:
        return request_with_retry(f"{self.url}/{path}", self.retries, self.delay, self.transport, self.sleep)


class TodoReader(EndpointReader):
    def partitions(self) -> list[IdRange]:
        start, end, tasks = (int(self.options.get(k, d)) for k, d in [("startId", 1), ("endId", 0), ("concurrency", 5)])
        if start > end or tasks < 1:
            raise ValueError("startId must not exceed endId, and concurrency must be at least 1")
        tasks = min(tasks, end - start + 1)
        cuts = [start + (end - start + 1) * i // tasks for i in range(tasks + 1)]
        return [IdRange(a, b - 1) for a, b in zip(cuts, cuts[1:])]

    def read(self, partition: IdRange) -> Iterator[tuple]:
        run = int(self.options.get("runId", 0))
        for todo in range(partition.first, partition.last + 1):
            for attempt in self.attempts(f"todos/{todo}"):
                yield (run, todo, *attempt)


class UsersEndpoint(TodoEndpoint):
    """``GET <url>/users``, the whole collection in one request. Options: ``url``,
    ``fetchId`` (0), ``maxRetries``, ``retryDelaySeconds``."""

    @classmethod
    def name(cls) -> str:
        return "users_endpoint"

    def schema(self) -> T.StructType:
        return T.StructType([T.StructField("fetch_id", T.LongType()), *schemas.FETCH_ATTEMPTS.fields[2:]])

    def reader(self, schema: T.StructType) -> DataSourceReader:
        return UsersReader(self)


class UsersReader(EndpointReader):
    def read(self, partition: InputPartition) -> Iterator[tuple]:
        for attempt in self.attempts("users"):
            yield (int(self.options.get("fetchId", 0)), *attempt)
