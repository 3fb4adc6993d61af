"""Conversations brought back to alternating turns by their cheapest edits."""

import heapq
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\f\r"
KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED = 3
# What may follow: a conversation is empty, or an optional system turn before
# pairs of user and assistant. Each state names the turns it may go on with.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: {"u": USER, "s": SYSTEM}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
COMPLETE = (START, ASSISTANT)
ROLES = {"u": "user", "a": "assistant"}
BLOCK = 256

Node = tuple[int, int]


class EditLattice:
    """All ways to edit a row of turns, as edges between (turns read, state).

    A turn is one letter: the initial of its role (``o`` for any other role),
    in upper case if its text is cut off, or ``x`` if it has to go.
    """

    def __init__(self, turns: str):
        self.size = len(turns)
        self.edges: dict[Node, list[tuple[int, str, Node]]] = {}
        self.back: dict[Node, list[tuple[int, str, Node]]] = {(i, q): [] for i in range(self.size + 1) for q in NEXT}
        for node in self.back:
            self.edges[node] = list(self._edits(turns, *node))
        for node, edits in self.edges.items():
            for cost, edit, after in edits:
                self.back[after].append((cost, edit, node))

    def _edits(self, turns: str, i: int, state: int) -> Iterable[tuple[int, str, Node]]:
        role = "a" if state == USER else "u"
        yield COST[INSERT], INSERT, (i, NEXT[state][role])
        if i < self.size:
            yield COST[DELETE], DELETE, (i + 1, state)
            if turns[i] != "x":
                extra = TRUNCATED * turns[i].isupper()
                yield COST[REROLE] + extra, REROLE, (i + 1, NEXT[state][role])
                if turns[i].lower() in NEXT[state]:
                    yield COST[KEEP] + extra, KEEP, (i + 1, NEXT[state][turns[i].lower()])

    def cheapest(self, start: int, ends: Iterable[int]) -> tuple[int, str] | None:
        """Cost and edits of the cheapest way from ``start`` to one of ``ends``;
        among equal costs the edits that sort first.

        Two heaps search from both sides. They stop once no way through what is
        still open can be as cheap as the best one found, so every crossing of
        that cost is known. Free edits only lead on to the next turn; within one
        cost, turns are therefore taken in order, which settles each node with
        its least edits.
        """
        found = [{(0, start): (0, "")}, {(self.size, q): (0, "") for q in ends}]
        heaps = [[(0, i * sign, (i, q), "") for i, q in side] for side, sign in zip(found, (1, -1))]
        for heap in heaps:
            heapq.heapify(heap)
        best = min((c for n, (c, _) in found[0].items() if n in found[1]), default=None)
        while heaps[0] and heaps[1] and (best is None or heaps[0][0][0] + heaps[1][0][0] <= best):
            side = int(heaps[1][0][0] < heaps[0][0][0])
            cost, _, node, edits = heapq.heappop(heaps[side])
            if found[side][node] != (cost, edits):
                continue
            for more, edit, after in (self.back if side else self.edges)[node]:
                label = (cost + more, edit + edits if side else edits + edit)
                if after not in found[side] or label < found[side][after]:
                    found[side][after] = label
                    heapq.heappush(heaps[side], (label[0], -after[0] if side else after[0], after, label[1]))
                    if after in found[1 - side]:
                        total = label[0] + found[1 - side][after][0]
                        best = total if best is None else min(best, total)
        return min(((c + found[1][n][0], e + found[1][n][1]) for n, (c, e) in found[0].items() if n in found[1]), default=None)


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and edits that repair a whole conversation, given as for ``EditLattice``.

    Long conversations are searched in blocks of turns: for each state at the
    end of a block only the cheapest edits so far go on.
    """
    reached = {START: (0, "")}
    for begin in range(0, max(1, len(turns)), BLOCK):
        lattice, last = EditLattice(turns[begin:begin + BLOCK]), begin + BLOCK >= len(turns)
        ahead: dict[int, tuple[int, str]] = {}
        for start, (cost, edits) in reached.items():
            for ends in [COMPLETE] if last else [(q,) for q in NEXT]:
                way = lattice.cheapest(start, ends)
                if way:
                    label = (cost + way[0], edits + way[1])
                    ahead[ends[0]] = min(label, ahead.get(ends[0], label))
        reached = ahead
    return reached[START]


def repaired_steps(turns: str, edits: str) -> list[tuple[int | None, str | None]]:
    """The turns that ``edits`` leave: the number of each turn kept (from 1; none
    if inserted) and its new role (none if it keeps its own)."""
    steps, i, state = [], 0, START
    for edit in edits:
        i += edit != INSERT
        if edit == DELETE:
            continue
        role = turns[i - 1].lower() if edit == KEEP else "a" if state == USER else "u"
        state = NEXT[state][role]
        steps.append((None if edit == INSERT else i, None if edit == KEEP else ROLES[role]))
    return steps


def _marked(turns: DataFrame) -> DataFrame:
    """Turns in order with their first fault; one shuffle serves both windows."""
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]).repartition("conv_id")
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))) > 1
    ordered = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text", "again")
    end = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    fault = F.when(end == "", "blank").when(F.col("again"), "duplicate").when(~end.isin(*".!?"), "truncated")
    initial = F.substring("role", 1, 1)
    before = F.lag(initial).over(ordered)
    return rows.withColumn("again", again).select(
        "conv_id", "turn", "role", "text", F.row_number().over(ordered).alias("position"), fault.alias("fault"),
        (before.isNotNull() & ~F.concat(before, initial).isin("su", "ua", "au")).alias("illegal"),
        F.coalesce(F.col("turn") != F.lag("turn").over(ordered), F.col("turn").isNotNull()).alias("new_turn"))


def _letter() -> Column:
    initial = F.substring("role", 1, 1)
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    return F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter)


def _repair(turns: pd.Series) -> pd.DataFrame:
    known = {t: cheapest_edits(t) for t in turns.unique()}
    return pd.DataFrame([(*known[t], [{"position": p, "role": r} for p, r in repaired_steps(t, known[t][1])]) for t in turns],
                        columns=["cost", "audit", "steps"])


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Faults and cheapest edits of each conversation, and its repaired turns.

    ``turns`` has ``conv_id, turn, role, text``; other columns are left out.
    Turns are taken by ``turn``, nulls first, ties by role and text. Null roles
    and texts count as one space. A repeated row is a duplicate turn.

    The first table has one row per ``conv_id`` (null is one conversation too):
    ``gaps`` in the turn numbers, ``blank``, ``duplicate`` and ``truncated``
    turns, ``illegal`` neighbours, and the ``cost`` and ``audit`` of the edits
    (K keep, R new role, D delete, I insert). The second one has the repaired
    turns: ``conv_id, step, role, text``. An empty table gives two empty ones.

    Only one letter per turn is gathered for the search; texts stay rows, which
    are joined with their edits by conversation and position.
    """
    marked = _marked(turns)
    letters = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("position", _letter().alias("letter")))), lambda t: t["letter"]), "")
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).cast("long")
    found = marked.groupBy("conv_id").agg(
        gaps.alias("gaps"), *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        F.count_if("illegal").alias("illegal"), letters.alias("letters"))
    repair = F.pandas_udf("cost long, audit string, steps array<struct<position:int,role:string>>")(_repair)
    repaired = found.withColumn("repair", repair("letters")).select("*", "repair.*").drop("letters", "repair").checkpoint()
    steps = repaired.select(F.col("conv_id").alias("of"), F.posexplode("steps").alias("step", "to")).select("of", "step", "to.*")
    own = marked.select("conv_id", "position", F.col("role").alias("own_role"), "text")
    edited = steps.join(own, steps["of"].eqNullSafe(own["conv_id"]) & (steps["position"] == own["position"]), "left")
    return repaired.drop("steps"), edited.select(
        F.col("of").alias("conv_id"), "step", F.coalesce("role", "own_role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
