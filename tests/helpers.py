"""Small helpers: build input tables, compare results as multisets."""

from __future__ import annotations

import collections
import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession

from taskmetrics import schemas

UTC = dt.timezone.utc


def ts(day: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    return dt.datetime(2026, 3, day, hour, minute, tzinfo=UTC)


def landings(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Landing-log rows: (landing_id, run_id, requested_id, landed_at, file_name,
    userId, id, title, completed); file_name None means the record's own name."""
    full = [r[:4] + ((r[4] or f"todo_{r[2]}.json"),) + r[5:] for r in rows]
    return spark.createDataFrame(full, schemas.TODO_LANDINGS)


def layer_from_todos(spark: SparkSession, todos: list[tuple]) -> DataFrame:
    """Landing rows for todos given as (id, userId, title, completed)."""
    return landings(spark, [(i, 1, t[0], ts(1), None, t[1], t[0], t[2], t[3])
                            for i, t in enumerate(todos, start=1)])


def user(uid, name, city=None, company=None, snapshot=1, **extra):
    address = None if city is None else {"street": "s", "suite": "1", "city": city,
                                         "zipcode": extra.get("zipcode", "100"),
                                         "geo": {"lat": extra.get("lat", "25.0300"),
                                                 "lng": extra.get("lng", "121.56")}}
    company_struct = None if company is None else {"name": company, "catchPhrase": "c", "bs": "b"}
    return (snapshot, ts(1), uid, name, extra.get("username"), extra.get("email"),
            extra.get("phone"), extra.get("website"), company_struct, address)


def snapshots(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, schemas.USER_SNAPSHOTS)


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(UTC).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, float):
        return "nan" if math.isnan(v) else repr(v)
    if isinstance(v, dict):
        return tuple((k, norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, norm(x)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df: DataFrame) -> collections.Counter:
    return collections.Counter(tuple(norm(r[c]) for c in df.columns) for r in df.collect())


def tuples(df: DataFrame, order: str | None = None) -> list[tuple]:
    if order:
        df = df.orderBy(order)
    return [tuple(r) for r in df.collect()]
