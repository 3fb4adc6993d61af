"""The raw todo layer, rebuilt from the landing log.

Every fetched todo was written as ``todo_<requested_id>.json``; a later write
of the same requested id replaced the file. The landing log holds one row per
write, including temporary and hidden files that never became records, late
rows and repeated rows. The layer is the latest real landing per requested
id, which is a per-key "max by (landed_at, landing_id)": a hash-partitioned
aggregation with a map-side partial step, so a requested id landed many times
is reduced before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskmetrics import schemas

LAYER_COLUMNS = [f.name for f in schemas.RAW_TODO_LAYER.fields]


def is_record_file(file_name: Column, requested_id: Column) -> Column:
    """True for the layer's own file name, ``todo_<requested_id>.json``."""
    return file_name == F.concat(F.lit("todo_"), requested_id.cast("string"), F.lit(".json"))


def latest_per_key(df: DataFrame, key: str, order: list[str], columns: list[str]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` tuple.

    Rows that tie on the whole order tuple must be copies of each other
    (true for a landing id), so repeated rows collapse to one.
    """
    values = [c for c in columns if c != key]
    best = F.max_by(F.struct(*values), F.struct(*order)).alias("_best")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"_best.{c}").alias(c) for c in values])


def _layer_columns(columns: list[str] | None) -> list[str]:
    if columns is None:
        return LAYER_COLUMNS
    wanted = {"requested_id", "landed_at", "landing_id", *columns}
    return [c for c in LAYER_COLUMNS if c in wanted]


def raw_layer_from_landings(landings: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The current raw todo layer: latest landing per requested id.

    ``columns`` limits the payload carried through the shuffle to what the
    caller uses (the key and order columns always come along). Fields inside
    the reduction cannot be pruned by the optimizer, so a caller counting
    owners should not ship every title.
    """
    real = landings.where(is_record_file(F.col("file_name"), F.col("requested_id")))
    return latest_per_key(real, "requested_id", ["landed_at", "landing_id"],
                          _layer_columns(columns))


def raw_layer_as_of(landings: DataFrame, instant: dt.datetime,
                    columns: list[str] | None = None) -> DataFrame:
    """The raw todo layer as it stood at ``instant`` (landings at or before it).

    The time filter is pushed into the Parquet scan.
    """
    return raw_layer_from_landings(landings.where(F.col("landed_at") <= F.lit(instant)), columns)


def payload_id_mismatch(layer: DataFrame) -> DataFrame:
    """Layer rows whose payload id is missing or differs from the requested id."""
    return (layer.where(F.col("id").isNull() | (F.col("id") != F.col("requested_id")))
            .select("requested_id", "id", "landing_id", "run_id"))


def landing_summary_by_run(landings: DataFrame) -> DataFrame:
    """Audit of the landing log per run: distinct landings and requested ids,
    landings that are layer records versus temporary or hidden files,
    repeated log rows, and the first and last landing time.

    The distinct counts are planned as one expanded aggregation keyed by
    (run, value), so a very large run is spread over many tasks.
    """
    record = is_record_file(F.col("file_name"), F.col("requested_id"))
    return landings.groupBy("run_id").agg(
        F.count_distinct("landing_id").alias("landings"),
        F.count_distinct("requested_id").alias("requested_ids"),
        F.count_distinct(F.when(record, F.col("landing_id"))).alias("record_files"),
        F.count_distinct(F.when(~record, F.col("landing_id"))).alias("other_files"),
        (F.count(F.lit(1)) - F.count_distinct("landing_id")).alias("repeated_rows"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"))


# DuckDB cross-checks over the landing log registered as ``todo_records``.
RAW_LAYER_CURRENT_SQL = """
SELECT requested_id, landing_id, run_id, landed_at, userId, id, title, completed
FROM (SELECT DISTINCT * FROM todo_records
      WHERE file_name = 'todo_' || CAST(requested_id AS VARCHAR) || '.json')
QUALIFY row_number() OVER (PARTITION BY requested_id
                           ORDER BY landed_at DESC, landing_id DESC) = 1
"""

RAW_LAYER_AS_OF_SQL = """
SELECT requested_id, landing_id, run_id, landed_at, userId, id, title, completed
FROM (SELECT DISTINCT * FROM todo_records
      WHERE file_name = 'todo_' || CAST(requested_id AS VARCHAR) || '.json'
        AND landed_at <= TIMESTAMPTZ '2026-05-01 00:00:00+00')
QUALIFY row_number() OVER (PARTITION BY requested_id
                           ORDER BY landed_at DESC, landing_id DESC) = 1
"""

PAYLOAD_ID_MISMATCH_SQL = f"""
SELECT requested_id, id, landing_id, run_id
FROM ({RAW_LAYER_CURRENT_SQL}) AS layer
WHERE id IS NULL OR id <> requested_id
"""

LANDING_SUMMARY_BY_RUN_SQL = """
SELECT run_id, count(DISTINCT landing_id) AS landings,
       count(DISTINCT requested_id) AS requested_ids,
       count(DISTINCT CASE WHEN file_name = 'todo_' || CAST(requested_id AS VARCHAR) || '.json'
                           THEN landing_id END) AS record_files,
       count(DISTINCT CASE WHEN NOT (file_name = 'todo_' || CAST(requested_id AS VARCHAR)
                                     || '.json') THEN landing_id END) AS other_files,
       count(*) - count(DISTINCT landing_id) AS repeated_rows,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM todo_records GROUP BY run_id
"""
