"""Keeping the raw todo layer (and the reports over it) current from a
stream of landing-log files.

Two streaming jobs read the same landing files:

* ``start_layer_stream`` keeps the latest landing per requested id as a
  streaming aggregation (``max_by`` over landed time and landing id) whose
  state lives in the checkpoint. Each micro-batch's updated keys are written
  to a folder named after the batch id, overwritten if the batch is replayed
  after a failure, so the output is idempotent. The layer is the latest row
  per requested id over those folders (``read_layer``).
* ``start_owner_delta_stream`` tracks the current record of every requested
  id by the same aggregation, with only the columns that count. Each
  micro-batch retracts the counts of the records it replaces from their old
  owners and adds those of the new ones, summed per owner. Summing the
  deltas per owner gives exact per-owner counts at any point, and a done
  flag flipped by a refetch moves between counts instead of counting twice.

Copies of a landing and late landings older than the current record change
nothing in either job, so results do not depend on batch boundaries or
restart points.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from taskmetrics import schemas
from taskmetrics.operators import clean, reports
from taskmetrics.sources.raw_todos import LAYER_COLUMNS, is_record_file, latest_per_key
from taskmetrics.streaming.start import start_with_state

BATCH_COLUMN = "batch_id"


def landing_stream(spark: SparkSession, source_dir: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing-log files of ``source_dir`` as a stream, in arrival order."""
    reader = spark.readStream.schema(schemas.TODO_LANDINGS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _idempotent_sink(out_dir: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = transform(batch) if transform else batch
        rows.write.mode("overwrite").parquet(f"{out_dir}/{BATCH_COLUMN}={batch_id}")
    return write


def start_layer_stream(landings: DataFrame, out_dir: str, checkpoint: str,
                       available_now: bool = True, state_parts: int | None = None) -> StreamingQuery:
    """Start the job that keeps the latest landing per requested id."""
    real = landings.where(is_record_file(F.col("file_name"), F.col("requested_id")))
    values = [c for c in LAYER_COLUMNS if c != "requested_id"]
    latest = (real.groupBy("requested_id")
              .agg(F.max_by(F.struct(*values), F.struct("landed_at", "landing_id")).alias("_best"))
              .select("requested_id", *[F.col(f"_best.{c}").alias(c) for c in values]))
    writer = (latest.writeStream.outputMode("update")
              .foreachBatch(_idempotent_sink(out_dir))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return start_with_state(landings.sparkSession, writer, state_parts)


def read_layer(spark: SparkSession, out_dir: str) -> DataFrame:
    """The raw layer as the stream has built it so far."""
    schema = T.StructType(schemas.RAW_TODO_LAYER.fields)
    updates = spark.read.schema(schema).parquet(out_dir)
    return latest_per_key(updates, "requested_id", ["landed_at", "landing_id"], LAYER_COLUMNS)


def read_clean_todos(spark: SparkSession, out_dir: str) -> DataFrame:
    """The cleaned todos of the streamed layer, keyed by requested id."""
    return clean.clean_todos(read_layer(spark, out_dir), keep_requested_id=True)


# ---- per-owner deltas -------------------------------------------------------

DELTAS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("rows", T.LongType()),
    T.StructField("total_todos", T.LongType()),
    T.StructField("completed_todos", T.LongType()),
])

# Current record of a requested id: its order key and what it counts.
RECORDS = "requested_id long, landed_at timestamp, landing_id long, user_id long, has_id boolean, done boolean"


def _contributions(records: DataFrame, sign: int) -> DataFrame:
    return records.select("user_id", F.lit(sign).cast("long").alias("rows"),
                          (F.col("has_id").cast("long") * sign).alias("total_todos"),
                          (F.col("done").cast("long") * sign).alias("completed_todos"))


def _write_owner_deltas(out_dir: str) -> Callable[[DataFrame, int], None]:
    """Store a batch's current records, then what they change per owner against the
    records of earlier batches. A batch that is replayed writes the same again."""
    records = f"{out_dir}/_records"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, folder = batch.sparkSession, f"{records}/{BATCH_COLUMN}={batch_id}"
        batch.write.mode("overwrite").parquet(folder)
        current = spark.read.schema(RECORDS).parquet(folder)
        earlier = spark.read.schema(f"{RECORDS}, {BATCH_COLUMN} long").parquet(records).where(F.col(BATCH_COLUMN) < batch_id)
        replaced = latest_per_key(earlier.join(current.select("requested_id"), "requested_id", "left_semi"),
                                  "requested_id", ["landed_at", "landing_id"], current.columns)
        counts = [F.sum(c).alias(c) for c in DELTAS.names[1:]]
        (_contributions(current, 1).union(_contributions(replaced, -1)).groupBy("user_id").agg(*counts)
         .write.mode("overwrite").parquet(f"{out_dir}/{BATCH_COLUMN}={batch_id}"))
    return write


def start_owner_delta_stream(landings: DataFrame, out_dir: str, checkpoint: str,
                             available_now: bool = True, state_parts: int | None = None) -> StreamingQuery:
    """Start the job emitting per-owner count deltas of record replacements."""
    real = landings.where(is_record_file(F.col("file_name"), F.col("requested_id")))
    counted = F.struct("landed_at", "landing_id", F.col("userId").alias("user_id"), F.col("id").isNotNull().alias("has_id"),
                       F.coalesce("completed", F.lit(False)).alias("done"))
    current = (real.groupBy("requested_id").agg(F.max_by(counted, F.struct("landed_at", "landing_id")).alias("_best"))
               .select("requested_id", "_best.*"))
    writer = (current.writeStream.outputMode("update")
              .foreachBatch(_write_owner_deltas(out_dir))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return start_with_state(landings.sparkSession, writer, state_parts)


def read_owner_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current counts per owner id: the sum of all deltas emitted so far."""
    deltas = spark.read.schema(DELTAS).parquet(out_dir)
    return (deltas.groupBy("user_id")
            .agg(*[F.sum(c).alias(c) for c in ["rows", "total_todos", "completed_todos"]])
            .where(F.col("rows") > 0))


def streamed_report(spark: SparkSession, out_dir: str, users: DataFrame,
                    report: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """A batch report function applied to the stream's current owner counts."""
    return report(reports.rollup_from_counts(read_owner_counts(spark, out_dir), users))


REPORTS = {
    "todo_count_by_user": reports.todo_count_by_user,
    "completion_rate_by_user": reports.completion_rate_by_user,
    "summary_report": reports.summary_report,
}
