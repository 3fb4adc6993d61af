"""From raw documents to packed training sequences, stage by stage."""

import functools
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskmetrics.llm.mixing import mix, mixed_texts
from taskmetrics.llm.near_duplicates import near_duplicate_classes
from taskmetrics.llm.packing import pack_documents
from taskmetrics.llm.personal_data import find_personal_data, mask_personal_data
from taskmetrics.llm.toxicity import fit_toxicity, held_out, score_toxicity
from taskmetrics.session import scratch_dir


COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keeps_columns(stage: Callable) -> Callable:
    """Let ``stage`` see the columns of documents alone; any others travel in one
    of their own and come back unchanged, whatever their names."""
    @functools.wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        others = [c for c in docs.columns if c not in COLUMNS]
        known = [c for c in docs.columns if c in COLUMNS]
        packed = docs.select(*known, *([F.struct(*others).alias("_others")] if others else []))
        return stage(spark, packed, sf_dir).select(*[F.col("_others")[c].alias(c) if c in others else c for c in docs.columns])

    return run


@keeps_columns
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents scored below one half."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return score_toxicity(docs, fit_toxicity(docs, labels, ~held_out())).where("score < 0.5").select(docs.columns)


@keeps_columns
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each class of near copies stays, the one with the smallest ``doc_id``.

    Rows are told apart by a key of their own, as a ``doc_id`` may be null or
    repeated; it is written once, so that it stays the same. Texts without words
    are no copies of each other, only whole rows that repeat are.
    """
    worded = F.coalesce(F.col("text").rlike(r"[\p{L}\p{N}_]"), F.lit(False))
    different = docs.where(worded).union(docs.where(~worded).dropDuplicates())
    path = scratch_dir(spark, "rows")
    different.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    classes = near_duplicate_classes(rows.select(F.col("_row").alias("doc_id"), "text")).withColumnRenamed("doc_id", "_row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")).alias("first")
    kept = classes.join(rows.select("_row", "doc_id"), "_row").groupBy("class_id").agg(first).select("first._row")
    return rows.join(kept, "_row", "left_semi").select(docs.columns)


@keeps_columns
def mask_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Personal data replaced by the name of its kind."""
    return mask_personal_data(find_personal_data(docs)).select(docs.columns)


@keeps_columns
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sources brought to their target weights; a text taken twice is there twice."""
    return mixed_texts(mix(docs)).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of 4096, ready for training."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("drop_toxic", drop_toxic),
    ("drop_near_duplicates", drop_near_duplicates),
    ("mask_identifiers", mask_identifiers),
    ("mix_sources", mix_sources),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written before the next reads it."""
    root = scratch_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
