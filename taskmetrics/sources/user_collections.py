"""Raw users snapshots from the bodies of the users collection endpoint."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taskmetrics import schemas
from taskmetrics.functions import json_checks

JSON_TYPES = {T.LongType(): "BIGINT", T.StringType(): "STRING"}


def _fits(value: Column, schema: T.StructType) -> Column:
    """True when each field of a JSON object is missing, null or of its declared type."""
    ok = F.lit(True)
    for f in schema.fields:
        inner = json_checks.field(value, f.name)
        kind = json_checks.json_type(inner)
        if isinstance(f.dataType, T.StructType):
            right = json_checks.is_object_type(kind) & _fits(inner, f.dataType)
        else:
            right = kind == JSON_TYPES[f.dataType]
        ok = ok & (kind.isNull() | (kind == "VOID") | right)
    return ok


def _typed(value: Column, schema: T.StructType) -> list[Column]:
    """The declared fields of a JSON object; a missing or null object is a null struct."""
    out = []
    for f in schema.fields:
        if isinstance(f.dataType, T.StructType):
            inner = json_checks.field(value, f.name)
            present = json_checks.is_object_type(json_checks.json_type(inner))
            out.append(F.when(present, F.struct(*_typed(inner, f.dataType))).alias(f.name))
        else:
            out.append(F.try_variant_get(value, f"$.{f.name}", f.dataType.simpleString()).alias(f.name))
    return out


def collection_elements(outcomes: DataFrame) -> DataFrame:
    """``(fetch_id, position, element, fits)`` per element of each fetched array.

    ``outcomes`` holds one row per fetch; failed fetches and bodies that are no
    array give nothing. ``fits`` tells whether the element is a user record.
    """
    arrays = outcomes.where("outcome = 'success'").select(
        "fetch_id", F.posexplode(F.try_variant_get(json_checks.parse(F.col("body")), "$", "array<variant>")).alias("at", "element"))
    is_user = json_checks.is_object_type(json_checks.json_type(F.col("element")))
    return arrays.select("fetch_id", (F.col("at") + 1).cast("long").alias("position"), "element",
                         F.coalesce(is_user & _fits(F.col("element"), schemas.USER_RECORD), F.lit(False)).alias("fits"))


def _append_new(rows: DataFrame, path: str) -> None:
    """Append the rows of fetches that ``path`` does not hold yet."""
    try:
        held = rows.sparkSession.read.schema("fetch_id long").parquet(path).distinct()
        rows = rows.join(held, "fetch_id", "left_anti").select(rows.columns)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    rows.write.mode("append").parquet(path)


def land_users_collections(outcomes: DataFrame, root: str) -> DataFrame:
    """Write the users of every fetched collection to ``<root>/users`` and the
    malformed elements, as JSON text, to ``<root>/quarantine``; returns the users.

    Both are appended to, so a failed or empty fetch leaves earlier users in place,
    and a fetch that has landed before is not landed again.
    """
    elements = collection_elements(outcomes).checkpoint()
    users = elements.where("fits").select("fetch_id", "position", *_typed(F.col("element"), schemas.USER_RECORD))
    _append_new(users, f"{root}/users")
    _append_new(elements.where("NOT fits").select("fetch_id", "position", F.to_json("element").alias("element")),
                f"{root}/quarantine")
    return outcomes.sparkSession.read.schema(users.schema).parquet(f"{root}/users")
