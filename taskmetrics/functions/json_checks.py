"""JSON checks on response bodies, evaluated JVM-side through VARIANT.

``try_parse_json`` gives a VARIANT or null for text that is not JSON, and
``schema_of_variant`` names the JSON type of a value exactly (an integer is
BIGINT, a quoted number is STRING), which is what the record schema checks.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from taskmetrics import schemas

# JSON types accepted for each field of a todo record. A missing key gives
# SQL null and an explicit JSON null gives VOID; both load as null.
TODO_FIELD_TYPES = {
    "userId": "BIGINT",
    "id": "BIGINT",
    "title": "STRING",
    "completed": "BOOLEAN",
}


END_OF_BODY = "end of body"


def parse(body: Column) -> Column:
    """The body as a VARIANT, or null when it is not exactly one valid JSON value.

    Spark's parser stops after the first value. So the body is read as the
    first element of an array that must go on with a marker and then end: text
    after the value, or a second value, breaks that. Repeated keys are valid
    JSON (the last one counts), which the session has to allow.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    array = F.try_parse_json(F.concat(F.lit("["), body, F.lit(f',"{END_OF_BODY}"]')))

    def first(value: Column) -> Column:
        alone = ((F.try_variant_get(value, "$[1]", "string") == END_OF_BODY)
                 & F.try_variant_get(value, "$[2]", "variant").isNull())
        return F.when(alone, F.try_variant_get(value, "$[0]", "variant"))

    # The function over a one-element list names the parsed text, so it is parsed once.
    return F.transform(F.array(array), first)[0]


def is_json(body: Column) -> Column:
    return parse(body).isNotNull()


def json_type(value: Column) -> Column:
    """Type name of a VARIANT: OBJECT<...>, ARRAY<...>, BIGINT, STRING, VOID..."""
    return F.schema_of_variant(value)


def is_object_type(kind: Column) -> Column:
    """True for the type name of a JSON object (``kind`` from ``json_type``)."""
    return kind.startswith("OBJECT<")


def is_empty_object_type(kind: Column) -> Column:
    return kind == F.lit("OBJECT<>")


def field(value: Column, name: str) -> Column:
    return F.try_variant_get(value, f"$.{name}", "variant")


def field_type_ok(value: Column, name: str) -> Column:
    """True when the field is missing, JSON null, or of its declared JSON type."""
    kind = json_type(field(value, name))
    return kind.isNull() | kind.isin("VOID", TODO_FIELD_TYPES[name])


def todo_types_ok(value: Column) -> Column:
    ok = None
    for name in TODO_FIELD_TYPES:
        cond = field_type_ok(value, name)
        ok = cond if ok is None else ok & cond
    return ok


def todo_fields(value: Column) -> list[Column]:
    """The typed record fields of a parsed todo object."""
    return [F.try_variant_get(value, f"$.{f.name}", f.dataType.simpleString()).alias(f.name)
            for f in schemas.TODO_RECORD.fields]
