"""Personal data in texts: fixed forms, and identifiers found by the words around them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A match starts where its run of characters starts or where the last match
# ended; so long runs are read once. Possessive loops don't use the stack.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
# A word that may be an identifier: six or more characters, among them a digit,
# after white space, a bracket, a quote or a sign such as "=".
TOKEN = r"(?<![^\s(\[{<\"'=#])(?=[^\s=]{0,40}[0-9])[A-Za-z0-9+@._%:/-]{6,64}(?=[,;.!?)\]}>\"']{0,3}(?:\s|\z))"
SPANS = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"


def _luhn(digits: Column) -> Column:
    """True when every second digit from the right, doubled, completes a sum of tens."""
    places = F.sequence(F.lit(1), F.length(digits))
    def value(i: Column) -> Column:
        d = F.substring(F.reverse(digits), i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0))
    return F.aggregate(places, F.lit(0), lambda a, i: a + value(i)) % 10 == 0


def _valid(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return found.rlike(rf"^{BYTE}\.{BYTE}\.{BYTE}\.{BYTE}$")
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """All matches as ``array<struct<start,rank,end,kind,value>>``, in code points.

    Splitting at the matches gives the texts between them; lengths then add up
    to the positions.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("value"))
    rank = [*PATTERNS, "id"].index(kind)
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def add(state: Column, step: Column) -> Column:
        begin = state["at"] + F.length(step["gap"])
        end = begin + F.coalesce(F.length(step["value"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), step["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    spans = F.aggregate(F.slice(steps, F.lit(1), F.size(found)), start, add)["spans"]
    return F.when(text.rlike(pattern), F.filter(spans, lambda s: _valid(kind, s["value"]))).otherwise(start["spans"])


def _overlaps(spans: Column, one: Column) -> Column:
    return F.exists(spans, lambda s: (s["start"] < one["end"]) & (one["start"] < s["end"]))


def _contexts(found: DataFrame) -> DataFrame:
    """Base spans (seeds) and identifier-like words with the lexical patterns they stand in.

    The patterns are the word before, the word after and both together. The
    shape of a span (digits as 9, letters as a) is the instance it supports.
    """
    words = F.filter(_matches(F.col("text"), "id", TOKEN), lambda w: ~_overlaps(F.col("base"), w))
    spans = found.select("_row", "text", "base", F.explode(F.concat("base", words)).alias("span"))
    before = F.regexp_extract(F.substring("text", F.greatest(F.col("span.start") - 40, F.lit(0)) + 1, F.least(F.col("span.start"), F.lit(40))),
                              r"""(\S+(?:\s+[(\[{<"']+)?)\s*$""", 1)
    after = F.regexp_extract(F.substring(F.col("text"), F.col("span.end") + 1, F.lit(40)), r"^\S?\s*(\S+)", 1)
    shape = F.regexp_replace(F.regexp_replace("span.value", "[0-9]", "9"), r"\p{L}+", "a")
    patterns = F.array(F.concat(F.lower(before), F.lit(" _")), F.concat(F.lit("_ "), F.lower(after)), F.concat(F.lower(before), F.lit(" _ "), F.lower(after)))
    return spans.select("_row", "span", shape.alias("shape"), (F.col("span.kind") != "id").alias("seed"), patterns.alias("patterns"))


def find_personal_data(docs: DataFrame, rounds: int = 2, confidence: float = 0.6, support: int = 5) -> DataFrame:
    """``docs`` with ``base`` and ``spans``, arrays of ``struct<start,rank,end,kind,value>``,
    sorted by start, then kind.

    ``base`` holds e-mail addresses, IP addresses, card and phone numbers by
    their fixed forms. They seed a search for other identifiers: each
    identifier-like word, and each base span, links the shape of its characters
    with the words around it. Shapes and patterns score each other in ``rounds``: a pattern
    by the mean score of the words it surrounds, a shape by the mean of its
    words' patterns, seeds counting 1; ``support`` doubtful words are added to
    each mean, so rare ones stay low. A word that is no seed is reported as
    kind ``id`` when its shape and its best pattern both reach ``confidence``.

    A null or empty text has no spans. Rows keep their number and repeats.
    ``base`` and ``spans`` replace columns of these names; others stay.
    """
    text = F.coalesce("text", F.lit(""))
    base = F.array_sort(F.concat(*[_matches(text, k, p) for k, p in PATTERNS.items()]))
    found = docs.withColumn("base", base).withColumn("_row", F.xxhash64("doc_id", text))
    words = _contexts(found.where(F.col("text").rlike("[0-9@]"))).checkpoint()
    links = words.select("shape", "seed", F.explode("patterns").alias("pattern"))
    # One row for each pair of pattern and shape, however often it occurs.
    graph = links.groupBy("pattern", "shape").agg(F.count("*").alias("n"), F.count_if("seed").alias("seeds"))
    shapes = graph.groupBy("shape").agg((F.sum("seeds") / (F.sum("n") + support)).alias("shape_score"))
    for _ in range(rounds):
        value = F.col("seeds") + (F.col("n") - F.col("seeds")) * F.col("shape_score")
        patterns = graph.join(shapes, "shape").groupBy("pattern").agg((F.sum(value) / (F.sum("n") + support)).alias("pattern_score"))
        value = F.col("seeds") + (F.col("n") - F.col("seeds")) * F.col("pattern_score")
        shapes = graph.join(patterns, "pattern").groupBy("shape").agg((F.sum(value) / (F.sum("n") + support)).alias("shape_score"))
    good = patterns.where(F.col("pattern_score") >= confidence)
    new = (words.where(~F.col("seed")).join(shapes.where(F.col("shape_score") >= confidence), "shape")
           .withColumn("pattern", F.explode("patterns")).join(good, "pattern")
           .groupBy("_row").agg(F.collect_set("span").alias("_new")))
    spans = F.array_sort(F.concat("base", F.coalesce("_new", F.array().cast(SPANS))))
    return found.join(new, "_row", "left").withColumn("spans", spans).drop("_row", "_new")


def mask_personal_data(found: DataFrame) -> DataFrame:
    """``text`` with each span replaced by its kind, such as ``<email>``; spans that
    overlap become one mask, named for the first. ``n_chars`` follows."""
    def add(state: Column, s: Column) -> Column:
        fresh = s["start"] >= state["at"]
        piece = F.concat(F.substring(F.col("text"), state["at"] + 1, s["start"] - state["at"]), F.lit("<"), s["kind"], F.lit(">"))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.when(fresh, F.concat(state["out"], piece)).otherwise(state["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    masked = F.aggregate("spans", start, add, lambda s: F.concat(s["out"], F.substring(F.col("text"), s["at"] + 1, F.length("text"))))
    text = F.when(F.size("spans") > 0, masked).otherwise(F.col("text"))
    return found.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).drop("base", "spans")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data, counted by kind."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))

    def joined(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, PATTERNS), F.sha2(joined("base"), 256).alias("base_sha256"), joined("spans").alias("spans"))
