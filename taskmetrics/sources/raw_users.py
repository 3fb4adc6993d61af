"""The raw users set: whole snapshots of the users collection.

A new non-empty snapshot replaces the previous set as a whole, so the set in
force is the greatest snapshot id that has rows (or, at a past instant, the
greatest one fetched by then). The snapshot id is found by a scalar subquery
(a one-row aggregate), which Spark evaluates first and then pushes into the
scan as a plain filter value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taskmetrics import schemas


def raw_snapshot_replace(snapshots: DataFrame) -> DataFrame:
    """All rows of the latest snapshot, unchanged; nothing when there is none."""
    latest = snapshots.select(F.max("snapshot_id")).scalar()
    return snapshots.where(F.col("snapshot_id") == latest)


def snapshot_as_of(snapshots: DataFrame, instant: dt.datetime) -> DataFrame:
    """The users set in force at ``instant``: latest snapshot fetched by then."""
    fetched = snapshots.where(F.col("fetched_at") <= F.lit(instant))
    latest = fetched.select(F.max("snapshot_id")).scalar()
    return fetched.where(F.col("snapshot_id") == latest)


def duplicate_user_keys_by_snapshot(snapshots: DataFrame) -> DataFrame:
    """Per snapshot, every user id held by more than one element.

    ``copies`` counts the elements, ``versions`` the distinct element contents
    (nested fields included), so exact copies give one version.
    """
    content = F.struct(*snapshots.columns)
    return (snapshots.groupBy("snapshot_id", "id")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct(content).alias("versions"))
            .where(F.col("copies") > 1))


FIELDS = [f.name for f in schemas.USER_RECORD.fields if f.name != "id"]


def users_snapshot_changes(snapshots: DataFrame) -> DataFrame:
    """What each snapshot changed against the one before it, per user id.

    Both are compared as multisets: rows with equal content are counted first,
    so copies and a much-repeated id are reduced before anything is gathered,
    and only contents whose counts differ go on. ``changed_fields`` names the
    fields whose set of values differs; a change of copies alone names none.
    """
    order = Window.orderBy("snapshot_id")
    # One row per snapshot, so the window over all of them is small.
    pairs = snapshots.select("snapshot_id").distinct().withColumn("later", F.lead("snapshot_id").over(order)).withColumn(
        "is_first", F.lag("snapshot_id").over(order).isNull())
    sides = F.array(F.when(~F.col("is_first"), F.struct(F.col("snapshot_id").alias("at"), F.lit(1).alias("new"))),
                    F.when(F.col("later").isNotNull(), F.struct(F.col("later").alias("at"), F.lit(0).alias("new"))))
    counted = (snapshots.join(F.broadcast(pairs), "snapshot_id")
               .select("id", F.struct(*FIELDS).alias("content"), F.explode(F.array_compact(sides)).alias("side"))
               .groupBy("side.at", "id", "content")
               .agg(F.count_if(F.col("side.new") == 0).alias("old"), F.count_if(F.col("side.new") == 1).alias("new")))
    totals = counted.groupBy("at", "id").agg(F.sum("old").alias("old_rows"), F.sum("new").alias("new_rows"),
                                             F.bool_or(F.col("old") != F.col("new")).alias("differs")).where("differs")
    # A value is on one side only where no content with it is on the other.
    whole = {"ignoreNullFields": "false"}  # a null struct is not a struct of nulls
    fields = F.array(*[F.struct(F.lit(i).alias("place"), F.to_json(F.struct(F.col("content")[name].alias("v")), whole).alias("value"))
                       for i, name in enumerate(FIELDS)])
    changed = (counted.select("at", "id", "old", "new", F.explode(fields).alias("field")).groupBy("at", "id", "field")
               .agg(F.sum("old").alias("old"), F.sum("new").alias("new")).where("(old = 0) != (new = 0)")
               .groupBy("at", "id").agg(F.array_sort(F.collect_set("field.place")).alias("places")))
    names = F.transform(F.coalesce("places", F.array().cast("array<int>")), lambda i: F.get(F.array(*map(F.lit, FIELDS)), i))
    change = F.when(F.col("old_rows") == 0, "added").when(F.col("new_rows") == 0, "removed").otherwise("changed")
    same = (totals["at"] == changed["at"]) & totals["id"].eqNullSafe(changed["id"])
    return totals.join(changed, same, "left").select(
        totals["at"].alias("snapshot_id"), totals["id"], change.alias("change"), "old_rows", "new_rows",
        F.when(change == "changed", names).alias("changed_fields"))


RAW_SNAPSHOT_REPLACE_SQL = """
SELECT * FROM user_records
WHERE snapshot_id = (SELECT max(snapshot_id) FROM user_records)
"""

SNAPSHOT_AS_OF_SQL = """
SELECT * FROM user_records
WHERE snapshot_id = (SELECT max(snapshot_id) FROM user_records
                     WHERE fetched_at <= TIMESTAMPTZ '2026-05-01 00:00:00+00')
"""

DUPLICATE_USER_KEYS_BY_SNAPSHOT_SQL = """
SELECT snapshot_id, id, count(*) AS copies,
       count(DISTINCT (fetched_at, name, username, email, phone, website, company, address))
         AS versions
FROM user_records
GROUP BY snapshot_id, id
HAVING count(*) > 1
"""

USERS_SNAPSHOT_CHANGES_SQL = """
WITH users AS (
  SELECT snapshot_id, id, count(*) AS n,
         list_sort(list(struct_pack(name, username, email, phone, website, company, address))) AS contents,
         list_sort(list(DISTINCT struct_pack(v := name))) AS name,
         list_sort(list(DISTINCT struct_pack(v := username))) AS username,
         list_sort(list(DISTINCT struct_pack(v := email))) AS email,
         list_sort(list(DISTINCT struct_pack(v := phone))) AS phone,
         list_sort(list(DISTINCT struct_pack(v := website))) AS website,
         list_sort(list(DISTINCT struct_pack(v := company))) AS company,
         list_sort(list(DISTINCT struct_pack(v := address))) AS address
  FROM user_records GROUP BY snapshot_id, id),
pairs AS (
  SELECT snapshot_id, lag(snapshot_id) OVER (ORDER BY snapshot_id) AS before
  FROM (SELECT DISTINCT snapshot_id FROM user_records)),
ids AS (
  SELECT DISTINCT p.snapshot_id, p.before, u.id
  FROM pairs p JOIN users u ON u.snapshot_id IN (p.snapshot_id, p.before) WHERE p.before IS NOT NULL)
SELECT i.snapshot_id, i.id,
       CASE WHEN o.n IS NULL THEN 'added' WHEN n.n IS NULL THEN 'removed' ELSE 'changed' END AS change,
       coalesce(o.n, 0) AS old_rows, coalesce(n.n, 0) AS new_rows,
       CASE WHEN o.n IS NOT NULL AND n.n IS NOT NULL THEN list_filter([
           CASE WHEN o.name IS DISTINCT FROM n.name THEN 'name' END,
           CASE WHEN o.username IS DISTINCT FROM n.username THEN 'username' END,
           CASE WHEN o.email IS DISTINCT FROM n.email THEN 'email' END,
           CASE WHEN o.phone IS DISTINCT FROM n.phone THEN 'phone' END,
           CASE WHEN o.website IS DISTINCT FROM n.website THEN 'website' END,
           CASE WHEN o.company IS DISTINCT FROM n.company THEN 'company' END,
           CASE WHEN o.address IS DISTINCT FROM n.address THEN 'address' END], lambda f: f IS NOT NULL) END AS changed_fields
FROM ids i
LEFT JOIN users o ON o.snapshot_id = i.before AND o.id IS NOT DISTINCT FROM i.id
LEFT JOIN users n ON n.snapshot_id = i.snapshot_id AND n.id IS NOT DISTINCT FROM i.id
WHERE o.contents IS DISTINCT FROM n.contents
"""
