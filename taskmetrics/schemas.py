"""Declared schemas of the inputs and outputs. Nothing is ever inferred."""

from pyspark.sql import types as T

COMPANY = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("catchPhrase", T.StringType()),
    T.StructField("bs", T.StringType()),
])

GEO = T.StructType([
    T.StructField("lat", T.StringType()),
    T.StructField("lng", T.StringType()),
])

ADDRESS = T.StructType([
    T.StructField("street", T.StringType()),
    T.StructField("suite", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("zipcode", T.StringType()),
    T.StructField("geo", GEO),
])

# One todo record as the todo endpoint returns it and as it lands in a file.
TODO_RECORD = T.StructType([
    T.StructField("userId", T.LongType()),
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("completed", T.BooleanType()),
])

# One element of the users collection.
USER_RECORD = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("website", T.StringType()),
    T.StructField("company", COMPANY),
    T.StructField("address", ADDRESS),
])

USERS_ENVELOPE = T.StructType([T.StructField("users", T.ArrayType(USER_RECORD))])

# Landing log: one row per written todo file.
TODO_LANDINGS = T.StructType([
    T.StructField("landing_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("requested_id", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("file_name", T.StringType()),
    *TODO_RECORD.fields,
])

USER_SNAPSHOTS = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    *USER_RECORD.fields,
])

FETCH_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("start_id", T.LongType()),
    T.StructField("end_id", T.LongType()),
    T.StructField("concurrency", T.IntegerType()),
    T.StructField("max_retries", T.IntegerType()),
    T.StructField("retry_delay_s", T.DoubleType()),
])

FETCH_ATTEMPTS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("failure", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("elapsed_ms", T.IntegerType()),
])

# The raw todo layer: the latest landing per requested id.
RAW_TODO_LAYER = T.StructType([
    T.StructField("requested_id", T.LongType()),
    T.StructField("landing_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
    *TODO_RECORD.fields,
])

# The raw todo layer after an ingest merged fetched records into it.
UPSERTED_TODO_LAYER = T.StructType([
    T.StructField("requested_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("from_fetch", T.BooleanType()),
    *TODO_RECORD.fields,
])

TODOS_CLEANED = T.StructType([
    T.StructField("todo_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("completed", T.BooleanType()),
    T.StructField("title_length", T.LongType()),
    T.StructField("completed_text", T.StringType()),
])

USER_COLUMNS = ["user_name", "username", "email", "phone", "website",
                "company_name", "city", "zipcode", "geo_lat", "geo_lng"]

USERS_CLEANED = T.StructType(
    [T.StructField("user_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in USER_COLUMNS])

MERGED = T.StructType(TODOS_CLEANED.fields + USERS_CLEANED.fields[1:])

SUMMARY = T.StructType([
    T.StructField("total_todos", T.LongType()),
    T.StructField("total_users", T.LongType()),
    T.StructField("total_cities", T.LongType()),
    T.StructField("total_companies", T.LongType()),
    T.StructField("completed_todos", T.LongType()),
    T.StructField("overall_completion_rate", T.DoubleType()),
    T.StructField("top_user_by_todo_count", T.StructType([
        T.StructField("user_name", T.StringType()),
        T.StructField("todo_count", T.LongType())])),
    T.StructField("top_city_by_todo_count", T.StructType([
        T.StructField("city", T.StringType()),
        T.StructField("todo_count", T.LongType())])),
])
