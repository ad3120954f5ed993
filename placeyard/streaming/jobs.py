"""Streaming jobs over the landed tables read as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placeyard import schemas
from placeyard.operators import budget, privacy
from placeyard.operators.dedup import latest_per_key
from placeyard.operators.flatten import place_columns, with_name
from placeyard.plans.config import review_key_secret
from placeyard.plans.loading import PLACE_TIE_BREAK
from placeyard.session import scratch_path
from placeyard.sources import inputs
from placeyard.streaming.common import file_stream, read_batches, run_available, write_batch

STREAM_PLACE_COLUMNS = ["google_place_id", "nom", "adresse", "description", "rating", "start_price", "end_price"]
def _micros(c):
    """Microseconds since 1970-01-01 of a wall-clock timestamp, independent of the session zone."""
    ts = F.col(c)
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    of_day = (
        F.hour(ts).cast("long") * 3_600_000_000
        + F.minute(ts).cast("long") * 60_000_000
        + F.second(ts).cast("long") * 1_000_000
    )
    return days * 86_400_000_000 + of_day + F.date_format(ts, "SSSSSS").cast("long")


def first_landed(places: DataFrame) -> DataFrame:
    """Per external id, the row with the least landing time, then the greatest file key."""
    return latest_per_key(places, ["google_place_id"], [F.negate(_micros("landed_at")), "file_id"])


def described(places: DataFrame, listings: DataFrame) -> DataFrame:
    """Places with the description of the latest listing of the same file key landed at or before them."""
    earlier = listings.select(
        "file_id", F.col("landed_at").alias("listing_landed_at"), F.col("description").alias("listing_description")
    )
    candidates = places.select("google_place_id", "file_id", "landed_at").join(earlier, "file_id").where(
        F.col("listing_landed_at") <= F.col("landed_at")
    )
    latest = latest_per_key(
        candidates, ["google_place_id"], ["listing_landed_at", "listing_description"], ["listing_description"]
    )
    return places.join(latest.withColumnRenamed("listing_description", "description"), "google_place_id", "left")


def stream_load_places(spark: SparkSession, root: str, sink: str | None = None) -> DataFrame:
    """Load place documents as they land; each place keeps the document that landed first.

    Files may arrive in any order, so a batch stores its first-landed document of every place,
    and the first of all batches is the place's row.
    """
    base = sink or scratch_path(spark, "stream-places")
    table, checkpoint = f"{base}/places", f"{base}/_checkpoint"

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(first_landed(place_columns(with_name(batch))), table, batch_id)

    run_available(file_stream(spark, inputs.table_path(root, "place_docs"), schemas.LANDED_DOCUMENT), process, checkpoint)
    stored = place_columns(spark.createDataFrame([], schemas.LANDED_DOCUMENT)).schema
    places = first_landed(read_batches(spark, table, stored).drop("batch_id"))
    return described(places, inputs.read_listings(spark, root)).select(*STREAM_PLACE_COLUMNS)


_REQUEST = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("budget_key", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("kind", T.StringType()),
    ]
)
_DECISION = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("budget_key", T.StringType()),
        T.StructField("period_start", T.TimestampNTZType()),
        T.StructField("admitted", T.BooleanType()),
    ]
)


_START = T.StructType(
    [
        T.StructField("budget_key", T.StringType()),
        T.StructField("period_start", T.TimestampNTZType()),
    ]
)
_ANCHOR = T.StructType(
    [
        T.StructField("budget_key", T.StringType()),
        T.StructField("anchor", T.TimestampNTZType()),
    ]
)


def current_starts(starts: DataFrame, anchors: DataFrame) -> DataFrame:
    """Period starts still in force: those no later batch re-decided (anchor at or before them)."""
    later = anchors.withColumnRenamed("batch_id", "_later")
    superseded = starts.join(later, "budget_key").where(
        (F.col("_later") > F.col("batch_id")) & (F.col("anchor") <= F.col("period_start"))
    )
    return starts.join(superseded.select("budget_key", "period_start", "batch_id"), ["budget_key", "period_start", "batch_id"], "left_anti")


def stream_admit_requests(spark: SparkSession, root: str, sink: str | None = None, cap: int = 4000, window_days: int = 30) -> DataFrame:
    """Apply the request budget to the request log read as a stream.

    Each batch adds its lines to a log, repeated ones too. A period start earlier than a key's earliest
    new request cannot change, so the batch re-decides each touched key only from its anchor,
    the latest start in force before that request (from the key's first request when there
    is none), and records the new starts and the anchor. A request's decision is the one from
    the latest batch that re-decided it; late lines are therefore placed by their time.
    """
    base = f"{sink or scratch_path(spark, 'stream-budget')}/lines"
    log, decisions = f"{base}/log", f"{base}/decisions"
    starts_path, anchors_path, checkpoint = f"{base}/starts", f"{base}/anchors", f"{base}/_checkpoint"

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(*[f.name for f in _REQUEST.fields]), log, batch_id)
        earliest = (
            read_batches(spark, log, _REQUEST).where(F.col("batch_id") == batch_id).groupBy("budget_key").agg(F.min("ts").alias("_new"))
        )
        in_force = current_starts(
            read_batches(spark, starts_path, _START, before=batch_id), read_batches(spark, anchors_path, _ANCHOR, before=batch_id)
        )
        anchors = (
            earliest.join(in_force, "budget_key", "left")
            .groupBy("budget_key")
            .agg(F.max(F.when(F.col("period_start") < F.col("_new"), F.col("period_start"))).alias("anchor"))
            .checkpoint(eager=True)
        )
        history = (
            read_batches(spark, log, _REQUEST, before=batch_id + 1)
            .drop("batch_id")
            .join(anchors, "budget_key")
            .where(F.col("anchor").isNull() | (F.col("ts") >= F.col("anchor")))
            .drop("anchor")
        )
        write_batch(budget.admit(history, cap, window_days).select(*[f.name for f in _DECISION.fields]), decisions, batch_id)
        decided = read_batches(spark, decisions, _DECISION).where(F.col("batch_id") == batch_id).drop("batch_id")
        write_batch(decided.select("budget_key", "period_start").distinct(), starts_path, batch_id)
        effective = decided.groupBy("budget_key").agg(F.min("period_start").alias("anchor"))
        write_batch(effective, anchors_path, batch_id)

    # Repeated lines are dropped as requests are admitted: no batch has to hold the ids of all earlier ones.
    run_available(file_stream(spark, inputs.table_path(root, "api_requests"), _REQUEST), process, checkpoint)
    decided = read_batches(spark, decisions, _DECISION)
    latest = latest_per_key(decided, ["request_id"], ["batch_id"], [f.name for f in _DECISION.fields if f.name != "request_id"])
    return latest.select(*[f.name for f in _DECISION.fields])


_ERASURE = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("author", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("requested_at", T.TimestampNTZType()),
    ]
)
_KEY_TIME = T.StructType([T.StructField("key", T.StringType()), T.StructField("created_at", T.TimestampNTZType())])


def stream_erasure_tombstones(spark: SparkSession, root: str, sink: str | None = None, secret: str | None = None) -> DataFrame:
    """Keep the tombstone table current from erasure requests read as a stream.

    Stored tombstones keep their time; a key first named by requests takes the earliest
    request time seen in any batch, so late requests still count.
    """
    key_secret = review_key_secret(spark, secret)
    base = sink or scratch_path(spark, "stream-tombstones")
    requested, checkpoint = f"{base}/requested", f"{base}/_checkpoint"

    def process(batch: DataFrame, batch_id: int) -> None:
        keyed = privacy.request_keys(batch, key_secret)
        write_batch(keyed.groupBy("key").agg(F.min("requested_at").alias("created_at")), requested, batch_id)

    run_available(file_stream(spark, inputs.table_path(root, "erase_requests"), _ERASURE), process, checkpoint)
    all_requested = read_batches(spark, requested, _KEY_TIME).withColumnRenamed("created_at", "requested_at")
    return privacy.upsert_tombstones(inputs.read_tombstones(spark, root), all_requested)


_LANDING = T.StructType(
    [
        T.StructField("crawl_date", T.DateType()),
        T.StructField("name", T.StringType()),
        T.StructField("n", T.LongType()),
    ]
)


def stream_daily_landing_counts(spark: SparkSession, root: str, sink: str | None = None, grace_days: int = 7) -> DataFrame:
    """Documents landed per crawl day within ``grace_days`` of it; later landings are dropped."""
    base = sink or scratch_path(spark, "stream-landings")
    counted, checkpoint = f"{base}/counted", f"{base}/_checkpoint"
    fields = T.StructType(schemas.LANDING_FIELDS.fields + [T.StructField("name", T.StringType())])
    docs = file_stream(spark, inputs.table_path(root, "place_docs"), fields)
    in_time = F.col("landed_at") < F.date_add("crawl_date", grace_days + 1).cast("timestamp_ntz")
    on_time = docs.where(in_time).select("crawl_date", "name")

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.groupBy("crawl_date", "name").agg(F.count(F.lit(1)).alias("n")), counted, batch_id)

    run_available(on_time, process, checkpoint)
    return read_batches(spark, counted, _LANDING).groupBy("crawl_date").agg(
        F.sum("n").alias("n_docs"), F.count_distinct("name").alias("n_places")
    )


_SENT = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("budget_key", T.StringType()),
        T.StructField("hour", T.TimestampNTZType()),
        T.StructField("kind", T.StringType()),
    ]
)


def stream_request_counts(spark: SparkSession, root: str, sink: str | None = None) -> DataFrame:
    """Requests per budget key, hour and kind from the log read as a stream, repeats removed.

    A line may be repeated in any later batch. So batches store each request's hour, and
    repeats are removed over all of them: no batch has to hold the ids of all earlier ones.
    """
    base = sink or scratch_path(spark, "stream-hourly")
    sent, checkpoint = f"{base}/sent", f"{base}/_sent_checkpoint"

    def process(batch: DataFrame, batch_id: int) -> None:
        hour = F.date_trunc("hour", "ts").cast("timestamp_ntz").alias("hour")
        write_batch(batch.select("request_id", "budget_key", hour, "kind"), sent, batch_id)

    run_available(file_stream(spark, inputs.table_path(root, "api_requests"), _REQUEST), process, checkpoint)
    requests = read_batches(spark, sent, _SENT).drop("batch_id").distinct()
    return requests.groupBy("budget_key", "hour", "kind").agg(F.count(F.lit(1)).alias("n"))


# -- reference SQL (DuckDB, over the landed tables as views) ---------------------------------------

_PRICE = "CASE WHEN regexp_full_match(trim({0}), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN CAST(trim({0}) AS DOUBLE) END"

# Insert-only place table when documents load in landing order: the first landed document wins.
FIRST_LANDED_PLACES_SQL = f"""
WITH f AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY landed_at ASC, file_id DESC, crawl_date DESC, {PLACE_TIE_BREAK}) AS rn
    FROM place_docs WHERE name IS NOT NULL) WHERE rn = 1),
d AS (
  SELECT * FROM (
    SELECT f.name, l.description,
           row_number() OVER (PARTITION BY f.name ORDER BY l.landed_at DESC, l.description DESC NULLS LAST) AS rn
    FROM f JOIN dir_listings l ON l.file_id = f.file_id AND l.landed_at <= f.landed_at) WHERE rn = 1)
SELECT f.name AS google_place_id, f.displayName.text AS nom, f.formattedAddress AS adresse, d.description,
       f.rating, {_PRICE.format('f.priceRange.startPrice.units')} AS start_price,
       {_PRICE.format('f.priceRange.endPrice.units')} AS end_price
FROM f LEFT JOIN d USING (name)
"""

# Documents per crawl day landed within seven days of it.
TIMELY_LANDINGS_SQL = """
SELECT crawl_date, count(*) AS n_docs, count(DISTINCT name) AS n_places FROM place_docs
WHERE landed_at < CAST(crawl_date + INTERVAL 8 DAY AS TIMESTAMP) GROUP BY crawl_date
"""

# Unique requests per key, hour and kind.
HOURLY_REQUESTS_SQL = """
SELECT budget_key, date_trunc('hour', ts) AS hour, kind, count(*) AS n
FROM (SELECT DISTINCT ON (request_id) * FROM api_requests) GROUP BY ALL
"""
