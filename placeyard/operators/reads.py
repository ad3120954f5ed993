"""Read queries over the stored tables: pages, per-place children and opening-time checks.

Per-place lookups take a DataFrame of requested ids and use a semi join, so one lookup is the
one-row case and a bulk request is the same plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placeyard.operators.ids import assign_ids
from placeyard.schemas import FLAG_COLUMNS, PERIOD_TIME_COLUMNS

MINUTES_PER_DAY = 1440
MINUTES_PER_WEEK = 7 * MINUTES_PER_DAY


def page(etab: DataFrame, skip: int = 0, limit: int = 100) -> DataFrame:
    """Rows skip+1 .. skip+limit of the places ordered by id; planned as a top-k."""
    ordered = etab.select("id_etab", "nom", "adresse", "rating").orderBy("id_etab")
    return ordered.offset(skip).limit(limit) if skip else ordered.limit(limit)


def requested(rows: DataFrame, ids: DataFrame | None) -> DataFrame:
    """Rows of the requested places (all when ``ids`` is None); unknown ids give nothing."""
    if ids is None:
        return rows
    return rows.join(ids.select("id_etab").distinct(), "id_etab", "left_semi")


def week_minute(day, hour, minute):
    return day * MINUTES_PER_DAY + hour * 60 + minute


def period_intervals(periods: DataFrame) -> DataFrame:
    """Half-open minute-of-week intervals [start, end) of each period.

    A period that closes at or before it opens wraps past Saturday into Sunday and gives two
    intervals; a period without close covers the whole week.
    """
    o = week_minute(F.col("open_day"), F.col("open_hour"), F.col("open_minute"))
    c = week_minute(F.col("close_day"), F.col("close_hour"), F.col("close_minute"))
    no_close = F.col("close_day").isNull() | F.col("close_hour").isNull() | F.col("close_minute").isNull()
    spans = F.when(no_close, F.array(F.struct(F.lit(0).alias("s"), F.lit(MINUTES_PER_WEEK).alias("e")))).otherwise(
        F.when(c > o, F.array(F.struct(o.alias("s"), c.alias("e")))).otherwise(
            F.array(
                F.struct(o.alias("s"), F.lit(MINUTES_PER_WEEK).alias("e")),
                F.struct(F.lit(0).alias("s"), c.alias("e")),
            )
        )
    )
    placed = periods.where(F.col("open_day").isNotNull() & F.col("open_hour").isNotNull() & F.col("open_minute").isNotNull())
    exploded = placed.select(*[c for c in periods.columns], F.explode(spans).alias("iv"))
    return exploded.select(*periods.columns, F.col("iv.s").alias("start"), F.col("iv.e").alias("end")).where(
        F.col("end") > F.col("start")
    )


def open_at(periods: DataFrame, day: int, hhmm: str, key: str = "id_etab") -> DataFrame:
    """Places with a period covering the given weekday and time."""
    hour, minute = (int(x) for x in hhmm.split(":"))
    m = week_minute(F.lit(day), F.lit(hour), F.lit(minute))
    iv = period_intervals(periods)
    return iv.where((F.col("start") <= m) & (m < F.col("end"))).select(key).distinct()


def open_minutes(periods: DataFrame, key: str = "google_place_id") -> DataFrame:
    """Distinct minutes of the week covered by each place's periods, overlaps merged.

    Intervals are sorted per place; an interval starting after the furthest end seen so far
    opens a new island, and each island contributes its span once.
    """
    iv = period_intervals(periods).select(key, "start", "end")
    by_place = Window.partitionBy(key).orderBy("start", "end")
    before = by_place.rowsBetween(Window.unboundedPreceding, -1)
    islands = iv.withColumn("_reach", F.max("end").over(before)).withColumn(
        "_new", F.when(F.col("_reach").isNull() | (F.col("start") > F.col("_reach")), 1).otherwise(0)
    )
    islands = islands.withColumn("_island", F.sum("_new").over(by_place.rowsBetween(Window.unboundedPreceding, 0)))
    spans = islands.groupBy(key, "_island").agg((F.max("end") - F.min("start")).alias("_span"))
    minutes = spans.groupBy(key).agg(F.sum("_span").cast("int").alias("open_minutes"))
    days = periods.groupBy(key).agg(F.count_distinct("open_day").cast("int").alias("days_open"))
    return minutes.join(days, key, "left").select(key, "open_minutes", F.coalesce("days_open", F.lit(0)).alias("days_open"))


def review_stats(places: DataFrame, reviews: DataFrame, key: str = "google_place_id") -> DataFrame:
    """Per place: review count, mean rating, reviews with text and latest publish time."""
    from placeyard.functions.text import strip_white_space

    has_text = F.col("original_text").isNotNull() & (F.length(strip_white_space(F.col("original_text"))) > 0)
    stats = reviews.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.avg("rating").alias("mean_rating"),
        F.count(F.when(has_text, 1)).alias("with_text"),
        F.max("publishTime").alias("latest_publish"),
    )
    return places.select(key).join(stats, key, "left").select(
        key,
        F.coalesce("n_reviews", F.lit(0)).alias("n_reviews"),
        "mean_rating",
        "with_text",
        "latest_publish",
    )


def detail(etab: DataFrame, options: DataFrame, periods: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """All place columns with an ``options`` struct of the flags and the sorted ``opening_periods``.

    A place without an options row has a null struct, one without periods an empty array. The
    periods of a place are distinct times of a week, so the array stays small.
    """
    packed = options.select("id_etab", F.struct(*FLAG_COLUMNS).alias("options"))
    week = periods.groupBy("id_etab").agg(F.sort_array(F.collect_set(F.struct(*PERIOD_TIME_COLUMNS))).alias("_week"))
    found = requested(etab, ids).join(packed, "id_etab", "left").join(week, "id_etab", "left")
    return found.withColumn("opening_periods", F.coalesce("_week", F.array().cast(week.schema["_week"].dataType))).drop("_week")


def nested_pages(details: DataFrame, reviews: DataFrame, size: int) -> DataFrame:
    """Places with their reviews nested, at most ``size`` to a row: ``page`` 1 holds the newest.

    Every review of a given place stands on exactly one page. A place without reviews has one
    page with an empty list. Reviews are numbered by a distributed sort, so a place may have any number.
    """
    found = reviews.join(details.select("id_etab"), "id_etab", "left_semi")
    order = ["id_etab", F.desc_nulls_last("publishTime"), "author"]
    numbered, _ = assign_ids(found, "_number", 0, order)
    firsts = numbered.groupBy("id_etab").agg(F.min("_number").alias("_first"), F.count(F.lit(1)).alias("n_reviews"))
    page = F.expr(f"cast((_number - _first) div {size} + 1 as int)").alias("page")
    listed = F.array_sort(F.collect_list(F.struct("_number", F.struct(*[c for c in found.columns if c != "id_etab"]).alias("review"))))
    pages = numbered.join(firsts, "id_etab").groupBy("id_etab", "n_reviews", page).agg(F.transform(listed, lambda r: r["review"]).alias("_reviews"))
    joined = details.join(pages, "id_etab", "left")
    filled = {"page": F.lit(1), "n_reviews": F.lit(0).cast("long"), "_reviews": F.array().cast(pages.schema["_reviews"].dataType)}
    return joined.withColumns({c: F.coalesce(c, empty) for c, empty in filled.items()}).withColumnRenamed("_reviews", "reviews")
