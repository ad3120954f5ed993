"""Reports over the landed data: sketches, change history, identity clusters, daily loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placeyard.operators import geography
from placeyard.operators.dedup import latest_per_key
from placeyard.operators.flatten import place_columns, with_name
from placeyard.operators.graph import components
from placeyard.operators.ids import assign_ids
from placeyard.plans import loading
from placeyard.plans.config import review_key_secret
from placeyard.sources import inputs

# Relative standard deviation of the distinct-count sketches: 2% keeps the 95% interval
# (two standard deviations) inside a 5% relative error.
SKETCH_RSD = 0.02
# Accuracy of the quantile sketch: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000


def approx_distinct_places_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct places crawled per day."""
    docs = inputs.read_documents(spark, root)
    return docs.groupBy("crawl_date").agg(F.approx_count_distinct("name", SKETCH_RSD).alias("est"))


def approx_distinct_reviews_per_place(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """Estimated distinct (review key, publish time) per place across all crawls."""
    elements = loading.keyed_reviews(inputs.read_documents(spark, root), review_key_secret(spark, secret))
    review_id = F.xxhash64(F.col("author"), F.coalesce(F.col("publishTime"), F.lit("\u0000null")))
    return elements.groupBy(F.col("google_place_id").alias("name")).agg(
        F.approx_count_distinct(review_id, SKETCH_RSD).alias("est")
    )


def postal_area(address):
    """First two digits of the postal code, three for overseas codes (from 97000); null if there is none.

    The postal code is the last number of exactly five digits: a house number may have five too.
    """
    codes = F.regexp_extract_all(address, F.lit(r"(?<![0-9])([0-9]{5})(?![0-9])"), 1)
    code = F.try_element_at(codes, F.lit(-1))
    return F.when(code >= "97000", F.substring(code, 1, 3)).otherwise(F.substring(code, 1, 2))


def approx_rating_quantiles_by_area(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """Approximate quartiles of stored review ratings per postal area of the place."""
    docs = inputs.read_documents(spark, root)
    places = loading.latest_places(docs).select("google_place_id", postal_area(F.col("adresse")).alias("area"))
    reviews = loading.build_reviews(docs, review_key_secret(spark, secret), inputs.read_tombstones(spark, root))
    rated = reviews.where(F.col("rating").isNotNull()).join(places, "google_place_id")
    q = F.percentile_approx("rating", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return rated.groupBy("area").agg(q.alias("q")).select(
        "area", F.col("q")[0].alias("q1"), F.col("q")[1].alias("q2"), F.col("q")[2].alias("q3")
    )


def nearest_places(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` nearest other places of each place, and how far away they are."""
    places = loading.latest_places(inputs.read_documents(spark, root))
    return geography.nearest(places.select("google_place_id", "latitude", "longitude"), k=k)


def place_activities(docs: DataFrame) -> DataFrame:
    """Each place once per distinct activity that it was crawled for, its first one marked.

    The activity ends the file key; it is null where the key has none.
    """
    parts = F.split(F.col("file_id"), "-_-")
    activity = F.when(F.size(parts) > 1, F.element_at(parts, -1))
    pairs = with_name(docs).select(F.col("name").alias("google_place_id"), activity.alias("activity")).distinct()
    rank = F.row_number().over(Window.partitionBy("google_place_id").orderBy("activity"))
    return pairs.withColumn("first", rank == 1)


def market_overview(spark: SparkSession, root: str) -> DataFrame:
    """Places, mean rating and mean starting price per area and activity, per area, per activity and overall.

    A place with several activities counts in each of them, but once in its area and overall:
    there only the row of its first activity counts.
    """
    docs = inputs.read_documents(spark, root)
    places = loading.latest_places(docs).select(
        "google_place_id", postal_area(F.col("adresse")).alias("area"), F.when(~F.isnan("rating"), F.col("rating")).alias("rating"), "start_price"
    )
    return spark.sql(MARKET_SQL, places=places.join(place_activities(docs), "google_place_id"))


def successive_crawls(docs: DataFrame) -> DataFrame:
    """One row per place and crawl day, with the previous crawl and what has ``changed`` since.

    ``changed`` lists address, name, phone and rating, comma-joined. A place's first crawl has
    a null ``prev_crawl_date``.
    """
    docs = with_name(docs).select(
        "name",
        "crawl_date",
        "file_id",
        "landed_at",
        "rating",
        "internationalPhoneNumber",
        "formattedAddress",
        F.col("displayName.text").alias("display_name"),
    )
    daily = latest_per_key(docs, ["name", "crawl_date"], ["file_id", "landed_at"])
    by_place = Window.partitionBy("name").orderBy("crawl_date")
    compared = ["rating", "internationalPhoneNumber", "formattedAddress", "display_name"]
    lagged = daily.select(
        "name", "crawl_date", *compared, *[F.lag(c).over(by_place).alias(f"prev_{c}") for c in ["crawl_date", *compared]]
    )

    def differs(c: str):
        return ~F.col(c).eqNullSafe(F.col(f"prev_{c}"))

    changed = F.concat_ws(
        ",",
        F.when(differs("formattedAddress"), F.lit("address")),
        F.when(differs("display_name"), F.lit("name")),
        F.when(differs("internationalPhoneNumber"), F.lit("phone")),
        F.when(differs("rating"), F.lit("rating")),
    )
    return lagged.select("name", "crawl_date", "prev_crawl_date", changed.alias("changed"), "prev_rating", "rating")


def place_change_history(spark: SparkSession, root: str) -> DataFrame:
    """Crawls where a place's rating, phone, address or name differs from its previous crawl."""
    crawls = successive_crawls(inputs.read_documents(spark, root))
    return crawls.where("prev_crawl_date is not null and changed != ''")


def place_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """External ids linked through shared file keys, grouped transitively; clusters of two or more."""
    pairs = with_name(inputs.read_documents(spark, root)).select("file_id", "name").distinct()
    hub = pairs.groupBy("file_id").agg(F.min("name").alias("hub"))
    edges = pairs.join(hub, "file_id").where(F.col("name") != F.col("hub")).select(
        F.col("name").alias("src"), F.col("hub").alias("dst")
    )
    labels = components(edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").where(F.col("cluster_size") >= 2).select(
        F.col("node").alias("name"), F.col("label").alias("cluster_id"), "cluster_size"
    )


# Totals count a place by the row of its first activity alone.
MARKET_SQL = """
SELECT CASE grouping_id(area, activity) WHEN 0 THEN 'area_activity' WHEN 1 THEN 'area' WHEN 2 THEN 'activity' ELSE 'all' END AS level,
       area, activity,
       CASE grouping(activity) WHEN 0 THEN count(*) ELSE count_if(first) END AS n_places,
       CASE grouping(activity) WHEN 0 THEN avg(rating) ELSE avg(rating) FILTER (WHERE first) END AS mean_rating,
       CASE grouping(activity) WHEN 0 THEN avg(start_price) ELSE avg(start_price) FILTER (WHERE first) END AS mean_start_price
FROM {places} GROUP BY GROUPING SETS ((area, activity), (area), (activity), ())
HAVING n_places > 0
"""

DAILY_COLUMNS = ["id_etab", "google_place_id", "nom", "adresse", "description", "rating", "start_price", "end_price"]


def first_day_places(docs: DataFrame, listings: DataFrame) -> DataFrame:
    """Per place, the document an insert-only store keeps when days load in date order.

    The earliest crawl day wins (later days never refresh a stored place); within it the
    greatest file key, then latest landing. The description comes from listings of the same
    file key and the same day only.
    """
    flat = place_columns(with_name(docs))
    earliest = latest_per_key(flat, ["google_place_id"], [F.negate(F.datediff("crawl_date", F.lit("1970-01-01"))), "file_id", "landed_at"])
    same_day = latest_per_key(
        listings.select("file_id", "crawl_date", "landed_at", "description"),
        ["file_id", "crawl_date"],
        ["landed_at", "description"],
        ["description"],
    )
    return earliest.join(same_day, ["file_id", "crawl_date"], "left")


def daily_incremental_places(spark: SparkSession, root: str) -> DataFrame:
    """The place table after loading crawl days one by one, in date order, into an empty store.

    Computed in one pass: ids follow (crawl day, external id), the order day-by-day loads
    assign them in. ``run_daily_loads`` performs the literal day-by-day loads.
    """
    places = first_day_places(inputs.read_documents(spark, root), inputs.read_listings(spark, root))
    numbered, _ = assign_ids(places, "id_etab", 0, ["crawl_date", "google_place_id"])
    return numbered.select(*DAILY_COLUMNS)


def run_daily_loads(store, docs: DataFrame, listings: DataFrame, secret: str, tombstones: DataFrame) -> list[dict]:
    """Load each crawl day's documents and listings in date order into ``store``."""
    days = [r[0] for r in docs.select("crawl_date").distinct().orderBy("crawl_date").collect()]
    reports = []
    for day in days:
        reports.append(
            loading.run_load(
                store,
                docs.where(F.col("crawl_date") == F.lit(day)),
                listings.where(F.col("crawl_date") == F.lit(day)),
                secret,
                tombstones=tombstones,
            )
        )
    return reports


# -- reference SQL (DuckDB, over the landed tables as views) ---------------------------------------

_PRICE = "CASE WHEN regexp_full_match(trim({0}), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN CAST(trim({0}) AS DOUBLE) END"

# Crawls that changed a place's rating, phone, address or name.
CHANGE_HISTORY_SQL = """
WITH daily AS (
  SELECT * FROM (
    SELECT name, crawl_date, rating, internationalPhoneNumber AS phone, formattedAddress AS address,
           displayName.text AS dn,
           row_number() OVER (PARTITION BY name, crawl_date ORDER BY file_id DESC, landed_at DESC) AS rn
    FROM place_docs WHERE name IS NOT NULL) WHERE rn = 1),
l AS (
  SELECT *, lag(crawl_date) OVER w AS prev_crawl_date, lag(rating) OVER w AS prev_rating,
         lag(phone) OVER w AS prev_phone, lag(address) OVER w AS prev_address, lag(dn) OVER w AS prev_dn
  FROM daily WINDOW w AS (PARTITION BY name ORDER BY crawl_date))
SELECT * FROM (
  SELECT name, crawl_date, prev_crawl_date,
         concat_ws(',', CASE WHEN address IS DISTINCT FROM prev_address THEN 'address' END,
                        CASE WHEN dn IS DISTINCT FROM prev_dn THEN 'name' END,
                        CASE WHEN phone IS DISTINCT FROM prev_phone THEN 'phone' END,
                        CASE WHEN rating IS DISTINCT FROM prev_rating THEN 'rating' END) AS changed,
         prev_rating, rating
  FROM l WHERE prev_crawl_date IS NOT NULL) WHERE changed <> ''
"""

# Place table of day-by-day insert-only loads: the earliest crawl day of each place wins.
DAILY_PLACES_SQL = f"""
WITH f AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY crawl_date ASC, file_id DESC, landed_at DESC, {loading.PLACE_TIE_BREAK}) AS rn
    FROM place_docs WHERE name IS NOT NULL) WHERE rn = 1),
l AS (
  SELECT file_id, crawl_date, description FROM (
    SELECT *, row_number() OVER (PARTITION BY file_id, crawl_date
                                 ORDER BY landed_at DESC, description DESC NULLS LAST) AS rn
    FROM dir_listings) WHERE rn = 1)
SELECT row_number() OVER (ORDER BY f.crawl_date, f.name) AS id_etab, f.name AS google_place_id,
       f.displayName.text AS nom, f.formattedAddress AS adresse, l.description, f.rating,
       {_PRICE.format('f.priceRange.startPrice.units')} AS start_price,
       {_PRICE.format('f.priceRange.endPrice.units')} AS end_price
FROM f LEFT JOIN l USING (file_id, crawl_date)
"""

# Each level counts every place once per group.
MARKET_OVERVIEW_SQL = f"""
WITH p AS (SELECT google_place_id AS id, CASE WHEN isnan(rating) THEN NULL ELSE rating END AS rating, start_price,
                  regexp_extract_all(adresse, '(^|[^0-9])([0-9]+)', 2) AS numbers
           FROM ({loading.LATEST_PLACES_SQL})),
areas AS (SELECT id, rating, start_price, list_filter(numbers, lambda n: len(n) = 5)[-1] AS code FROM p),
a AS (SELECT DISTINCT name AS id, CASE WHEN contains(file_id, '-_-') THEN string_split(file_id, '-_-')[-1] END AS activity
      FROM place_docs WHERE name IS NOT NULL),
rows AS (SELECT id, rating, start_price, activity, CASE WHEN code >= '97000' THEN code[:3] ELSE code[:2] END AS area FROM areas JOIN a USING (id)),
once AS (SELECT DISTINCT id, rating, start_price, area FROM rows)
SELECT 'area_activity' AS level, area, activity, count(*) AS n_places, avg(rating) AS mean_rating, avg(start_price) AS mean_start_price
FROM rows GROUP BY area, activity
UNION ALL SELECT 'activity', NULL, activity, count(*), avg(rating), avg(start_price) FROM rows GROUP BY activity
UNION ALL SELECT 'area', area, NULL, count(*), avg(rating), avg(start_price) FROM once GROUP BY area
UNION ALL SELECT 'all', NULL, NULL, count(*), avg(rating), avg(start_price) FROM once HAVING count(*) > 0
"""
