"""The raw zone: landed documents and listings as JSON, one folder per source and crawl day.

Our layout is JSON lines under ``<source root>/crawl_date=<yyyy-MM-dd>/`` with ``file_id`` and
``landed_at`` stored as fields, so Spark's writer can append whole batches and readers prune
by day. The older layout of one pretty-printed document per file,
``raw/<source>/<yyyy-MM-dd>/<file key>.json``, is readable too; there the file key and day come
from the file path.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placeyard import schemas
from placeyard.operators.dedup import latest_per_key

# Path of a landed file in the one-file-per-record layout: raw/<source>/<day>/<base name>.
_LEGACY_PATH = r"raw/([^/]+)/(\d{4}-\d{2}-\d{2})/([^/]+)$"
# Landing times decide which record wins, so all their digits are written.
_MICROSECONDS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
# Reviews removed from a record since it landed; a field of the zone, not of the document.
ERASED_COUNT = "reviews_erased"
# Where the records of days that are being replaced wait; readers skip folders with an underscore.
_COPY = "_replacing"


def scan_landed_json(spark: SparkSession, source_root: str, schema: T.StructType) -> DataFrame:
    """Read our JSON-lines layout under a declared schema; ``crawl_date`` comes from the folder.

    A source folder that does not exist reads as an empty relation; other errors propagate.
    """
    try:
        df = spark.read.schema(schema).json(source_root)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], schema)
    return df.select(*[f.name for f in schema.fields])


def scan_landed_documents(spark: SparkSession, source_root: str) -> DataFrame:
    return scan_landed_json(spark, source_root, schemas.LANDED_DOCUMENT)


def scan_landed_listings(spark: SparkSession, source_root: str) -> DataFrame:
    return scan_landed_json(spark, source_root, schemas.LANDED_LISTING)


def source_file_key(paths: DataFrame, path_col: str = "path") -> DataFrame:
    """Split landed file paths into source, crawl day and file key.

    Only one trailing ``.json`` is removed; the same letters inside the name stay.
    """
    p = F.col(path_col)
    base = F.regexp_extract(p, _LEGACY_PATH, 3)
    return paths.select(
        p.alias("path"),
        F.regexp_extract(p, _LEGACY_PATH, 1).alias("source"),
        F.to_date(F.regexp_extract(p, _LEGACY_PATH, 2), "yyyy-MM-dd").alias("crawl_date"),
        F.regexp_replace(base, r"\.json$", "").alias("file_id"),
    )


def scan_legacy_json(spark: SparkSession, root: str, fields: T.StructType) -> DataFrame:
    """Read one multi-line JSON object per file from every day folder under ``root``.

    File key and crawl day are recovered from each file's path. A field of the wrong type
    reads as null, and a truncated file as a row of nulls.
    """
    df = (
        spark.read.schema(fields)
        .option("multiLine", "true")
        .option("recursiveFileLookup", "true")
        .option("mode", "PERMISSIVE")
        .json(root)
        .withColumn("path", F.col("_metadata.file_path"))
    )
    tagged = df.withColumn("_base", F.regexp_extract("path", _LEGACY_PATH, 3)).withColumn(
        "_day", F.regexp_extract("path", _LEGACY_PATH, 2)
    )
    return tagged.select(
        F.regexp_replace("_base", r"\.json$", "").alias("file_id"),
        F.to_date("_day", "yyyy-MM-dd").alias("crawl_date"),
        *[F.col(f.name) for f in fields.fields],
    )


def list_legacy_files(spark: SparkSession, root: str) -> DataFrame:
    """Source, crawl day and file key of every file in the one-document-per-file layout.

    Only file paths are read: the binary-file source skips file contents that are not
    selected. Each (source, day, key) appears once, with how many files carry it.
    """
    paths = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.json")
        .load(root)
        .select("path")
    )
    keys = source_file_key(paths)
    return keys.groupBy("source", "crawl_date", "file_id").agg(F.count(F.lit(1)).alias("n_files"))


def landed_keys(spark: SparkSession, source_root: str) -> DataFrame:
    """Distinct (crawl_date, file_id) already present under a source folder."""
    landed = scan_landed_json(spark, source_root, schemas.LANDING_FIELDS)
    return landed.select("crawl_date", "file_id").distinct()


def write_by_day(rows: DataFrame, source_root: str, mode: str) -> None:
    """Write UTF-8 JSON lines, one folder per crawl day; ``overwrite`` replaces only the days among the rows.

    No shuffle by day: a busy day would land in one task. Each task writes one file per day it holds instead.
    """
    writer = rows.sortWithinPartitions("crawl_date").write.mode(mode).partitionBy("crawl_date")
    writer.option("encoding", "UTF-8").option("timestampNTZFormat", _MICROSECONDS).option("partitionOverwriteMode", "dynamic").json(source_root)


def land_json(rows: DataFrame, source_root: str, order: list[str | Column], newer_wins: bool = False) -> DataFrame:
    """Append rows as UTF-8 JSON lines, one folder per crawl day, one record per key and day.

    Within the batch the greatest ``order`` wins per (file_id, crawl_date). A key already landed
    that day is skipped, or with ``newer_wins`` only if its landed ``order`` is as great; the
    older record stays in the folder and ``read_back_landed`` passes over it. Either way
    re-running a landing changes nothing. Returns the rows written.
    """
    spark = rows.sparkSession
    key = ["file_id", "crawl_date"]
    batch = latest_per_key(rows, key, order)
    # Only the day folders this batch lands into are read (crawl_date is a partition column).
    days = batch.select("crawl_date").distinct()
    landed = scan_landed_json(spark, source_root, rows.schema)
    rank = F.struct(*order)
    best = landed.join(days, "crawl_date", "left_semi").groupBy(*key).agg(F.max(rank).alias("_landed"))
    fresh = F.col("_landed").isNull() | (F.lit(newer_wins) & (rank > F.col("_landed")))
    pending = batch.join(best, key, "left").where(fresh).select(*rows.columns)
    pending = pending.checkpoint(eager=True)
    write_by_day(pending, source_root, "append")
    return pending


def read_back_landed(spark: SparkSession, source_root: str, schema: T.StructType, order: list[str | Column]) -> DataFrame:
    """What a landed folder holds, one record per (file_id, crawl_date), the greatest order winning."""
    return latest_per_key(scan_landed_json(spark, source_root, schema), ["file_id", "crawl_date"], order)


def replace_days(rows: DataFrame, source_root: str) -> None:
    """Replace the records of every crawl day among ``rows`` by them; a stop midway loses none.

    The new records are first written whole beside the days, in a folder that readers of the
    zone skip. If the job stops while days are replaced, the next call finds days that hold fewer
    records than this copy and restores them first. At the end the copy is emptied.
    """
    spark, copy = rows.sparkSession, f"{source_root}/{_COPY}"
    restore_days(spark, source_root, rows.schema)
    rows.write.mode("overwrite").parquet(copy)
    write_by_day(spark.read.schema(rows.schema).parquet(copy), source_root, "overwrite")
    spark.createDataFrame([], rows.schema).write.mode("overwrite").parquet(copy)


def restore_days(spark: SparkSession, source_root: str, schema: T.StructType) -> None:
    """Finish a replacement of days that was stopped: bring back those that lack records."""
    try:
        copy = spark.read.schema(schema).parquet(f"{source_root}/{_COPY}")
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return
    landed = scan_landed_json(spark, source_root, schema).groupBy("crawl_date").agg(F.count("file_id").alias("landed"))
    copied = copy.groupBy("crawl_date").agg(F.count("file_id").alias("copied")).join(landed, "crawl_date", "left")
    short = copied.where("copied > coalesce(landed, 0)").select("crawl_date").checkpoint(eager=True)
    if not short.isEmpty():
        write_by_day(copy.join(short, "crawl_date", "left_semi").select(*copy.columns), source_root, "overwrite")
