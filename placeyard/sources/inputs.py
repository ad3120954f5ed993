"""Readers for the landed input tables.

Each input is one Parquet dataset named ``<root>/<table>.parquet``. Documents and listings are
read under their declared schemas, so undeclared raw fields never enter a plan and nested
column pruning reaches the scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placeyard import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one landed input table, optionally under a declared schema.

    With a declared schema, an absent table reads as empty (nothing was landed yet); any other
    read error propagates.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.parquet(table_path(root, name))
    except AnalysisException as exc:
        if schema is None or "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], schema)


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    """Landed place documents: file key, crawl day, landing time and the declared fields."""
    return read_input(spark, root, "place_docs", schemas.LANDED_DOCUMENT)


def read_listings(spark: SparkSession, root: str) -> DataFrame:
    """Landed directory listings: file key, crawl day, landing time and the declared fields."""
    return read_input(spark, root, "dir_listings", schemas.LANDED_LISTING)


def read_tombstones(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "tombstones", schemas.LANDED_TOMBSTONE)


def read_erase_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "erase_requests")


def read_result_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "result_pages")


def read_search_hits(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "search_hits")


def read_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "api_requests")


def read_crawl_scope(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "crawl_scope")


def with_source(df: DataFrame, source: str) -> DataFrame:
    return df.withColumn("source", F.lit(source))
