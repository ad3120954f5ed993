"""Stored tables in a relational database through Spark's JDBC source.

The Parquet table store is the default. Where the tables live in a database instead, these
functions read and append the same DataFrames. Reads are split into ``partitions`` range
queries on an integer id column, so no single task pulls a whole table; the bounds come from
one small ``min``/``max`` query. Key-only reads select just the key columns, which Spark sends
to the database as the projected column list. Appends use the writer's batch inserts.

No database runs in this package's tests, so these functions are exercised only where one is
configured.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    id_column: str | None = None,
    partitions: int = 1,
) -> DataFrame:
    """A whole stored table, read in ``partitions`` ranges of ``id_column`` when given."""
    if id_column is None or partitions <= 1:
        return spark.read.jdbc(url, table, properties=properties)
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({id_column}) AS lo, MAX({id_column}) AS hi FROM {table}) bounds", properties=properties
    ).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(
        url,
        table,
        column=id_column,
        lowerBound=int(bounds["lo"]),
        upperBound=int(bounds["hi"]) + 1,
        numPartitions=partitions,
        properties=properties,
    )


def read_keys(spark: SparkSession, url: str, table: str, keys: list[str], properties: dict[str, str], **kwargs) -> DataFrame:
    """Only the key columns of a stored table."""
    return read_table(spark, url, table, properties, **kwargs).select(*keys)


def append_table(rows: DataFrame, url: str, table: str, properties: dict[str, str], batch_size: int = 10_000) -> None:
    """Append rows to a stored table with batched inserts."""
    rows.write.option("batchsize", batch_size).jdbc(url, table, mode="append", properties=properties)
