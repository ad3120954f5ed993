"""The curated tables, kept as tables of one database in Spark's catalog.

Rows are added with ``insertInto``. A load that stops between tables, or while adding, needs no
clean-up: the next one adds what is missing. An update writes the next state of a table to a
folder of its own and then moves the table there, so readers see the old state or the new one.

Several tables can move together. Their new folders are first written down as the table
``pending_moves``, whose appearance in the catalog decides: before it none has moved, after it
every store that opens the database completes the moves. One writer at a time may update a
database; an update fails if rows were added since the store last read the table.

Folders left by an update stay on storage. They hold erased reviews until an operator removes
them (see the README).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placeyard import schemas
from placeyard.functions.times import utc_instant

PENDING = "pending_moves"


class TableStore:
    """The tables of ``database``, which is created if missing, under ``folder`` if given."""

    def __init__(
        self, spark: SparkSession, database: str, folder: str | None = None, table_schemas: dict[str, T.StructType] | None = None
    ):
        self.spark, self.database = spark, database
        self.schemas = dict(table_schemas or schemas.STORED_TABLES)
        self._files: dict[str, set[str]] = {}
        place = f" LOCATION '{folder}'" if folder else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{place}")
        self.folder = spark.catalog.getDatabase(database).locationUri.rstrip("/")
        self._complete_moves()

    def _named(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    # -- reads -----------------------------------------------------------------------------
    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self._named(name))

    def read(self, name: str) -> DataFrame:
        """The whole stored table as it is now; raises if it was never created."""
        table = self.spark.table(self._named(name))
        self._files[name] = set(table.inputFiles())
        return table

    def read_keys(self, name: str, keys: list[str]) -> DataFrame:
        """Only the key columns of a stored table; the scan reads no other column."""
        return self.read(name).select(*keys)

    def read_or_empty(self, name: str) -> DataFrame:
        """The stored table, or an empty typed relation when the table is absent.

        Only absence counts as empty; any other read error propagates.
        """
        if not self.exists(name):
            return self.spark.createDataFrame([], self.schemas[name])
        return self.read(name)

    # -- writes ----------------------------------------------------------------------------
    def ensure_tables(self, names: list[str] | None = None) -> list[str]:
        """Create every missing table empty with its declared schema; return the created ones."""
        created = [name for name in names or self.schemas if not self.exists(name)]
        for name in created:
            self.spark.catalog.createTable(self._named(name), schema=self.schemas[name], source="parquet")
        return created

    def append(self, name: str, rows: DataFrame) -> None:
        """Add rows to a table; a missing table starts with them."""
        self.ensure_tables([name])
        self._fitted(name, rows).write.insertInto(self._named(name))
        self._files.pop(name, None)

    def replace(self, next_states: dict[str, DataFrame]) -> None:
        """Write the next state of several tables, then move all of them there."""
        self.ensure_tables(list(next_states))
        folders = {name: f"{self.folder}/{name}-{uuid.uuid4().hex[:12]}" for name in next_states}
        for name, rows in next_states.items():
            self._fitted(name, rows).write.parquet(folders[name])
        for name in next_states:
            self.spark.catalog.refreshTable(self._named(name))
            if name in self._files and set(self.spark.table(self._named(name)).inputFiles()) != self._files[name]:
                raise RuntimeError(f"{name} was changed by another writer while its next state was written")
        moves = self.spark.createDataFrame(list(folders.items()), "table_name string, folder string")
        moves.coalesce(1).write.option("path", f"{self.folder}/moves-{uuid.uuid4().hex[:12]}").saveAsTable(self._named(PENDING))
        self._complete_moves()

    def _complete_moves(self) -> None:
        if not self.exists(PENDING):
            return
        for move in self.spark.table(self._named(PENDING)).collect():
            self.spark.sql(f"ALTER TABLE {self._named(move.table_name)} SET LOCATION '{move.folder}'")
            self.spark.catalog.refreshTable(self._named(move.table_name))
            self._files.pop(move.table_name, None)
        self.spark.sql(f"DROP TABLE {self._named(PENDING)}")  # its files stay, as the table has a path of its own

    def _fitted(self, name: str, rows: DataFrame) -> DataFrame:
        """Columns in the table's order; times without zone are UTC."""
        columns = []
        for field in self.schemas[name].fields:
            zoneless = rows.schema[field.name].dataType == T.TimestampNTZType() and field.dataType == T.TimestampType()
            columns.append(utc_instant(F.col(field.name)).alias(field.name) if zoneless else F.col(field.name))
        return rows.select(*columns)

    def describe(self) -> DataFrame:
        """One row per column of every stored table: table_name, ordinal, column_name, data_type."""
        rows = [
            (name, i, field.name, field.dataType.simpleString())
            for name in self.schemas if self.exists(name)
            for i, field in enumerate(self.read(name).schema.fields, start=1)
        ]
        return self.spark.createDataFrame(rows, "table_name string, ordinal int, column_name string, data_type string")
