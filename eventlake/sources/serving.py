"""Serving stores: where loads publish gold rows for dashboards, all or nothing.

A load first writes its rows where nobody reads them (staging) and then
makes them part of the table in one step, so readers see the table before or
after a load, never in between. Both stores have the methods the loads in
``eventlake.plans.loads`` call: ``create``, ``current``, ``read``, ``stage``,
``staged``, ``publish`` and ``merge``.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


#: PostgreSQL types of the columns that serving tables have.
SQL_TYPES = {"timestamp_ntz": "TIMESTAMP", "timestamp": "TIMESTAMPTZ", "string": "TEXT", "bigint": "BIGINT", "date": "DATE"}


class LoadConflict(RuntimeError):
    """The table changed while a load was preparing its rows."""


@dataclass
class FolderStore:
    """Tables as catalog views over Parquet folders.

    Each load writes a folder of its own under ``root``. The table's view lists the folders that count, and
    publishing redefines it in one catalog change. An append adds a folder to the view, or merges all folders into
    one when there are ``max_folders``; a full refresh leaves one. Sessions see each other's tables when they share a
    catalog. The view of a table is named ``prefix`` plus the table's name; give each store a prefix or a database of
    its own.
    """

    spark: SparkSession
    root: str
    database: str = "default"
    prefix: str = ""
    max_folders: int = 32

    def _view(self, table: str) -> str:
        return f"`{self.database}`.`{self.prefix}{table}`"

    def _folder(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}/part-"

    def create(self, table: str, schema: StructType, keys: tuple[str, ...] = ()) -> None:
        """Start the table without rows if it is absent.

        A view of that name that lists anything but this store's folders is left alone and raises an error. ``keys``
        are checked by the loads, not by the folders.
        """
        if self.spark.catalog.tableExists(self._view(table)):
            if self._folder(table) not in self.current(table):
                raise ValueError(f"{self._view(table)} exists and doesn't belong to this store")
            return
        part = self.stage(table, self.spark.createDataFrame([], schema))
        self.spark.sql(f"CREATE VIEW {self._view(table)} AS SELECT * FROM parquet.`{part}`")

    def current(self, table: str) -> str:
        """The view's query, which changes with every load; empty for an ordinary table of that name."""
        described = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self._view(table)}")
        text = described.where(F.col("col_name") == "View Text").first()
        return text["data_type"] if text else ""

    def read(self, table: str) -> DataFrame:
        """The table's published rows."""
        return self.spark.table(self._view(table))

    def stage(self, table: str, rows: DataFrame, partition_by: tuple[str, ...] = ()) -> str:
        """Write rows into a new folder that the table does not list yet; returns its path."""
        part = f"{self._folder(table)}{uuid.uuid4().hex}"
        rows.write.partitionBy(*partition_by).parquet(part)
        return part

    def staged(self, part: str) -> DataFrame:
        return self.spark.read.parquet(part)

    @contextmanager
    def _alone(self, table: str) -> Iterator[None]:
        """Keep other loads from publishing: the catalog lets only one of them create the view that marks it."""
        mark = self._view(f"{table}_publishing")
        try:
            self.spark.sql(f"CREATE VIEW {mark} AS SELECT 1 AS held")
        except AnalysisException as exc:
            raise LoadConflict(f"another load is publishing {table}; if that one was killed, drop the view {mark}") from exc
        try:
            yield
        finally:
            self.spark.sql(f"DROP VIEW {mark}")

    def publish(self, table: str, part: str, replace: bool, seen: str) -> None:
        """Make the table the staged rows (replace), or add them to it.

        ``seen`` is what ``current`` gave when the load began; the load fails
        if another one was published since.
        """
        if not replace and seen.count("parquet.`") >= self.max_folders:
            part, replace = self.stage(table, self.spark.sql(seen).unionByName(self.staged(part))), True
        rows = f"SELECT * FROM parquet.`{part}`"
        with self._alone(table):
            if self.current(table) != seen:
                raise LoadConflict(f"{table} changed during the load")
            self.spark.sql(f"ALTER VIEW {self._view(table)} AS {rows if replace else f'{seen} UNION ALL {rows}'}")

    def merge(self, table: str, part: str, keys: tuple[str, ...], seen: str) -> None:
        """Put the staged rows in place of those with the same keys, and add the others, in one step."""
        changes = self.staged(part)
        kept = self.read(table).join(changes, list(keys), "left_anti")
        self.publish(table, self.stage(table, kept.unionByName(changes)), replace=True, seen=seen)


@dataclass
class JdbcStore:
    """Serving tables in PostgreSQL; rows go to a staging table, then one transaction moves them."""

    spark: SparkSession
    url: str
    properties: dict

    def connect(self):
        """A connection for the statements that must share one transaction."""
        jvm = self.spark._jvm
        props = jvm.java.util.Properties()
        for key, val in self.properties.items():
            props.setProperty(key, str(val))
        return jvm.java.sql.DriverManager.getConnection(self.url, props)

    @contextmanager
    def _transaction(self) -> Iterator:
        """A statement whose changes all hold at the end, or none of them."""
        conn = self.connect()
        try:
            conn.setAutoCommit(False)
            yield conn.createStatement()
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            conn.close()

    def create(self, table: str, schema: StructType, keys: tuple[str, ...] = ()) -> None:
        """Create the table with ``keys`` as its primary key, unless it exists."""
        columns = [f"{f.name} {SQL_TYPES[f.dataType.simpleString()]}" for f in schema.fields]
        key = [f"PRIMARY KEY ({', '.join(keys)})"] if keys else []
        with self._transaction() as stmt:
            stmt.execute(f"CREATE TABLE IF NOT EXISTS {table} ({', '.join(columns + key)})")

    def read(self, table: str) -> DataFrame:
        return self.spark.read.jdbc(self.url, table, properties=self.properties)

    @staticmethod
    def _content(stmt, table: str) -> str:
        """Number and checksum of the table's rows, computed by the database."""
        found = stmt.executeQuery(f"SELECT count(*) || ':' || coalesce(sum(hashtext(t::text)::bigint), 0) FROM {table} t")
        found.next()
        return found.getString(1)

    def current(self, table: str) -> str:
        """A checksum of the table, which changes with every load that changes rows."""
        with self._transaction() as stmt:
            return self._content(stmt, table)

    def stage(self, table: str, rows: DataFrame, batchsize: int = 10_000, partitions: int = 8) -> str:
        """Write rows into a new staging table, columns in the target's order; returns its name."""
        name = f"{table}_staging_{uuid.uuid4().hex[:8]}"
        ordered = rows.select(*self.read(table).columns).coalesce(partitions)
        ordered.write.option("batchsize", str(batchsize)).jdbc(self.url, name, mode="errorifexists", properties=self.properties)
        return name

    def staged(self, part: str) -> DataFrame:
        return self.read(part)

    @contextmanager
    def _change(self, table: str, part: str, seen: str) -> Iterator:
        """A transaction that holds the table's lock, if no other load changed it; drops the staging table at its end."""
        with self._transaction() as stmt:
            stmt.execute(f"LOCK TABLE {table} IN EXCLUSIVE MODE")
            if self._content(stmt, table) != seen:
                raise LoadConflict(f"{table} changed during the load")
            yield stmt
            stmt.executeUpdate(f"DROP TABLE {part}")

    def publish(self, table: str, part: str, replace: bool, seen: str) -> None:
        """Move the staged rows into the table in one transaction; the lock keeps other loads out until it ends."""
        with self._change(table, part, seen) as stmt:
            if replace:
                stmt.executeUpdate(f"DELETE FROM {table}")
            stmt.executeUpdate(f"INSERT INTO {table} SELECT * FROM {part}")

    def merge(self, table: str, part: str, keys: tuple[str, ...], seen: str) -> None:
        """Insert the staged rows, or update those with the same primary key, in one transaction."""
        values = ", ".join(f"{c} = excluded.{c}" for c in self.read(table).columns if c not in keys)
        with self._change(table, part, seen) as stmt:
            stmt.executeUpdate(f"INSERT INTO {table} SELECT * FROM {part} ON CONFLICT ({', '.join(keys)}) DO UPDATE SET {values}")
