"""Parquet tables in the session catalog, with crash-safe writes."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.types import StructType

from gaugeworks.errors import JobError
from gaugeworks.folders import Folder
from gaugeworks.operators.frames import cached, create_literal_df
from gaugeworks.operators.joins import lookup

_DYNAMIC_OVERWRITE = "'partitionOverwriteMode' = 'dynamic'"
# Marker file that is non-empty if and only if staged partitions are waiting to be swapped in.
_SWAP_DUE = "_SWAP_DUE"


@dataclass(frozen=True)
class TableLayout:
    """A table's schema and partitioning. Partition columns must come last in the DDL."""

    ddl: str
    partition_by: tuple[str, ...] = ()


@dataclass(frozen=True)
class Table:
    """A table identified by its catalog name, ``table`` or ``database.table``.

    Files are stored in numbered version folders under the database location. The table is external,
    so a session without a metastore can re-register it by calling ``create``. Concurrent writers
    are not supported.
    """

    spark: SparkSession
    name: str
    layout: TableLayout

    @cached_property
    def schema(self) -> StructType:
        """The declared table schema."""
        return StructType.fromDDL(self.layout.ddl)

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def create(self) -> "Table":
        """Create the table if it does not exist, and complete any interrupted upsert."""
        if self.exists():
            self._check_layout()
        else:
            self._register()
        if self.layout.partition_by:
            self._finish_swap()
        return self

    def read(self) -> DataFrame:
        """Refresh the table and return its current contents."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def partitions(self) -> DataFrame:
        """List the date or numeric values of the first partition column, using only the catalog."""
        column = self.layout.partition_by[0]
        paths = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        values = sorted({re.split("[=/]", path)[1] for (path,) in paths})
        values_df = create_literal_df(
            self.spark, [(value,) for value in values], f"{column} string"
        )
        # The null partition has a placeholder name, which the cast converts back to null.
        return values_df.select(col(column).try_cast(self.schema[column].dataType))

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read the partitions that match ``df`` on the first partition column."""
        # Read first: refreshing the table invalidates any cached DataFrame derived from it.
        existing_df = self.read()
        column = self.layout.partition_by[0]
        partitions = [row[0] for row in df.select(column).distinct().collect()]
        partition_filter = col(column).isin(partitions) | (
            isnull(column) & lit(None in partitions)
        )
        return existing_df.filter(partition_filter)

    def conformed(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the table schema, matching columns and nested fields by name."""
        return df.select(*self.schema.names).to(self.schema)

    def append(self, df: DataFrame) -> None:
        """Append rows to the table."""
        self.conformed(df).write.insertInto(self.name)

    def append_once(self, df: DataFrame, tag: str) -> None:
        """Append rows, using ``tag`` as an idempotency key.

        Rows are staged in a folder named after the tag, then moved into the table. A retry after a
        crash moves any remaining files. The emptied folder is kept to mark the tag as processed.
        """
        staging_folder = self._appended / tag
        if not staging_folder.is_complete():
            writer = self.conformed(df).write.partitionBy(*self.layout.partition_by)
            writer.parquet(staging_folder.uri, mode="overwrite")
            staging_folder.mark_complete()
        _move_part_files(staging_folder, self._current_version())
        if self.layout.partition_by:
            self.spark.catalog.recoverPartitions(self.name)

    def replace(self, df: DataFrame) -> None:
        """Overwrite an unpartitioned table, creating it if it does not exist.

        Rows are written to a new version folder, and the table location is updated once the write
        completes. Previous versions are retained for in-flight readers and for rollback.
        """
        if self.layout.partition_by:
            raise ValueError(f"{self.name} is partitioned; use replace_partitions")
        if self._version(0).has("_spark_metadata") or self._appended.exists():
            raise JobError(
                f"a stream appends to table {self.name}; replace another table"
            )
        table_exists = self.exists()
        if table_exists:
            self._check_layout()
        version = self._version(max(self._version_numbers(), default=0) + 1)
        self.conformed(df).write.parquet(version.uri)
        version.mark_complete()
        if table_exists:
            self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION ?", [version.uri])
        else:
            self._register()

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self.conformed(df).write.insertInto(self.name, overwrite=True)

    def rewrite_partitions(self, df: DataFrame) -> None:
        """Like ``replace_partitions``, for rows that are derived from the table itself.

        Spark swaps partitions one by one, so a crash in between would destroy the input that a
        second attempt needs. The rows are therefore saved first, and ``create`` finishes the swap.
        """
        self.conformed(df).write.mode("overwrite").parquet(self._pending.uri)
        self._home.put(_SWAP_DUE, b"yes")
        self._finish_swap()

    def clear_partitions_of(self, df: DataFrame) -> None:
        """Delete the partitions present in ``df``. Requires exactly one partition column."""
        (column,) = self.layout.partition_by
        nulls = ", ".join(["NULL"] * (len(self.schema) - 1))
        for (value,) in df.select(col(column).cast("string")).distinct().collect():
            partition_spec = (
                f"PARTITION ({column} = {'NULL' if value is None else repr(value)})"
            )
            self.spark.sql(
                f"INSERT OVERWRITE {self.name} {partition_spec} SELECT {nulls} WHERE false"
            )
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {partition_spec}")

    def upsert(self, changes: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``changes``, replacing rows that match on ``keys`` and inserting the rest.

        The keys must determine the partition. Only partitions with changes are rewritten.
        """
        with cached(self.conformed(changes)) as changes:
            existing_df = self.read_partitions_of(changes)
            unchanged_df = lookup(
                existing_df, changes.select(*keys), *keys, how="left_anti"
            )
            merged_df = unchanged_df.unionByName(changes)
            self.rewrite_partitions(
                merged_df.hint("rebalance", *self.layout.partition_by)
            )

    @cached_property
    def _home(self) -> Folder:
        catalog = self.spark.catalog
        database, _, table = self.name.rpartition(".")
        location = catalog.getDatabase(
            database or catalog.currentDatabase()
        ).locationUri
        return Folder(self.spark, location) / table.lower()

    @property
    def _pending(self) -> Folder:
        return self._home / "pending"

    @property
    def _appended(self) -> Folder:
        return self._home / "appended"

    def _version(self, number: int) -> Folder:
        return self._home / f"v{number}"

    def _version_numbers(self) -> list[int]:
        return sorted(
            int(name[1:]) for name in self._home.names() if re.fullmatch(r"v\d+", name)
        )

    def _current_version(self) -> Folder:
        versions = [
            self._version(number) for number in reversed(self._version_numbers())
        ]
        return (
            next(filter(Folder.is_complete, versions), None)
            or self._version(0).create()
        )

    def _register(self) -> None:
        versions = self._version_numbers()
        location = self._current_version()
        partition_by = ", ".join(self.layout.partition_by)
        partition_clause = (
            f"OPTIONS ({_DYNAMIC_OVERWRITE}) PARTITIONED BY ({partition_by})"
        )
        self.spark.sql(
            f"CREATE TABLE {self.name} ({self.layout.ddl}) USING parquet "
            f"{partition_clause if partition_by else ''} LOCATION ?",
            [location.uri],
        )
        if partition_by and versions:
            self.spark.catalog.recoverPartitions(self.name)

    def _check_layout(self) -> None:
        if (
            self.spark.table(self.name).schema.simpleString()
            != self.schema.simpleString()
        ):
            raise JobError(f"table {self.name} exists, but not as ({self.layout.ddl})")
        if self.layout.partition_by:
            # Without dynamic overwrite, overwriting one partition would delete all the others.
            create_statement = self.spark.sql(f"SHOW CREATE TABLE {self.name}").first()[
                0
            ]
            if _DYNAMIC_OVERWRITE.lower() not in create_statement.lower():
                raise JobError(
                    f"table {self.name} lacks the option {_DYNAMIC_OVERWRITE}"
                )

    def _finish_swap(self) -> None:
        if self._home.size_of(_SWAP_DUE):
            self.replace_partitions(
                self.spark.read.schema(self.schema).parquet(self._pending.uri)
            )
            self._home.put(_SWAP_DUE)


def _move_part_files(source: Folder, target: Folder) -> None:
    for name in source.names():
        if "=" in name:
            _move_part_files(source / name, target / name)
        elif name.startswith("part-"):
            (source / name).move_to(target.create() / name)
