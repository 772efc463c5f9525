"""The warehouse: a Spark database of Parquet tables with create, drop, reset,
append, overwrite and a clustered (bucketed and sorted) layout.

Tables are managed tables of a database created with its own LOCATION, so a drop
removes exactly the files of that table. Writes go through ``insertInto`` after
``conform``: columns are selected in stored order (``insertInto`` binds by
position), cast to the declared types and guarded for required columns.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunedeck import schemas
from tunedeck.operators.conform import conform
from tunedeck.schemas import TableSpec
from tunedeck.session import new_run_dir

_DDL_TYPES = {
    "string": "STRING",
    "int": "INT",
    "bigint": "BIGINT",
    "smallint": "SMALLINT",
    "timestamp_ntz": "TIMESTAMP_NTZ",
    "decimal(18,0)": "DECIMAL(18,0)",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "double": "DOUBLE",
}


def _ddl_columns(spec: TableSpec) -> str:
    return ", ".join(f"`{f.name}` {_DDL_TYPES[f.dataType.simpleString()]}" for f in spec.schema.fields)


class Warehouse:
    """One database of warehouse tables, at ``location`` if it is new.

    An existing ``database`` is used as it stands, so that jobs can load into it
    one after the other. It lasts as long as the session's catalog does.

    ``buckets`` sets the bucket count of the clustered layout; size it so one
    bucket of the largest table fits a task comfortably (for example total bytes
    / 256 MB), and keep it equal across tables that are joined on their keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        database: str | None = None,
        buckets: int = 8,
        clustered: bool = False,
    ):
        self.spark = spark
        self.clustered = clustered
        self.database = database or f"tunedeck_{uuid.uuid4().hex[:12]}"
        self.buckets = buckets
        place = f" LOCATION '{location.rstrip('/')}'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`{place}")

    @classmethod
    def fresh(
        cls, spark: SparkSession, label: str = "warehouse", buckets: int = 8, clustered: bool = False
    ) -> Warehouse:
        """A new, empty warehouse in a run folder under the cluster's work folder."""
        return cls(spark, new_run_dir(spark, label), buckets=buckets, clustered=clustered)

    def name(self, spec: TableSpec | str) -> str:
        t = spec if isinstance(spec, str) else spec.name
        return f"`{self.database}`.`{t}`"

    def exists(self, spec: TableSpec | str) -> bool:
        t = spec if isinstance(spec, str) else spec.name
        return self.spark.catalog.tableExists(f"`{self.database}`.`{t}`")

    # Schema management -------------------------------------------------------------

    def create_table(self, spec: TableSpec) -> None:
        """CREATE TABLE IF NOT EXISTS, optionally bucketed by key and sorted.

        In the clustered layout a keyed table is bucketed by its key (rows with
        equal keys share a file) and sorted by its sort columns within buckets;
        an unkeyed table keeps its rows unbucketed and is written range-sorted.
        """
        layout = ""
        if self.clustered and spec.key:
            sort = f" SORTED BY ({', '.join(spec.sort_by)})" if spec.sort_by else ""
            layout = f" CLUSTERED BY ({spec.key}){sort} INTO {self.buckets} BUCKETS"
        if spec.partition_by:  # an overwrite then replaces the partitions it brings and no others
            layout = f" OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({spec.partition_by}){layout}"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(spec)} ({_ddl_columns(spec)}) USING parquet{layout}"
        )

    def drop_table(self, spec: TableSpec | str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(spec)}")

    def reset(self, specs: Iterable[TableSpec] = schemas.ALL_TABLES) -> None:
        """Drop every table, then create them all empty."""
        specs = list(specs)
        for s in specs:
            self.drop_table(s)
        for s in specs:
            self.create_table(s)

    # Data -------------------------------------------------------------------------

    def table(self, spec: TableSpec | str) -> DataFrame:
        return self.spark.table(self.name(spec))

    def append(self, spec: TableSpec, df: DataFrame) -> None:
        self._write(spec, df, overwrite=False)

    def overwrite(self, spec: TableSpec, df: DataFrame) -> None:
        self._write(spec, df, overwrite=True)

    def _write(self, spec: TableSpec, df: DataFrame, overwrite: bool) -> None:
        if not self.exists(spec):
            self.create_table(spec)
        self._laid_out(spec, df).write.insertInto(self.name(spec), overwrite=overwrite)

    def _laid_out(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Rows in the table's columns, dealt to tasks as the clustered layout asks."""
        out = conform(df, spec)
        if self.clustered and spec.sort_by and not spec.key:
            # Unkeyed sorted table (time): range-partition and sort, so files hold
            # disjoint, ordered start_time ranges with tight min/max statistics.
            out = out.repartitionByRange(*spec.sort_by).sortWithinPartitions(*spec.sort_by)
        elif self.clustered and spec.key:
            out = out.repartition(self.buckets, spec.key)  # one task, and so one file, per bucket
        return out

    def row_counts(self, specs: Iterable[TableSpec] = schemas.ALL_TABLES) -> DataFrame:
        parts = [
            self.table(s).agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(s.name).alias("table_name"), "n_rows"
            )
            for s in specs
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
