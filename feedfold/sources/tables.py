"""Table stores: a namespace of typed tables in Spark's catalog, or a JDBC database.

Staging and published tables are written with the DataFrame writer: ``saveAsTable`` to
replace a table, ``insertInto`` to append by column position, and ``spark.table`` to read
it back.  A ``TableStore`` is one catalog database whose files live in a shared folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedfold.session import wide_rows


class TableStore:
    """A namespace (catalog database) of typed tables stored under one folder."""

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = spark
        self.database = database
        self.location = location

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def create_namespace(self) -> None:
        """Create the database when it is absent; an existing one is left as it is."""
        where = f" LOCATION '{self.location}'" if self.location else ""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`{where}")

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Replace one table with ``df`` (other tables stay) and return it read back.

        The rows go to a new folder first and the table then points there, so a stopped write
        leaves the old table, and its files never stand in the way of the next try.
        """
        self.create_namespace()
        path = self._new_folder(name)
        with wide_rows(self.spark):
            df.write.parquet(path)
        self._point(name, df.schema, path)
        return self.read(name)

    def _new_folder(self, name: str) -> str:
        root = self.spark.catalog.getDatabase(self.database).locationUri
        return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"

    def _point(self, name: str, schema: T.StructType, path: str) -> None:
        """Let the table read the files under ``path``, in one step if its columns stay the same."""
        columns = [(f.name, f.dataType) for f in schema.fields]
        if self.exists(name) and [(f.name, f.dataType) for f in self.read(name).schema.fields] == columns:
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET LOCATION '{path}'")
            self.spark.catalog.refreshTable(self.qualified(name))
            return
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")
        listed = ", ".join(f"`{column}` {kind.simpleString()}" for column, kind in columns)
        self.spark.sql(f"CREATE TABLE {self.qualified(name)} ({listed}) USING parquet LOCATION '{path}'")

    def create_empty(self, name: str, schema: T.StructType) -> None:
        """Create an empty typed table, replacing any table of that name."""
        self.replace(name, self.spark.createDataFrame([], schema))

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows binding columns by position, as a positional INSERT does."""
        target = self.spark.table(self.qualified(name)).schema
        if len(df.columns) != len(target.fields):
            raise ValueError(f"{name}: expected {len(target.fields)} columns, got {len(df.columns)}")
        df.write.insertInto(self.qualified(name), overwrite=False)

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def tables(self) -> list[str]:
        return [t.name for t in self.spark.catalog.listTables(self.database)]

    def audit(self) -> DataFrame:
        """(table, n_rows, n_columns) for every table of the namespace, in one union of counts."""
        parts = [self.read(name).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table"), "n_rows", F.lit(len(self.read(name).columns)).alias("n_columns"))
            for name in sorted(self.tables())]
        if not parts:
            return self.spark.createDataFrame([], "table string, n_rows bigint, n_columns int")
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


class JdbcStore:
    """A table namespace in a database reached over JDBC.

    Writes use Spark's JDBC writer, which binds values as parameters and batches inserts;
    ``column_types`` sets the declared column types when a table is created.  Each task commits
    on its own, so a task that runs twice can insert its rows twice; ``replace`` and ``load``
    both allow for that.
    """

    ROW_ID = "load_row"  # tells the rows of a loaded table apart
    TASK_SHIFT = 33  # Spark numbers the rows of its n-th task from n << 33

    def __init__(self, spark: SparkSession, url: str, properties: dict[str, str] | None = None,
                 num_partitions: int = 8, batch_size: int = 10000):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.num_partitions = num_partitions
        self.batch_size = batch_size

    def _write(self, name: str, df: DataFrame, mode: str, column_types: str | None = None) -> None:
        writer = (df.write.mode(mode).option("numPartitions", str(self.num_partitions))
                  .option("batchsize", str(self.batch_size)))
        if column_types:
            writer = writer.option("createTableColumnTypes", column_types)
        writer.jdbc(self.url, name, properties=self.properties)

    def read(self, name: str, predicates: list[str] | None = None) -> DataFrame:
        """The whole table, with one task for each of ``predicates``, which must not overlap."""
        return self.spark.read.jdbc(self.url, name, predicates=predicates, properties=self.properties)

    def replace(self, name: str, df: DataFrame, column_types: str | None = None, attempts: int = 3) -> DataFrame:
        """Drop the table if present, create it from ``df`` and return it read back.

        A stop leaves a part of the table, which the next call replaces.  Rows are counted in the
        database afterwards and all written again if a repeated task doubled some.  ``df`` must
        give the same rows each time; checkpoint it if it doesn't.
        """
        expected = df.count()
        for _ in range(attempts):
            self._write(name, df, "overwrite", column_types)
            if self.read(name).count() == expected:
                return self.read(name)
        raise RuntimeError(f"{name} did not hold its {expected} rows after {attempts} attempts")

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows binding columns by position; another number of columns is an error."""
        target = self.read(name).columns
        if len(df.columns) != len(target):
            raise ValueError(f"{name}: expected {len(target)} columns, got {len(df.columns)}")
        self._write(name, df.toDF(*target), "append")

    def load(self, name: str, df: DataFrame) -> DataFrame:
        """Create a large table anew, append every row once and return the rows read back.

        The rows are numbered and kept in the shared folder first.  A task that runs twice then
        inserts the same numbers again, and reading keeps one row of each, so a large load need
        not start over.  The number is a further column of the table, ``load_row``.
        """
        columns = [F.col(f"`{c}`") for c in df.columns]
        numbered = df.select(F.monotonically_increasing_id().alias(self.ROW_ID), *columns).checkpoint()
        self._write(name, numbered.limit(0), "overwrite")
        self.append(name, numbered)
        loaded = self.read_loaded(name)
        expected, found = numbered.count(), loaded.count()
        if found != expected:
            raise RuntimeError(f"{name} holds {found} of {expected} rows")
        return loaded

    def read_loaded(self, name: str) -> DataFrame:
        """A table written by ``load``, read in parallel by the tasks that numbered its rows."""
        last = self.read(name).agg(F.max(self.ROW_ID)).first()[0] or 0
        ranges = [f"{self.ROW_ID} >= {task << self.TASK_SHIFT} AND {self.ROW_ID} < {(task + 1) << self.TASK_SHIFT}"
                  for task in range((last >> self.TASK_SHIFT) + 1)]
        return self.read(name, ranges).dropDuplicates([self.ROW_ID]).drop(self.ROW_ID)
