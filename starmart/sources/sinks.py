"""Relational sinks for the published warehouse, and Parquet/CSV writers.

A sink writes a DataFrame to a named table with an explicit save mode
(``append``, ``overwrite`` or ``errorifexists``; there is no default) and reads
tables back. A row limit publishes only a part of a large table, for a trial or a small server. ``JdbcSink`` writes through Spark's JDBC data source, in parallel
from the executors with a batch size per insert; ``CatalogSink`` writes managed
Parquet tables of a Spark SQL database at a given location. Write errors are
never swallowed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

#: For writing and reading: text keeps its edge spaces, quotes are doubled, and fields may hold line ends.
CSV_FORMAT = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "escape": '"',
              "multiLine": "true"}
SAVE_MODES = ("append", "overwrite", "errorifexists")


def _check_mode(mode: str) -> str:
    if mode not in SAVE_MODES:
        raise ValueError(f"mode must be one of {SAVE_MODES}, got {mode!r}")
    return mode


def limited(df: DataFrame, limit: int | None) -> DataFrame:
    """At most ``limit`` rows of ``df``; all of them without a limit."""
    return df if limit is None else df.limit(limit)


class JdbcSink:
    """Tables of a relational database reached through a JDBC URL."""

    def __init__(self, spark: SparkSession, url: str, properties: dict | None = None, batch_size: int = 25000,
                 num_partitions: int | None = None):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.batch_size = batch_size
        self.num_partitions = num_partitions

    def write(self, df: DataFrame, table: str, mode: str, limit: int | None = None) -> None:
        writer = limited(df, limit).write.mode(_check_mode(mode)).option("batchsize", str(self.batch_size))
        if self.num_partitions:
            writer = writer.option("numPartitions", str(self.num_partitions))
        writer.jdbc(self.url, table, properties=self.properties)

    def read(self, table: str) -> DataFrame:
        return self.spark.read.jdbc(self.url, table, properties=self.properties)

    def exists(self, table: str) -> bool:
        try:
            self.read(table).schema
            return True
        except AnalysisException:
            return False
        except Exception as err:  # the JDBC driver reports a missing table as a SQL error
            if "not exist" in str(err).lower() or "not found" in str(err).lower():
                return False
            raise


class CatalogSink:
    """Parquet tables of one Spark SQL database stored under ``location``."""

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark = spark
        self.database = database
        self.location = location.rstrip("/")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.location}'")

    def _name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def write(self, df: DataFrame, table: str, mode: str, limit: int | None = None) -> None:
        (limited(df, limit).write.mode(_check_mode(mode)).format("parquet")
         .option("path", f"{self.location}/{table}").saveAsTable(self._name(table)))

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self._name(table))

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"`{self.database}`.`{table}`")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything is at ``path``. A folder that is there but cannot be read raises."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def export_csv(df: DataFrame, path: str, order_by: list, mode: str = "overwrite") -> None:
    """Write a sorted CSV report with a header row; NULL is an empty field.

    Rows are range-partitioned by the sort order, so the part files read in
    name order give the sorted report without funnelling it through one task.
    """
    df.orderBy(*order_by).write.mode(mode).options(**CSV_FORMAT).csv(path)
