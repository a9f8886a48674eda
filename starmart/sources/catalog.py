"""Typed access to the raw catalogue tables.

Tables are Parquet, one per name, read with their declared schema so no type
is inferred. ``RawTables`` reads lazily and memoizes the DataFrame objects, so
one job plans each scan once and Catalyst prunes columns and pushes filters
into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.schemas import RAW_SCHEMAS


def table_path(root: str, name: str, layout: str = "{name}.parquet") -> str:
    return f"{root.rstrip('/')}/{layout.format(name=name)}"


def read_raw(spark: SparkSession, root: str, name: str, layout: str = "{name}.parquet") -> DataFrame:
    """Read one raw table as Parquet with its declared schema."""
    schema = RAW_SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(root, name, layout))
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class RawTables:
    """The raw inputs of the warehouse under one root folder."""

    def __init__(self, spark: SparkSession, root: str, layout: str = "{name}.parquet"):
        self.spark = spark
        self.root = root
        self.layout = layout
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_raw(self.spark, self.root, name, self.layout)
        return self._frames[name]

    def override(self, name: str, df: DataFrame) -> None:
        """Use ``df`` in place of the stored table, e.g. a rewritten or staged copy."""
        self._frames[name] = df

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return self[name]
        raise AttributeError(name)
