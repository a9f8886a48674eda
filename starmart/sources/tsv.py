"""Tab-separated dumps in the public catalogue format.

UTF-8 text, one header row, tab between fields, ``\\N`` for NULL and no quoting
or escaping: a double quote or backslash inside a value is an ordinary
character. Spark's CSV reader and writer handle this with the quote character
switched off (``quote='\\u0000'``) and whitespace kept as it is. An empty field
reads as NULL; the format's own NULL marker is ``\\N``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TSV_READ_OPTIONS = {
    "sep": "\t",
    "header": "true",
    "nullValue": "\\N",
    "quote": "\u0000",
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

TSV_WRITE_OPTIONS = {
    "sep": "\t",
    "header": "true",
    "nullValue": "\\N",
    "quote": "\u0000",
    "escapeQuotes": "false",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def read_tsv(spark: SparkSession, path: str, schema: T.StructType, damaged: str | None = None) -> DataFrame:
    """Read a dump with a declared schema; nothing is inferred.

    ``damaged`` names an additional column for the whole text of each line that does not fit the schema.
    """
    reader = spark.read.options(**TSV_READ_OPTIONS)
    if damaged:
        schema = T.StructType([*schema.fields, T.StructField(damaged, T.StringType())])
        reader = reader.option("columnNameOfCorruptRecord", damaged)
    return reader.schema(schema).csv(path)


def write_tsv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as a dump folder: one header row per part file."""
    df.write.mode(mode).options(**TSV_WRITE_OPTIONS).csv(path)


def dump_path(root: str, table: str) -> str:
    """Where the public dumps keep a table: ``<name.with.dots>.tsv/data.tsv``."""
    return f"{root.rstrip('/')}/{table.replace('_', '.')}.tsv/data.tsv"
