"""Loading the lines of title dump files into a typed table, with damaged lines set aside.

Lines are split here rather than by a CSV reader, so that every line keeps its
file and number, empty text stays apart from NULL, and nothing is silently mended.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.schemas import RAW_SCHEMAS, not_null_columns
from starmart.session import work_root

TITLE_FIELDS = RAW_SCHEMAS["title_basics"].fields
NUMBERS = [f.name for f in TITLE_FIELDS if f.dataType.typeName() == "integer"]
STORED = "file string, line_no bigint, reason string, line string, " + ", ".join(
    f"{f.name} {f.dataType.simpleString()}" for f in TITLE_FIELDS) + ", outcome string"


def _any(conditions: list[Column]) -> Column:
    return F.greatest(*[F.coalesce(c, F.lit(False)) for c in conditions])


def parse_title_lines(lines: DataFrame) -> DataFrame:
    """(file, line_no, line, reason, title fields) of every line but the files' headers.

    ``reason`` is the first that holds of fields (not nine), required (a missing value), type (not a 32-bit whole
    number) and check (a value out of range); these lines have no title fields. Loaded lines have no reason.
    """
    parts = F.split("line", "\t", -1)
    rows = lines.where("line_no > 1").select("file", "line_no", "line", parts.alias("_parts"))
    text = {f.name: F.nullif(F.get("_parts", F.lit(i)), F.lit("\\N")) for i, f in enumerate(TITLE_FIELDS)}
    number = {c: F.when(text[c].rlike(r"\A-?[0-9]+\z"), text[c].try_cast("int")) for c in NUMBERS}
    reason = (F.when(F.size("_parts") != len(TITLE_FIELDS), "fields")
              .when(_any([text[c].isNull() for c in not_null_columns("title_basics")]), "required")
              .when(_any([text[c].isNotNull() & number[c].isNull() for c in NUMBERS]), "type")
              .when(_any([~number["isAdult"].isin(0, 1), number["runtimeMinutes"] <= 0]), "check"))
    values = [F.when(F.col("reason").isNull(), number.get(f.name, text[f.name])).alias(f.name) for f in TITLE_FIELDS]
    return rows.withColumn("reason", reason).select("file", "line_no", "reason", "line", *values)


def load_title_lines(lines: DataFrame, out: str) -> DataFrame:
    """Write the parsed lines to ``out``, overwriting, and return them.

    One pass over the input fills two folders: ``outcome=loaded`` is the typed title table, ``outcome=quarantined``
    has the damaged lines unchanged, with their file, number and reason.
    """
    parsed = parse_title_lines(lines)
    (parsed.withColumn("outcome", F.when(F.col("reason").isNull(), "loaded").otherwise("quarantined"))
     .withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))
     .write.mode("overwrite").partitionBy("outcome").parquet(out))
    return lines.sparkSession.read.schema(STORED).parquet(out)


def load_title_dump(spark: SparkSession, root: str) -> DataFrame:
    """Load all title dump lines of ``root``; one row per line with its title or the reason why it has none."""
    lines = spark.read.parquet(f"{root}/title_dump_lines.parquet")
    return load_title_lines(lines, f"{work_root(spark, 'title-dump')}/titles").drop("line", "outcome")
