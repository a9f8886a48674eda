"""Data-quality audits as set-based checks.

The raw layer declares primary keys, foreign keys, NOT NULL, length and CHECK
constraints; instead of enforcing them row by row at load time, each audit
evaluates one kind of rule over whole tables with one aggregation per table,
so the cost is a scan (plus one join for foreign keys) however many rules
there are. A NULL passes length and CHECK rules, as in SQL.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.warehouse import Warehouse
from starmart.schemas import CATALOGUE_TABLES, CHECK_RULES, FOREIGN_KEYS, LENGTH_RULES, PRIMARY_KEYS, not_null_columns
from starmart.sources.catalog import RawTables


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def null_keys(df: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """NULL count per key column: (table_name, key_column, null_count)."""
    counts = df.agg(*[F.count_if(F.col(k).isNull()).alias(k) for k in keys])
    return counts.unpivot([], list(keys), "key_column", "null_count").select(
        F.lit(table).alias("table_name"), "key_column", F.col("null_count").cast("long"))


def key_counts(df: DataFrame, keys: Sequence[str], rows_per_partition: int = 500_000) -> DataFrame:
    """(keys, occurrences) for every key.

    Nearly all keys are unique, so counting before the shuffle saves nothing and holds all keys that a task reads in memory.
    Rows are dealt out by key first, to as many partitions as keep the keys of a task few at any size of the table.
    """
    parts = max(1, -(-df.count() // rows_per_partition))
    return df.select(*keys).repartition(parts, *keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))


def duplicate_keys(df: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """Every key held by two or more rows: (table_name, key_value, occurrences).

    NULL keys group together and are written as ``\\N`` in ``key_value``.
    """
    groups = key_counts(df, keys).where(F.col("occurrences") > 1)
    key_value = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("\\N")) for k in keys])
    return groups.select(F.lit(table).alias("table_name"), key_value.alias("key_value"), "occurrences")


def foreign_key_orphans(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str,
                        child_name: str, parent_name: str) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent value."""
    refs = child.select(F.col(child_col).alias("_k")).where(F.col("_k").isNotNull())
    keys = parent.select(F.col(parent_col).alias("_k")).distinct()
    orphans = refs.join(keys, "_k", "left_anti")
    return orphans.agg(F.count(F.lit(1)).alias("orphan_rows"), F.countDistinct("_k").alias("orphan_values")).select(
        F.lit(f"{child_name}.{child_col}").alias("child_column"), F.lit(f"{parent_name}.{parent_col}").alias(
            "parent_column"), "orphan_rows", "orphan_values")


def check_constraints(df: DataFrame, rules: Mapping[str, F.Column]) -> DataFrame:
    """Rows violating each rule (a rule is a Column that is true when the row passes)."""
    names = list(rules)
    counts = df.agg(*[F.count_if(~rules[n]).alias(f"_{i}") for i, n in enumerate(names)])
    pairs = F.array(*[F.struct(F.lit(n).alias("rule"), F.col(f"_{i}").cast("long").alias("violations"))
                      for i, n in enumerate(names)])
    return counts.select(F.inline(pairs))


def raw_rules(table: str) -> dict[str, F.Column]:
    """The declared rules of one raw table as named pass conditions."""
    rules: dict[str, F.Column] = {}
    for col in not_null_columns(table):
        rules[f"not_null:{table}.{col}"] = F.col(col).isNotNull()
    for t, col, limit in LENGTH_RULES:
        if t == table:
            rules[f"length:{table}.{col}"] = F.coalesce(F.length(col) <= limit, F.lit(True))
    for t, col, predicate in CHECK_RULES:
        if t == table:
            rules[f"check:{table}.{col}"] = F.coalesce(F.expr(predicate), F.lit(True))
    return rules


def validate_table(df: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """Row and column counts, NULL key values and duplicated-key rows, from one grouping."""
    groups = key_counts(df, keys).withColumnRenamed("occurrences", "_c")
    nulls = sum((F.col(k).isNull().cast("long") for k in keys), F.lit(0).cast("long"))
    stats = groups.agg(F.coalesce(F.sum("_c"), F.lit(0)).alias("row_count"),
                       F.coalesce(F.sum(nulls * F.col("_c")), F.lit(0)).alias("null_key_values"),
                       F.coalesce(F.sum(F.when(F.col("_c") > 1, F.col("_c"))), F.lit(0)).alias("duplicate_key_rows"))
    return stats.select(
        F.lit(table).alias("table_name"), F.col("row_count").cast("long"), F.lit(len(df.columns)).alias("column_count"),
        F.col("null_key_values").cast("long"), F.col("duplicate_key_rows").cast("long"),
        ((F.col("null_key_values") == 0) & (F.col("duplicate_key_rows") == 0)).alias("passed"))


# Keys of the warehouse tables that are validated.
WAREHOUSE_KEYS: dict[str, list[str]] = {
    "dim_person": ["sk_person"],
    "dim_profession": ["sk_profession"],
    "dim_genres": ["sk_genre"],
    "dim_title": ["sk_title"],
    "dim_roles": ["sk_role"],
    "bridge_profession_group": ["sk_person", "sk_profession"],
    "bridge_genres": ["sk_title", "sk_genre"],
    "bridge_kwn_titles": ["sk_title", "sk_person"],
    "fact_participations": ["sk_person", "sk_title", "sk_role"],
}


def validation_summary(tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]] = WAREHOUSE_KEYS) -> DataFrame:
    return _union([validate_table(tables[name], name, k) for name, k in keys.items()])


# Links of the three stars: (child table, child column, parent table, parent column).
WAREHOUSE_FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("fact_participations", "sk_person", "dim_person", "sk_person"),
    ("fact_participations", "sk_title", "dim_title", "sk_title"),
    ("fact_participations", "sk_role", "dim_roles", "sk_role"),
    ("fact_participations", "sk_genre_group", "bridge_genres", "sk_genre_group"),
    ("fact_participations", "sk_profession_group", "bridge_profession_group", "sk_profession_group"),
    ("fact_participations", "sk_kwn_title_group", "bridge_kwn_titles", "sk_kwn_title_group"),
    ("dim_roles", "sk_person", "dim_person", "sk_person"),
    ("dim_roles", "sk_title", "dim_title", "sk_title"),
    ("dim_person", "sk_profession_group", "bridge_profession_group", "sk_profession_group"),
    ("dim_title", "sk_genre_group", "bridge_genres", "sk_genre_group"),
    ("bridge_profession_group", "sk_profession", "dim_profession", "sk_profession"),
    ("bridge_genres", "sk_genre", "dim_genres", "sk_genre"),
    ("bridge_genres", "sk_title", "dim_title", "sk_title"),
    ("bridge_kwn_titles", "sk_title", "dim_title", "sk_title"),
    ("bridge_kwn_titles", "sk_person", "dim_person", "sk_person"),
    ("dim_episode", "sk_title", "dim_title", "sk_title"),
    ("dim_season", "sk_title", "dim_title", "sk_title"),
    ("fact_ratings", "sk_episode", "dim_episode", "sk_episode"),
    ("fact_ratings", "sk_person", "dim_person", "sk_person"),
    ("fact_ratings", "sk_profession", "dim_profession", "sk_profession"),
    ("fact_ratings", "sk_genre_group", "bridge_genres", "sk_genre_group"),
    ("fact_series_performance", "sk_title", "dim_title", "sk_title"),
    ("fact_series_performance", "sk_season_id", "dim_season", "sk_season_id"),
    ("fact_series_performance", "sk_time", "dim_time", "sk_time"),
    ("fact_series_performance", "sk_genre", "dim_genres", "sk_genre"),
]


# -- queries over a raw root ---------------------------------------------------------


def null_key_audit(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return _union([null_keys(raw[t], t, PRIMARY_KEYS[t]) for t in CATALOGUE_TABLES])


def duplicate_key_audit(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return _union([duplicate_keys(raw[t], t, PRIMARY_KEYS[t]) for t in CATALOGUE_TABLES])


def foreign_key_audit(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return _union([foreign_key_orphans(raw[c], cc, raw[p], pc, c, p) for c, cc, p, pc in FOREIGN_KEYS])


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return _union([check_constraints(raw[t], raw_rules(t)) for t in CATALOGUE_TABLES])


def warehouse_key_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Orphaned references along every link of the three stars (people without a
    profession, for instance, are in the participation fact but not in dim_person)."""
    wh = Warehouse.shared(spark, root)
    return _union([foreign_key_orphans(wh.table(c), cc, wh.table(p), pc, c, p)
                   for c, cc, p, pc in WAREHOUSE_FOREIGN_KEYS])


def validation_summary_query(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse.shared(spark, root)
    return validation_summary({name: wh.table(name) for name in WAREHOUSE_KEYS})
