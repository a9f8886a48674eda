"""End-to-end jobs: ingest, build, publish, check, export and dump round trip.

Each job writes its outputs under a folder it is given, overwriting what a
previous run left there, and returns a small report DataFrame read back from
what it wrote, so the reported counts are the stored counts. Any failure
raises; no partial result is reported as success.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans import collaboration as collab
from starmart.plans.warehouse import WAREHOUSE_TABLES, Warehouse
from starmart.schemas import CATALOGUE_TABLES, INGEST_CHECK_RULES, RAW_SCHEMAS, RAW_TABLES, not_null_columns
from starmart.session import work_root
from starmart.sources.catalog import RawTables, table_path
from starmart.sources.sinks import CSV_FORMAT, CatalogSink, export_csv, path_exists
from starmart.sources.tsv import dump_path, read_tsv, write_tsv

DAMAGED = "damaged_line"


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _count(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).agg(F.count(F.lit(1)).alias("n"))


# -- ingest ----------------------------------------------------------------------------


def ingest_rules(table: str) -> list[tuple[str, F.Column]]:
    """NOT NULL and CHECK rules of a raw table as (name, pass condition), in declared order."""
    rules = [(f"not_null:{table}.{c}", F.col(c).isNotNull()) for c in not_null_columns(table)]
    rules += [(f"check:{t}.{c}", F.coalesce(F.expr(p), F.lit(True))) for t, c, p in INGEST_CHECK_RULES if t == table]
    return rules


def quarantine_split(df: DataFrame, table: str) -> DataFrame:
    """Tag every row with the first rule it breaks (``broken_rule``), NULL if none.

    A row with a ``damaged_line`` breaks the rule ``format``, whatever could be read of it.
    """
    rules = ingest_rules(table)
    if DAMAGED in df.columns:
        rules = [(f"format:{table}", F.col(DAMAGED).isNull()), *rules]
    broken = F.coalesce(*[F.when(~ok, F.lit(name)) for name, ok in rules], F.lit(None).cast("string"))
    return df.withColumn("broken_rule", broken)


def ingest_tables(spark: SparkSession, frames: Mapping[str, DataFrame], out_root: str) -> DataFrame:
    """Write typed tables and quarantined rows; report rows read, loaded and quarantined.

    One pass over each table fills two folders below its own: ``outcome=loaded``, and ``outcome=quarantined`` with
    the first rule that each row breaks. The counts are those of the stored rows.
    """
    reports = []
    for table, df in frames.items():
        path = table_path(out_root, table, "{name}")
        outcome = F.when(F.col("broken_rule").isNull(), "loaded").otherwise("quarantined")
        quarantine_split(df, table).withColumn("outcome", outcome).write.mode("overwrite").partitionBy("outcome").parquet(path)
        stored = spark.read.schema("broken_rule string, outcome string").parquet(path)
        reports.append(stored.agg(F.count(F.lit(1)).alias("rows_read"), F.count("broken_rule").alias("rows_quarantined")).select(
            F.lit(table).alias("table_name"), "rows_read", (F.col("rows_read") - F.col("rows_quarantined")).alias("rows_loaded"),
            "rows_quarantined"))
    return _union(reports)


def ingest_raw_dumps(spark: SparkSession, root: str) -> DataFrame:
    """Load all raw tables of ``root`` with their declared schemas into bronze and quarantine."""
    raw = RawTables(spark, root)
    return ingest_tables(spark, {t: raw[t] for t in RAW_TABLES}, work_root(spark, "ingest"))


def ingest_tsv_dumps(spark: SparkSession, dump_root: str, out_root: str,
                     tables: Sequence[str] = CATALOGUE_TABLES) -> DataFrame:
    """The same load from public tab-separated dumps (``<name.with.dots>.tsv/data.tsv``).

    Lines with missing or surplus fields, or with text where a number belongs, are quarantined whole.
    """
    frames = {t: read_tsv(spark, dump_path(dump_root, t), RAW_SCHEMAS[t], DAMAGED) for t in tables}
    return ingest_tables(spark, frames, out_root)


# -- build, publish, check ----------------------------------------------------------------


def build_warehouse_to(spark: SparkSession, raw: RawTables, out_root: str) -> DataFrame:
    """Build all fifteen tables in dependency order, each written then read back by later ones."""
    Warehouse(raw, store=out_root).build_all()
    return _union([_count(spark, table_path(out_root, n, "{name}")).select(
        F.lit(n).alias("table_name"), F.col("n").alias("row_count")) for n in WAREHOUSE_TABLES])


def build_warehouse(spark: SparkSession, root: str) -> DataFrame:
    return build_warehouse_to(spark, RawTables(spark, root), work_root(spark, "warehouse-build"))


def manifest_for(warehouse_root: str, tables: Sequence[str] = WAREHOUSE_TABLES) -> list[tuple[str, str]]:
    return [(t, table_path(warehouse_root, t, "{name}")) for t in tables]


def publish(spark: SparkSession, manifest: Sequence[tuple[str, str]], sink, mode: str, limit: int | None = None) -> DataFrame:
    """Write every present source folder to the sink table of its lower-cased name.

    ``mode`` is required. With ``limit`` set, at most that many rows of each table are written. A missing source is
    reported as ``missing``; a write error raises.
    """
    rows = []
    for table, source in manifest:
        if path_exists(spark, source):
            df = spark.read.parquet(source)
            sink.write(df, table.lower(), mode, limit)
            written = F.col("n") if limit is None else F.least("n", F.lit(limit).cast("long"))
            rows.append(_count(spark, source).select(F.lit(table).alias("table_name"),
                                                     F.lit("loaded").alias("status"),
                                                     written.alias("rows_written")))
        else:
            rows.append(spark.range(1).select(F.lit(table).alias("table_name"), F.lit("missing").alias("status"),
                                              F.lit(0).cast("long").alias("rows_written")))
    return _union(rows)


def stored_row_counts(sink, tables: Sequence[str] = WAREHOUSE_TABLES) -> DataFrame:
    """Row counts of the warehouse tables present in the sink, lower-cased names."""
    present = [t.lower() for t in tables if sink.exists(t.lower())]
    if not present:
        return sink.spark.createDataFrame([], "table_name string, row_count bigint")
    return _union([sink.read(t).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(t).alias("table_name"), "row_count") for t in present])


def stored_samples(sink, tables: Sequence[str] = WAREHOUSE_TABLES, n: int = 5) -> dict[str, DataFrame]:
    """Up to ``n`` rows of each warehouse table present in the sink, by lower-cased name, for a look at what arrived."""
    return {t.lower(): sink.read(t.lower()).limit(n) for t in tables if sink.exists(t.lower())}


def published_differences(built: DataFrame, published: DataFrame, table: str) -> DataFrame:
    """Rows of a built table and its published copy, and how many of each have no equal in the other.

    Rows are matched one to one in a single aggregation over both; NULL equals NULL, and text is compared exactly.
    """
    both = (built.withColumns({"_built": F.lit(1), "_published": F.lit(0)})
            .unionByName(published.select(built.columns).withColumns({"_built": F.lit(0), "_published": F.lit(1)})))
    per_row = both.groupBy(*built.columns).agg(F.sum("_built").alias("b"), F.sum("_published").alias("p"))

    def total(rows: F.Column) -> F.Column:
        return F.coalesce(F.sum(rows), F.lit(0)).cast("long")

    zero = F.lit(0)
    return per_row.agg(total(F.col("b")).alias("rows_built"), total(F.col("p")).alias("rows_published"),
                       total(F.greatest(F.col("b") - F.col("p"), zero)).alias("rows_missing"),
                       total(F.greatest(F.col("p") - F.col("b"), zero)).alias("rows_extra")).select(
        F.lit(table.lower()).alias("table_name"), "rows_built", "rows_published", "rows_missing", "rows_extra")


def _fresh_database(spark: SparkSession) -> CatalogSink:
    work = work_root(spark, "publish")
    return CatalogSink(spark, f"starmart_{work.rsplit('-', 1)[-1]}", f"{work}/database")


def publish_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Publish the built warehouse of ``root`` to a fresh Spark SQL database, overwriting."""
    return publish(spark, manifest_for(Warehouse.shared(spark, root).build_all()), _fresh_database(spark), "overwrite")


def warehouse_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Publish the built warehouse of ``root``, then count the stored rows."""
    sink = _fresh_database(spark)
    publish(spark, manifest_for(Warehouse.shared(spark, root).build_all()), sink, "overwrite")
    return stored_row_counts(sink)


def published_warehouse_audit(spark: SparkSession, root: str) -> DataFrame:
    """Publish the built warehouse of ``root``, read every table back in full and compare it with the built one."""
    warehouse, sink = Warehouse.shared(spark, root), _fresh_database(spark)
    publish(spark, manifest_for(warehouse.build_all()), sink, "overwrite")
    return _union([published_differences(warehouse.table(t), sink.read(t.lower()), t) for t in WAREHOUSE_TABLES])


# -- reports and dumps ------------------------------------------------------------------------


# Sort order of each report; a leading '-' sorts that column descending.
REPORT_ORDER = {
    "collaborations_by_genre": ["genre", "-shared_titles_count", "person1_id", "person2_id"],
    "genre_collaboration_stats": ["-max_shared", "genre"],
    "person_collaboration_summary": ["-total_collab_strength", "sk_person"],
    "cross_genre_pairs": ["-num_genres", "person1_id", "person2_id"],
}


def _order(spec: Sequence[str]) -> list:
    return [F.desc(c[1:]) if c.startswith("-") else F.asc(c) for c in spec]


def export_reports(spark: SparkSession, edges: DataFrame, out_root: str) -> DataFrame:
    """Write the four collaboration reports as sorted CSV with header; report data rows written."""
    reports = {
        "collaborations_by_genre": edges,
        "genre_collaboration_stats": collab.genre_collaboration_stats(edges),
        "person_collaboration_summary": collab.person_collaboration_summary(edges),
        "cross_genre_pairs": collab.cross_genre_pairs(edges, min_genres=1),
    }
    counts = []
    for name, df in reports.items():
        path = table_path(out_root, name, "{name}")
        export_csv(df, path, _order(REPORT_ORDER[name]))
        counts.append(spark.read.options(**CSV_FORMAT).csv(path).agg(F.count(F.lit(1)).alias("rows_written"))
                      .select(F.lit(name).alias("report_name"), "rows_written"))
    return _union(counts)


def export_collaboration_reports(spark: SparkSession, root: str) -> DataFrame:
    return export_reports(spark, collab.edges_of(Warehouse.shared(spark, root)), work_root(spark, "reports"))


def dump_round_trip(spark: SparkSession, frames: Mapping[str, DataFrame], out_root: str) -> DataFrame:
    """Write each table as a tab-separated dump, read it back with its schema, compare as multisets."""
    rows = []
    for table, df in frames.items():
        path = table_path(out_root, table, "{name}")
        write_tsv(df, path)
        back = read_tsv(spark, path, RAW_SCHEMAS[table])
        read = back.select(F.count(F.lit(1))).scalar()
        differing = back.exceptAll(df).select(F.count(F.lit(1))).scalar()
        rows.append(df.agg(F.count(F.lit(1)).alias("rows_written")).select(
            F.lit(table).alias("table_name"), "rows_written", read.alias("rows_read"),
            differing.alias("rows_differing")))
    return _union(rows)


def tsv_dump_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return dump_round_trip(spark, {t: raw[t] for t in CATALOGUE_TABLES}, work_root(spark, "dumps"))
