"""Load jobs: refresh the lookups, replace or delete fact years, backfill, merge.

A warehouse folder holds the stored star: ``f_trading`` (partitioned by
year), ``d_country``, ``d_state``, ``d_ncm``, ``d_sh`` and ``sh2_labels``.
Every job is safe to rerun with the same inputs:

* dimensions are validated (no NULL key) before they are replaced;
* fact years are replaced with a dynamic partition overwrite, so a failed
  build keeps the stored years, and a year left without rows is cleared;
* the backfill records finished years in a progress table, so a restart only
  builds the missing ones;
* a late-row merge replaces its own small table beside the stored fact, so
  repeating a merge adds nothing.

The ``(spark, source_dir)`` query functions at the end run each job into a
fresh warehouse under the session's checkpoint folder and read the result back.
"""

from __future__ import annotations

import datetime
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelake.functions.columns import wall_time
from tradelake.model import (
    CHAPTER_LABELS,
    COUNTRY,
    EXPORT,
    HIERARCHY,
    PRODUCT,
    STATE,
    FACT_COLUMNS,
    FACT_SCHEMA,
    MONEY_SQL,
    TRADE_BY_CUSTOMS_OFFICE,
    TRADE_BY_PRODUCT,
    DatasetSpec,
    Dimension,
)
from tradelake.operators import dimensions as dims
from tradelake.operators import metrics
from tradelake.operators.enrich import ENRICHED_COLUMNS, enrich
from tradelake.operators.fact import (
    aggregate_flows,
    counted_flow_rows,
    fact_as_of,
    fact_from_flows,
    landed_after,
    year_partition_totals,
)
from tradelake.plans.inputs import Landing
from tradelake.plans.star import ENRICHED_SQL as _ENRICHED_SQL
from tradelake.plans.star import FACT_SQL as _FACT_SQL
from tradelake.plans.star import fact_sql
from tradelake.session import run_folder
from tradelake.sources.tables import (
    clear_partition,
    overwrite_table,
    read_stored,
    replace_partitions,
    table_location,
    write_counted,
)

ENRICHED_TABLE = "v_trading_enriched_stored"


class NullKeyError(ValueError):
    """A lookup's key column holds NULLs, so the lookup was not replaced."""


# ------------------------------------------------------------------ lookups


def _null_keys(df: DataFrame, key: str) -> int:
    return int(df.where(F.col(key).isNull()).limit(1).count())


def _conformed(landing: Landing, dim: Dimension) -> DataFrame:
    return dims.conform(landing.table(dim.source), dim, landing.spec.renames.get(dim.table, {}))


def check_dimension_keys(landing: Landing) -> None:
    """Fail when any lookup's key column holds a NULL; one small job for all lookups."""
    checks = None
    for i, dim in enumerate(landing.spec.dimensions):
        c = _conformed(landing, dim).where(F.col(dim.key).isNull()).limit(1).select(F.lit(i).alias("i"))
        checks = c if checks is None else checks.unionByName(c)
    bad = sorted({r["i"] for r in checks.collect()}) if checks is not None else []
    if bad:
        names = ", ".join(
            f"{landing.spec.dimensions[i].source}.{landing.spec.dimensions[i].source_key}" for i in bad
        )
        raise NullKeyError(f"NULL keys in {names}; no lookup was replaced")


def refresh_dimension(
    spark: SparkSession, landing: Landing, dim: Dimension, warehouse: str
) -> int:
    """Validate one conformed lookup and replace its stored table; returns rows."""
    conformed = _conformed(landing, dim)
    if _null_keys(conformed, dim.key):
        raise NullKeyError(f"{dim.source}.{dim.source_key} has NULL values; {dim.table} left unchanged")
    return overwrite_table(conformed, table_location(warehouse, dim.table))


def refresh_dimensions(spark: SparkSession, landing: Landing, warehouse: str) -> dict[str, int]:
    """Replace every lookup of the dataset; returns rows loaded per table.

    All keys are checked first, so a NULL key stops the job before any lookup
    is replaced; each lookup is then overwritten in full.
    """
    check_dimension_keys(landing)
    dims_ = list(landing.spec.dimensions)

    def write(dim: Dimension) -> int:
        return overwrite_table(_conformed(landing, dim), table_location(warehouse, dim.table))

    # The lookups are independent small writes: submit them as concurrent jobs.
    with ThreadPoolExecutor(max_workers=len(dims_)) as pool:
        counts = list(pool.map(write, dims_))
    refresh_views(spark)
    return {dim.table: n for dim, n in zip(dims_, counts)}


def seed_chapter_labels(spark: SparkSession, labels: DataFrame, warehouse: str) -> int:
    """Replace the stored chapter-label lookup with the curated labels."""
    conformed = dims.conform(labels, CHAPTER_LABELS)
    if _null_keys(conformed, "co_sh2"):
        raise NullKeyError("sh2_labels.co_sh2 has NULL values; labels left unchanged")
    rows = overwrite_table(conformed, table_location(warehouse, CHAPTER_LABELS.table))
    refresh_views(spark)
    return rows


# --------------------------------------------------------------------- fact


def fact_schema(spec: DatasetSpec) -> T.StructType:
    if spec is TRADE_BY_PRODUCT or spec.fact_keys == TRADE_BY_PRODUCT.fact_keys:
        return FACT_SCHEMA
    fields = [T.StructField(k, T.StringType() if k in spec.text_keys else T.LongType()) for k in spec.fact_keys]
    fields += [T.StructField(m, T.DecimalType(18, 2)) for m in spec.measures.values()]
    return T.StructType(fields)


def fact_path(warehouse: str, spec: DatasetSpec = TRADE_BY_PRODUCT) -> str:
    return table_location(warehouse, spec.fact_table)


def read_fact(spark: SparkSession, warehouse: str, spec: DatasetSpec = TRADE_BY_PRODUCT) -> DataFrame:
    """The stored fact, columns in fact order (the year is stored as a folder)."""
    schema = fact_schema(spec)
    df = read_stored(spark, fact_path(warehouse, spec), schema)
    return df.select(*[f.name for f in schema.fields])


def _check_years(fact: DataFrame, years: list[int], year_key: str) -> DataFrame:
    """Fail the write when a built row falls outside the requested years."""
    stray = ~F.col(year_key).isin(years)
    return fact.withColumn(
        year_key,
        F.when(stray, F.raise_error(F.lit("fact row outside the requested years"))).otherwise(F.col(year_key)),
    )


def enforce_not_null(df: DataFrame, columns) -> DataFrame:
    """Fail the job on a NULL in any of ``columns``; Parquet does not enforce NOT NULL.

    The check is part of the write plan, so it costs no extra pass.
    """
    return df.withColumns(
        {
            c: F.when(F.col(c).isNull(), F.raise_error(F.lit(f"NULL in NOT NULL column {c}"))).otherwise(F.col(c))
            for c in columns
        }
    )


def append_fact(spark: SparkSession, rows: DataFrame, warehouse: str, spec: DatasetSpec = TRADE_BY_PRODUCT) -> int:
    """Append fact rows to the stored fact, columns matched by name; returns rows written.

    A measure that ``rows`` lacks is stored as 0. A NULL key or a missing key
    column fails and leaves the fact as it was. Appending never replaces a year, so appending a year twice doubles it;
    use :func:`replace_fact_years` to reload a year.
    """
    given = set(rows.columns)
    omitted = {m: F.lit(0).cast(MONEY_SQL) for m in spec.measures.values() if m not in given}
    out = enforce_not_null(rows.withColumns(omitted).select(*fact_schema(spec).names), spec.fact_keys)
    written = write_counted(
        out, lambda d: d.write.mode("append").partitionBy(spec.year_key).parquet(fact_path(warehouse, spec))
    )
    refresh_views(spark)
    return written


def create_star_schema(spark: SparkSession, warehouse: str, database: str = "trade_data") -> list[str]:
    """Create the database and the empty star tables over the warehouse, idempotently.

    Each is a catalog table over its folder, so SQL can name it; running this
    again leaves existing tables and their data as they are. Load them by name
    (see ``named_star``), so that the catalog knows every partition. Measures
    default to 0 when an INSERT omits them.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    tables = {TRADE_BY_PRODUCT.fact_table: (FACT_SCHEMA, TRADE_BY_PRODUCT.fact_keys)}
    tables |= {d.table: (_dimension_schema(d), (d.key,)) for d in (COUNTRY, STATE, PRODUCT, HIERARCHY, CHAPTER_LABELS)}
    for name, (schema, keys) in tables.items():
        rules = {k: " NOT NULL" for k in keys} | {m: " DEFAULT 0" for m in TRADE_BY_PRODUCT.measures.values()}
        cols = ", ".join(f"{f.name} {f.dataType.simpleString()}{rules.get(f.name, '')}" for f in schema.fields)
        partitioned = " PARTITIONED BY (co_ano)" if schema is FACT_SCHEMA else ""
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {database}.{name} ({cols}) USING parquet "
            f"OPTIONS (partitionOverwriteMode 'dynamic'){partitioned} LOCATION '{table_location(warehouse, name)}'"
        )
    return [f"{database}.{n}" for n in tables]


def _dimension_schema(dim: Dimension) -> T.StructType:
    return T.StructType([T.StructField(dst, dim.types.get(dst, T.StringType())) for _, dst in dim.columns])


def replace_fact_years(
    spark: SparkSession,
    landing: Landing,
    warehouse: str,
    years: Iterable[int],
) -> int:
    """Rebuild the given years of the fact and replace only them; returns rows."""
    spec = landing.spec
    years = sorted({int(y) for y in years})
    fact = fact_from_flows(landing.flows(), spec, years)
    fact = enforce_not_null(_check_years(fact, years, spec.year_key), spec.fact_keys)
    rows = replace_partitions(
        fact, fact_path(warehouse, spec), spec.year_key, sort_within=spec.cluster_by, clear=years
    )
    refresh_views(spark)
    return rows


def refresh_changed(spark: SparkSession, landing: Landing, warehouse: str, cutoff) -> DataFrame:
    """Rebuild every year with rows landed after ``cutoff``, the time of the last load.

    Late revisions reach any past year, so load times decide what is rebuilt, not
    the calendar. Other years keep their files. Returns one row per rebuilt year:
    its new raw rows, and its fact rows and totals before and after.
    """
    spec = landing.spec
    new = None
    for df in landing.flows().values():
        part = df.where(F.col("DT_CARGA") > wall_time(cutoff)).select(F.col(spec.keys[0]).alias("co_ano"))
        new = part if new is None else new.unionByName(part)
    landed = {r["co_ano"]: r["count"] for r in new.groupBy("co_ano").count().collect()}  # a row per year

    def totals() -> dict[int, tuple]:
        fact = read_fact(spark, warehouse, spec).where(F.col("co_ano").isin(list(landed)))
        return {r["co_ano"]: (r["fact_rows"], r["expo"], r["impo"]) for r in year_partition_totals(fact).collect()}

    nothing = (0, 0, 0)
    before = totals() if landed else {}
    if landed:
        replace_fact_years(spark, landing, warehouse, landed)
    after = totals() if landed else {}
    rows = []
    for year, n in landed.items():
        (r0, e0, i0), (r1, e1, i1) = before.get(year, nothing), after.get(year, nothing)
        rows.append((year, n, r0, r1, *(Decimal(v) for v in (e0, e1, i0, i1))))
    return spark.createDataFrame(
        rows,
        "co_ano long, new_rows long, rows_before long, rows_after long, expo_before decimal(18,2), "
        "expo_after decimal(18,2), impo_before decimal(18,2), impo_after decimal(18,2)",
    )


def delete_fact_year(spark: SparkSession, warehouse: str, year: int, spec: DatasetSpec = TRADE_BY_PRODUCT) -> None:
    """Remove every stored fact row of one year; other years stay as they were."""
    clear_partition(spark, fact_path(warehouse, spec), spec.year_key, int(year), fact_schema(spec))
    refresh_views(spark)


def backfill(spark: SparkSession, landing: Landing, warehouse: str) -> int:
    """Load every year present in the raw flows in one job; returns rows written.

    Loaded years are replaced, and cleared when none of their raw rows count any
    more; stored years absent from the raw rows stay.
    """
    spec = landing.spec
    fact = fact_from_flows(landing.flows(), spec)
    rows = replace_partitions(
        fact, fact_path(warehouse, spec), spec.year_key, sort_within=spec.cluster_by, clear=_raw_years(landing)
    )
    refresh_views(spark)
    return rows


PROGRESS_SCHEMA = T.StructType(
    [T.StructField("year", T.LongType()), T.StructField("rows", T.LongType()), T.StructField("finished_at", T.TimestampType())]
)


def _progress_path(warehouse: str, spec: DatasetSpec) -> str:
    return table_location(warehouse, f"_{spec.fact_table}_backfill_progress")


def finished_years(spark: SparkSession, warehouse: str, spec: DatasetSpec = TRADE_BY_PRODUCT) -> set[int]:
    """Years a resumable backfill has recorded as loaded."""
    done = read_stored(spark, _progress_path(warehouse, spec), PROGRESS_SCHEMA)
    return {int(r[0]) for r in done.select("year").distinct().collect()}


def _raw_years(landing: Landing) -> list[int]:
    years: set[int] = set()
    for df in landing.flows().values():
        years |= {int(r[0]) for r in df.select(landing.spec.keys[0]).distinct().collect() if r[0] is not None}
    return sorted(years)


def resume_backfill(
    spark: SparkSession,
    landing: Landing,
    warehouse: str,
    years_per_job: int = 8,
    stop_after: int | None = None,
) -> list[int]:
    """A backfill that can be stopped and rerun; returns the years it loaded.

    Missing years are loaded in batches of ``years_per_job``; each batch is one
    dynamic partition overwrite (all or nothing) followed by a progress record.
    A stop between the two only makes the rerun replace that batch again,
    never double it. ``stop_after`` ends the run after that many batches.
    """
    spec = landing.spec
    finished = finished_years(spark, warehouse, spec)
    todo = [y for y in _raw_years(landing) if y not in finished]
    loaded: list[int] = []
    for i in range(0, len(todo), years_per_job):
        if stop_after is not None and i // years_per_job >= stop_after:
            break
        batch = todo[i : i + years_per_job]
        replace_fact_years(spark, landing, warehouse, batch)
        stored = read_fact(spark, warehouse, spec).where(F.col(spec.year_key).isin(batch)).groupBy(spec.year_key).count()
        rows = {int(r[0]): r[1] for r in stored.collect()}  # one row per year of the batch
        now = datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
        spark.createDataFrame([(y, rows.get(y, 0), now) for y in batch], PROGRESS_SCHEMA).write.mode("append").parquet(
            _progress_path(warehouse, spec)
        )
        loaded += batch
    return loaded


def cluster_fact(spark: SparkSession, fact: DataFrame, warehouse: str, spec: DatasetSpec = TRADE_BY_PRODUCT) -> int:
    """Store the fact one partition per year, files ordered by state, then country.

    Range partitioning on the full key spreads even a hot (state, country) pair
    over several tasks, and each task's files come out sorted by the key.
    """
    keys = list(spec.fact_keys)
    order = [spec.year_key, *spec.cluster_by, *[k for k in keys if k not in spec.cluster_by and k != spec.year_key]]
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = fact.repartitionByRange(n, *order).sortWithinPartitions(*order)
    return overwrite_partitioned(ranged, fact_path(warehouse, spec), spec.year_key)


def overwrite_partitioned(df: DataFrame, path: str, partition_col: str) -> int:
    """Write ``df`` by partition, replacing the partitions it holds; returns rows."""
    return write_counted(
        df,
        lambda d: d.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path),
    )


# ---------------------------------------------------------------- late rows

def _as_of_path(warehouse: str, cutoff, part: str) -> str:
    day = "".join(c for c in str(cutoff) if c.isdigit())
    return table_location(warehouse, f"f_trading_as_of_{day}_{part}")


def store_fact_as_of(spark: SparkSession, landing: Landing, warehouse: str, cutoff) -> int:
    """Store the fact as of ``cutoff``, the base that later rows are added to; returns rows."""
    return overwrite_table(fact_as_of(landing.flows(), cutoff, landing.spec), _as_of_path(warehouse, cutoff, "base"))


def merge_late_rows(spark: SparkSession, landing: Landing, warehouse: str, cutoff) -> int:
    """Merge the raw rows landed after ``cutoff`` into the fact stored as of it; returns changed keys.

    The late rows, summed per fact key, are a small table beside the base that
    every merge replaces whole: no stored key is rewritten, a repeated merge adds
    nothing, and rows that land later with an earlier merge's load time count.
    Rows without a load time are late.
    """
    late = landed_after(landing.flows(), cutoff)
    return overwrite_table(fact_from_flows(late, landing.spec), _as_of_path(warehouse, cutoff, "late"))


def read_merged(spark: SparkSession, warehouse: str, cutoff) -> DataFrame:
    """The fact stored as of ``cutoff`` with the merged late rows added.

    The small late table joins the base, which is neither summed again nor
    shuffled while the late rows are few enough to broadcast.
    """
    keys, measures = list(FACT_COLUMNS[:4]), FACT_COLUMNS[4:]
    base = spark.read.schema(FACT_SCHEMA).parquet(_as_of_path(warehouse, cutoff, "base"))
    late = read_stored(spark, _as_of_path(warehouse, cutoff, "late"), FACT_SCHEMA)
    known = base.select(*keys).join(late.select(*keys), keys, "left_semi")
    added = late.withColumnsRenamed({m: f"_{m}" for m in measures})
    revised = base.join(added, keys, "left").select(
        *keys, *((F.col(m) + F.coalesce(f"_{m}", F.lit(0))).cast(MONEY_SQL).alias(m) for m in measures)
    )
    return revised.unionByName(late.join(known, keys, "left_anti"))


# ------------------------------------------------------------ stored report


def read_dimension(spark: SparkSession, warehouse: str, dim: Dimension) -> DataFrame:
    return read_stored(spark, table_location(warehouse, dim.table))


def stored_enriched(spark: SparkSession, warehouse: str, spec: DatasetSpec = TRADE_BY_PRODUCT) -> DataFrame:
    """The enriched report over the stored star tables."""
    return enrich(
        read_fact(spark, warehouse, spec),
        read_dimension(spark, warehouse, STATE),
        read_dimension(spark, warehouse, COUNTRY),
        read_dimension(spark, warehouse, PRODUCT),
        read_dimension(spark, warehouse, HIERARCHY),
        read_dimension(spark, warehouse, CHAPTER_LABELS),
    )


REPORT_VIEWS = ("v_trading_enriched", "v_country_concentration", "v_top_partner_by_year")


def register_views(spark: SparkSession, warehouse: str) -> list[str]:
    """Publish the enriched, concentration and top-partner reports as SQL views.

    Each view reads the stored star. The loads of this module refresh the views
    of their session; after a load by another session, call
    :func:`refresh_views`. Registering again replaces the definitions.
    """
    fact = read_fact(spark, warehouse)
    stored_enriched(spark, warehouse).createOrReplaceTempView(REPORT_VIEWS[0])
    metrics.concentration(fact, "co_ano", "cod_pais", "vl_fob_expo").createOrReplaceTempView(REPORT_VIEWS[1])
    metrics.top_partner_by_year(fact, read_dimension(spark, warehouse, COUNTRY)).createOrReplaceTempView(
        REPORT_VIEWS[2]
    )
    return list(REPORT_VIEWS)


def refresh_views(spark: SparkSession) -> None:
    """Make the session's report views, where registered, see the tables' present files."""
    for name in REPORT_VIEWS:
        if spark.catalog.tableExists(name):
            spark.catalog.refreshTable(name)


ENRICHED_SCHEMA = T.StructType(
    [
        T.StructField("dt_ano", T.DateType()),
        T.StructField("sg_uf", T.StringType()),
        T.StructField("geo_uf", T.StringType()),
        T.StructField("no_uf", T.StringType()),
        T.StructField("no_regiao", T.StringType()),
        T.StructField("no_pais", T.StringType()),
        T.StructField("no_pais_ing", T.StringType()),
        T.StructField("co_sh2", T.LongType()),
        T.StructField("no_sh2_por", T.StringType()),
        T.StructField("no_sh2_ing", T.StringType()),
        T.StructField("no_sh2_por_oficial", T.StringType()),
        T.StructField("no_sh6_por", T.StringType()),
        T.StructField("no_sh6_ing", T.StringType()),
        T.StructField("no_sh6_por_oficial", T.StringType()),
        T.StructField("vl_fob_expo", T.DecimalType(18, 2)),
        T.StructField("vl_fob_impo", T.DecimalType(18, 2)),
        T.StructField("vl_saldo", T.DecimalType(19, 2)),
        T.StructField("co_ano", T.LongType()),
    ]
)


def materialize_enriched(spark: SparkSession, enriched: DataFrame, warehouse: str) -> int:
    """Store the enriched report partitioned by year, replacing the years it holds."""
    return replace_partitions(enriched, table_location(warehouse, ENRICHED_TABLE), "co_ano")


def read_materialized(spark: SparkSession, warehouse: str) -> DataFrame:
    df = read_stored(spark, table_location(warehouse, ENRICHED_TABLE), ENRICHED_SCHEMA)
    return df.select(*ENRICHED_COLUMNS)


# ------------------------------------------------------------ monthly entry


def refresh(
    spark: SparkSession,
    landing: Landing,
    warehouse: str,
    year: int | None = None,
    skip_dimensions: bool | str = False,
) -> dict:
    """The monthly load: lookups unless skipped, then one year of the fact.

    ``skip_dimensions`` accepts a bool or the text of a request argument, where
    only 'true' in any letter case skips. Returns the load summary.
    """
    if isinstance(skip_dimensions, str):
        skip_dimensions = skip_dimensions.lower() == "true"
    year = datetime.date.today().year if year is None else int(year)
    counts = {} if skip_dimensions else refresh_dimensions(spark, landing, warehouse)
    rows = replace_fact_years(spark, landing, warehouse, [year])
    return {
        "year": year,
        "fact_rows_loaded": rows,
        "dimension_rows_loaded": counts,
        "table": landing.spec.fact_table,
    }


SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("year", T.LongType()),
        T.StructField("fact_rows_loaded", T.LongType()),
        T.StructField("dimension_rows_loaded", T.MapType(T.StringType(), T.LongType())),
        T.StructField("table", T.StringType()),
    ]
)


def summary_frame(spark: SparkSession, summary: dict) -> DataFrame:
    return spark.createDataFrame(
        [(summary["year"], summary["fact_rows_loaded"], summary["dimension_rows_loaded"], summary["table"])],
        SUMMARY_SCHEMA,
    )


# ----------------------------------------------------- queries over a folder


def _warehouse(spark: SparkSession, warehouse: str | None) -> str:
    return warehouse or run_folder(spark, "warehouse")


def backfill_years(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Load every year of the raw flows into a year-partitioned fact; read it back."""
    wh = _warehouse(spark, warehouse)
    backfill(spark, Landing(spark, source_dir), wh)
    return read_fact(spark, wh)


def delete_year(spark: SparkSession, source_dir: str, year: int | None = None, warehouse: str | None = None) -> DataFrame:
    """Backfill the fact, then remove one year (default: the latest); read it back."""
    wh = _warehouse(spark, warehouse)
    land = Landing(spark, source_dir)
    backfill(spark, land, wh)
    if year is None:
        year = int(read_fact(spark, wh).agg(F.max("co_ano")).first()[0])
    delete_fact_year(spark, wh, year)
    return read_fact(spark, wh)


def cluster_fact_files(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Store the fact by year with files ordered by state, then country; read it back."""
    wh = _warehouse(spark, warehouse)
    cluster_fact(spark, Landing(spark, source_dir).fact(), wh)
    return read_fact(spark, wh)


def fact_partition_counts(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Rows and trade per stored year after a backfill."""
    wh = _warehouse(spark, warehouse)
    backfill(spark, Landing(spark, source_dir), wh)
    return year_partition_totals(read_fact(spark, wh))


def refresh_dimensions_job(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Replace the four lookups; one row per lookup with the rows loaded."""
    wh = _warehouse(spark, warehouse)
    counts = refresh_dimensions(spark, Landing(spark, source_dir), wh)
    return spark.createDataFrame(list(counts.items()), "table_name string, rows_loaded bigint")


def refresh_year(
    spark: SparkSession,
    source_dir: str,
    year: int | None = None,
    skip_dimensions: bool | str = False,
    warehouse: str | None = None,
) -> DataFrame:
    """The monthly entry point over a landing folder; returns the load summary row."""
    wh = _warehouse(spark, warehouse)
    return summary_frame(spark, refresh(spark, Landing(spark, source_dir), wh, year, skip_dimensions))


def resume_backfill_job(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """A restartable backfill run to completion; returns the stored fact."""
    wh = _warehouse(spark, warehouse)
    resume_backfill(spark, Landing(spark, source_dir), wh)
    return read_fact(spark, wh)


def seed_chapter_labels_job(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Replace the stored chapter labels with the curated ones; read them back."""
    wh = _warehouse(spark, warehouse)
    land = Landing(spark, source_dir)
    seed_chapter_labels(spark, land.table("sh2_labels"), wh)
    return read_stored(spark, table_location(wh, CHAPTER_LABELS.table))


def load_star(spark: SparkSession, landing: Landing, warehouse: str) -> None:
    """Full load of the star: every fact year, the lookups and the labels."""
    backfill(spark, landing, warehouse)
    refresh_dimensions(spark, landing, warehouse)
    seed_chapter_labels(spark, landing.table("sh2_labels"), warehouse)


def register_report_views(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Load the star, publish the three report views; one row per view with its rows."""
    wh = _warehouse(spark, warehouse)
    load_star(spark, Landing(spark, source_dir), wh)
    names = register_views(spark, wh)
    parts = [spark.table(n).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("view_name"), "row_count") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def materialize_enriched_job(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Store the enriched report partitioned by year; read it back."""
    wh = _warehouse(spark, warehouse)
    land = Landing(spark, source_dir)
    materialize_enriched(spark, land.enriched(), wh)
    return read_materialized(spark, wh)


def refresh_changed_years(
    spark: SparkSession, source_dir: str, cutoff="2026-01-01 00:00:00", warehouse: str | None = None
) -> DataFrame:
    """Store the fact as of a cutoff, then rebuild the years with rows landed later; one row per rebuilt year."""
    wh = _warehouse(spark, warehouse)
    land = Landing(spark, source_dir)
    replace_partitions(fact_as_of(land.flows(), cutoff, land.spec), fact_path(wh), "co_ano")
    return refresh_changed(spark, land, wh, cutoff)


def append_exports(spark: SparkSession, source_dir: str, year: int | None = None, warehouse: str | None = None) -> DataFrame:
    """Append a year's exports (default: the latest) before its imports are published; read the fact back."""
    wh = _warehouse(spark, warehouse)
    land = Landing(spark, source_dir)
    if year is None:
        year = land.fact_by("co_ano").agg(F.max("co_ano")).first()[0]
    replace_partitions(land.fact().where(F.col("co_ano") != year), fact_path(wh), "co_ano")
    exports = {EXPORT: land.flows()[EXPORT]}
    counted = counted_flow_rows(exports, land.spec, [] if year is None else [year])
    append_fact(spark, aggregate_flows(counted, land.spec).drop("vl_fob_impo"), wh)
    return read_fact(spark, wh)


def merge_late_rows_job(spark: SparkSession, source_dir: str, cutoff=None, warehouse: str | None = None) -> DataFrame:
    """Store the fact as of a cutoff, merge the rows landed later; read it back.

    Default cutoff: 1 January of the latest load year.
    """
    from tradelake.plans.rows import default_cutoffs

    wh = _warehouse(spark, warehouse)
    land = Landing(spark, source_dir)
    if cutoff is None:
        cutoff = default_cutoffs(land)[0]
    store_fact_as_of(spark, land, wh, cutoff)
    merge_late_rows(spark, land, wh, cutoff)
    return read_merged(spark, wh, cutoff)


def custom_dataset_refresh(
    spark: SparkSession,
    source_dir: str,
    year: int | None = None,
    spec: DatasetSpec | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Run the monthly load for another dataset described by a spec; read its fact back.

    The default spec is trade by customs office and transport mode, built from
    the same landed flow rows; the default year is the latest one landed.
    """
    spec = spec or TRADE_BY_CUSTOMS_OFFICE
    wh = _warehouse(spark, warehouse)
    land = Landing(spark, source_dir, spec)
    if year is None:
        year = max(_raw_years(land))
    refresh(spark, land, wh, year)
    return read_fact(spark, wh, spec)


# ------------------------------------------------- results stated in SQL


# The stored fact after a full load equals the fact built from the raw rows.
BACKFILL_YEARS_SQL = _FACT_SQL
CLUSTER_FACT_FILES_SQL = _FACT_SQL
RESUME_BACKFILL_JOB_SQL = _FACT_SQL
MERGE_LATE_ROWS_JOB_SQL = _FACT_SQL

# The stored fact without its latest year.
DELETE_YEAR_SQL = f"SELECT * FROM ({_FACT_SQL}) f WHERE co_ano <> (SELECT max(co_ano) FROM ({_FACT_SQL}) g)"

# Rows and trade per stored year.
FACT_PARTITION_COUNTS_SQL = f"""
SELECT co_ano, COUNT(*) AS fact_rows, CAST(SUM(vl_fob_expo) AS DECIMAL(18,2)) AS expo,
  CAST(SUM(vl_fob_impo) AS DECIMAL(18,2)) AS impo FROM ({_FACT_SQL}) f GROUP BY co_ano"""

# The stored enriched report equals the report over the raw rows.
MATERIALIZE_ENRICHED_JOB_SQL = _ENRICHED_SQL

# Rows loaded per lookup: the source tables' row counts.
REFRESH_DIMENSIONS_JOB_SQL = """
SELECT 'd_country' AS table_name, COUNT(*) AS rows_loaded FROM pais
UNION ALL SELECT 'd_state', COUNT(*) FROM uf
UNION ALL SELECT 'd_ncm', COUNT(*) FROM ncm
UNION ALL SELECT 'd_sh', COUNT(*) FROM ncm_sh"""

# The stored chapter labels, copied unchanged.
SEED_CHAPTER_LABELS_JOB_SQL = "SELECT co_sh2, no_sh2_curto_por, no_sh2_curto_ing FROM sh2_labels"

# Rows each published view yields: the report's rows and one row per fact year.
REGISTER_REPORT_VIEWS_SQL = f"""
SELECT 'v_trading_enriched' AS view_name, COUNT(*) AS row_count FROM ({_ENRICHED_SQL}) e
UNION ALL SELECT 'v_country_concentration', COUNT(DISTINCT co_ano) FROM ({_FACT_SQL}) f
UNION ALL SELECT 'v_top_partner_by_year', COUNT(DISTINCT co_ano) FROM ({_FACT_SQL}) g"""


# The customs-office dataset's fact for the latest year, from the raw rows.
CUSTOM_DATASET_REFRESH_SQL = """
WITH r AS (
  SELECT 'EXP' AS flow, CO_ANO, CO_URF, CO_VIA, CO_PAIS,
    CAST(CASE WHEN VL_FOB IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'None') THEN NULL ELSE VL_FOB END AS DECIMAL(18,2)) AS v
  FROM exp_ncm
  UNION ALL
  SELECT 'IMP', CO_ANO, CO_URF, CO_VIA, CO_PAIS,
    CAST(CASE WHEN VL_FOB IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'None') THEN NULL ELSE VL_FOB END AS DECIMAL(18,2))
  FROM imp_ncm)
SELECT CO_ANO AS co_ano, CO_URF AS co_urf, CO_VIA AS co_via, CO_PAIS AS cod_pais,
  CAST(COALESCE(SUM(v) FILTER (WHERE flow = 'EXP'), 0) AS DECIMAL(18,2)) AS vl_fob_expo,
  CAST(COALESCE(SUM(v) FILTER (WHERE flow = 'IMP'), 0) AS DECIMAL(18,2)) AS vl_fob_impo
FROM r WHERE CO_ANO = (SELECT max(CO_ANO) FROM r) AND CO_URF IS NOT NULL AND CO_VIA IS NOT NULL
  AND CO_PAIS IS NOT NULL
GROUP BY CO_ANO, CO_URF, CO_VIA, CO_PAIS"""


_LATEST_SQL = f"(SELECT max(co_ano) FROM ({_FACT_SQL}) latest)"

# The latest year holds its exports alone, with imports of 0.
APPEND_EXPORTS_SQL = f"""
SELECT * FROM ({_FACT_SQL}) f WHERE co_ano <> {_LATEST_SQL}
UNION ALL SELECT * REPLACE (CAST(0 AS DECIMAL(18,2)) AS vl_fob_impo) FROM ({fact_sql("flow = 'EXP'")}) e WHERE co_ano = {_LATEST_SQL}"""

# Rebuilt years: rows landed after the cutoff, and the fact's totals without and with them.
REFRESH_CHANGED_YEARS_SQL = f"""
WITH new AS (SELECT CO_ANO AS co_ano, COUNT(*) AS new_rows FROM (
    SELECT CO_ANO, DT_CARGA FROM exp_ncm UNION ALL SELECT CO_ANO, DT_CARGA FROM imp_ncm)
  WHERE DT_CARGA > TIMESTAMP '2026-01-01' GROUP BY CO_ANO),
b AS (SELECT co_ano, COUNT(*) AS n, SUM(vl_fob_expo) AS e, SUM(vl_fob_impo) AS i
  FROM ({fact_sql("DT_CARGA <= TIMESTAMP '2026-01-01'")}) GROUP BY co_ano),
a AS (SELECT co_ano, COUNT(*) AS n, SUM(vl_fob_expo) AS e, SUM(vl_fob_impo) AS i FROM ({_FACT_SQL}) GROUP BY co_ano)
SELECT co_ano, new_rows, COALESCE(b.n, 0) AS rows_before, COALESCE(a.n, 0) AS rows_after,
  CAST(COALESCE(b.e, 0) AS DECIMAL(18,2)) AS expo_before, CAST(COALESCE(a.e, 0) AS DECIMAL(18,2)) AS expo_after,
  CAST(COALESCE(b.i, 0) AS DECIMAL(18,2)) AS impo_before, CAST(COALESCE(a.i, 0) AS DECIMAL(18,2)) AS impo_after
FROM new LEFT JOIN b USING (co_ano) LEFT JOIN a USING (co_ano)"""
