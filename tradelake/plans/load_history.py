"""The fact as one difference per load, with report totals kept current by the same differences.

Load 0 holds the fact as first stored. Every later load stores only what it
changes: fact rows with new keys, and amounts to add to keys known before. So
a load of late revisions writes as many rows as it brings, whatever the size of the fact,
and it can be taken back without the raw files. The report totals (by year,
state, partner and chapter) are summed from each load's difference alone.

Loads are numbered in order; repeating the last one replaces its difference, so
nothing counts twice. A removed year is recorded, not rewritten: its rows up to
the latest load are skipped by folder, and loads that come later start it anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelake.functions.columns import sum_money
from tradelake.model import FACT_KEYS, FACT_MEASURES, FACT_SCHEMA, MONEY, MONEY_SQL
from tradelake.operators.enrich import product_chapters
from tradelake.operators.fact import fact_as_of, fact_from_flows, landed_after, year_partition_totals
from tradelake.plans.inputs import Landing
from tradelake.plans.jobs import enforce_not_null
from tradelake.plans.star import FACT_CHAPTER_SQL, FACT_SQL, fact_sql
from tradelake.session import run_folder
from tradelake.sources.tables import overwrite_table, read_stored, table_location, write_counted

FACT_LOADS = "f_trading_loads"
TOTALS_LOADS = "report_totals_loads"
LANDED = "f_trading_last_landed"
REMOVED_YEARS = "f_trading_removed_years"

TOTALS_KEYS = ("co_ano", "sg_uf_ncm", "cod_pais", "co_sh2")
_LOAD = T.StructField("load", T.IntegerType())
FACT_LOADS_SCHEMA = T.StructType([*FACT_SCHEMA.fields, T.StructField("new_key", T.BooleanType()), _LOAD])
TOTALS_LOADS_SCHEMA = T.StructType(
    [
        T.StructField("co_ano", T.LongType()),
        T.StructField("sg_uf_ncm", T.StringType()),
        T.StructField("cod_pais", T.LongType()),
        T.StructField("co_sh2", T.LongType()),
        T.StructField("fact_rows", T.LongType()),
        T.StructField("expo", MONEY),
        T.StructField("impo", MONEY),
        _LOAD,
    ]
)
REMOVED_SCHEMA = T.StructType([T.StructField("co_ano", T.LongType()), _LOAD])


def _current(spark: SparkSession, warehouse: str, table: str, schema: T.StructType) -> DataFrame:
    """Rows of every load, without the removed years; the conditions prune whole folders."""
    rows = read_stored(spark, table_location(warehouse, table), schema)
    for year, load in read_stored(spark, table_location(warehouse, REMOVED_YEARS), REMOVED_SCHEMA).collect():
        rows = rows.where((F.col("co_ano") != year) | (F.col("load") > load))
    return rows


def _write_load(rows: DataFrame, warehouse: str, table: str, load: int) -> int:
    """Replace one load's part of a table, a folder per year; returns the rows written."""
    folder = f"{table_location(warehouse, table)}/load={load}"
    return write_counted(
        rows.hint("rebalance", "co_ano"), lambda d: d.write.mode("overwrite").partitionBy("co_ano").parquet(folder)
    )


def _check_last(spark: SparkSession, warehouse: str, load: int) -> None:
    stored = read_stored(spark, table_location(warehouse, FACT_LOADS), FACT_LOADS_SCHEMA)
    if not stored.where(F.col("load") > load).isEmpty():
        raise ValueError(f"load {load} is followed by later ones, which build on it")


def store_load(spark: SparkSession, rows: DataFrame, d_ncm: DataFrame, d_sh: DataFrame, warehouse: str, load: int) -> int:
    """Store a load's fact rows as its difference, and bring it into the report totals; returns its keys.

    ``rows`` has one row per fact key, with the amounts to add. Only the last load can be
    repeated; an earlier one fails. The totals' chapters are those of the lookups
    given: after a lookup moves products to other chapters, run :func:`rebuild_totals`.
    """
    _check_last(spark, warehouse, load)
    rows = enforce_not_null(rows, FACT_KEYS)
    if load > 0:
        # Stored first: both joins below read it, and the planner knows its size.
        landed = table_location(warehouse, LANDED)
        overwrite_table(rows, landed)
        rows = spark.read.parquet(landed)
        earlier = _current(spark, warehouse, FACT_LOADS, FACT_LOADS_SCHEMA).where((F.col("load") < load) & F.col("new_key"))
        known = earlier.select(*FACT_KEYS).join(rows.select(*FACT_KEYS), list(FACT_KEYS), "left_semi")
        rows = rows.join(known.withColumn("known", F.lit(True)), list(FACT_KEYS), "left")
        rows = rows.withColumn("new_key", F.col("known").isNull()).drop("known")
    else:
        rows = rows.withColumn("new_key", F.lit(True))
    written = _write_load(rows, warehouse, FACT_LOADS, load)
    _store_totals(spark, d_ncm, d_sh, warehouse, load)
    return written


def _store_totals(spark: SparkSession, d_ncm: DataFrame, d_sh: DataFrame, warehouse: str, load: int) -> None:
    rows = read_stored(spark, table_location(warehouse, FACT_LOADS), FACT_LOADS_SCHEMA).where(F.col("load") == load)
    totals = product_chapters(rows, d_ncm, d_sh).groupBy(*TOTALS_KEYS).agg(
        F.count_if("new_key").alias("fact_rows"), sum_money("vl_fob_expo").alias("expo"), sum_money("vl_fob_impo").alias("impo")
    )
    _write_load(totals, warehouse, TOTALS_LOADS, load)


def rebuild_totals(spark: SparkSession, d_ncm: DataFrame, d_sh: DataFrame, warehouse: str) -> None:
    """Sum every load's report totals anew, with the chapters of the lookups given."""
    loads = read_stored(spark, table_location(warehouse, FACT_LOADS), FACT_LOADS_SCHEMA).select("load").distinct()
    for (load,) in loads.collect():  # one row per load
        _store_totals(spark, d_ncm, d_sh, warehouse, load)


def take_back_load(spark: SparkSession, warehouse: str, load: int) -> None:
    """Undo the last load in the fact and the totals, from what is stored alone.

    Earlier loads were never rewritten, so every fact row has its former value
    again. Taking a load back twice changes nothing, and it can be loaded again.
    """
    if load < 1:
        raise ValueError("load 0 is the fact as first stored and can't be taken back")
    _check_last(spark, warehouse, load)
    for table, schema in ((TOTALS_LOADS, TOTALS_LOADS_SCHEMA), (FACT_LOADS, FACT_LOADS_SCHEMA)):
        _write_load(spark.createDataFrame([], schema).drop("load"), warehouse, table, load)


def remove_year(spark: SparkSession, warehouse: str, year: int) -> None:
    """Take a year out of the fact and the totals; a year without rows is left alone."""
    rows = _current(spark, warehouse, FACT_LOADS, FACT_LOADS_SCHEMA).where(F.col("co_ano") == int(year))
    last = rows.agg(F.max("load")).first()[0]
    if last is not None:
        record = spark.createDataFrame([(int(year), last)], REMOVED_SCHEMA)
        record.write.mode("append").parquet(table_location(warehouse, REMOVED_YEARS))


def read_fact(spark: SparkSession, warehouse: str) -> DataFrame:
    """The fact with every load's amounts added.

    Only the later loads' amounts are summed by key; the stored fact itself is not
    shuffled while those are small enough to broadcast.
    """
    rows = _current(spark, warehouse, FACT_LOADS, FACT_LOADS_SCHEMA)
    added = rows.where((F.col("load") > 0) & ~F.col("new_key"))
    added = added.groupBy(*FACT_KEYS).agg(*(F.sum(m).alias(f"_{m}") for m in FACT_MEASURES))
    fact = rows.where("new_key").join(added, list(FACT_KEYS), "left")
    return fact.select(*FACT_KEYS, *((F.col(m) + F.coalesce(f"_{m}", F.lit(0))).cast(MONEY_SQL).alias(m) for m in FACT_MEASURES))


def read_totals(spark: SparkSession, warehouse: str) -> DataFrame:
    """The report totals: fact rows, exports and imports by year, state, partner and chapter."""
    rows = _current(spark, warehouse, TOTALS_LOADS, TOTALS_LOADS_SCHEMA)
    return rows.groupBy(*TOTALS_KEYS).agg(
        F.sum("fact_rows").alias("fact_rows"), sum_money("expo").alias("expo"), sum_money("impo").alias("impo")
    )


# ----------------------------------------------------- queries over a folder


def _store_until(landing: Landing, warehouse: str, cutoff) -> None:
    store_load(
        landing.spark, fact_as_of(landing.flows(), cutoff), landing.products(), landing.hierarchy(), warehouse, load=0
    )


def _store_after(landing: Landing, warehouse: str, cutoff) -> None:
    late = fact_from_flows(landed_after(landing.flows(), cutoff))
    store_load(landing.spark, late, landing.products(), landing.hierarchy(), warehouse, load=1)


def maintain_report_totals(
    spark: SparkSession, source_dir: str, cutoff="2026-01-01 00:00:00", year: int | None = None, warehouse: str | None = None
) -> DataFrame:
    """Report totals as of ``cutoff``, brought up to date with the rows landed later, less one removed year.

    The default year is the earliest of the fact.
    """
    wh = warehouse or run_folder(spark, "warehouse")
    landing = Landing(spark, source_dir)
    _store_until(landing, wh, cutoff)
    _store_after(landing, wh, cutoff)
    if year is None:
        year = read_totals(spark, wh).agg(F.min("co_ano")).first()[0]
    if year is not None:
        remove_year(spark, wh, year)
    return read_totals(spark, wh)


def undo_load(spark: SparkSession, source_dir: str, cutoff="2026-01-01 00:00:00", warehouse: str | None = None) -> DataFrame:
    """Load the rows landed after ``cutoff`` and take that load back; the fact's yearly totals at each stage.

    Stages: ``before`` the load, ``loaded`` and ``restored``.
    """
    wh = warehouse or run_folder(spark, "warehouse")
    landing = Landing(spark, source_dir)
    rows = []

    def note(stage: str) -> None:  # the next stage changes the tables; one row per year
        rows.extend((stage, *r) for r in year_partition_totals(read_fact(spark, wh)).collect())

    _store_until(landing, wh, cutoff)
    note("before")
    _store_after(landing, wh, cutoff)
    note("loaded")
    take_back_load(spark, wh, load=1)
    note("restored")
    return spark.createDataFrame(
        rows, "stage string, co_ano long, fact_rows long, expo decimal(18,2), impo decimal(18,2)"
    )


# Totals over the fact, without its earliest year.
MAINTAIN_REPORT_TOTALS_SQL = f"""
SELECT co_ano, sg_uf_ncm, cod_pais, co_sh2, COUNT(*) AS fact_rows, CAST(SUM(vl_fob_expo) AS DECIMAL(18,2)) AS expo,
  CAST(SUM(vl_fob_impo) AS DECIMAL(18,2)) AS impo
FROM ({FACT_CHAPTER_SQL}) c WHERE co_ano <> (SELECT min(co_ano) FROM ({FACT_SQL}) f) GROUP BY ALL"""


def _stage_sql(stage: str, fact: str) -> str:
    return f"""SELECT '{stage}' AS stage, co_ano, COUNT(*) AS fact_rows, CAST(SUM(vl_fob_expo) AS DECIMAL(18,2)) AS expo,
  CAST(SUM(vl_fob_impo) AS DECIMAL(18,2)) AS impo FROM ({fact}) f GROUP BY co_ano"""


_BEFORE_SQL = fact_sql("DT_CARGA <= TIMESTAMP '2026-01-01'")

# Yearly totals without the later rows, with them, and without them again.
UNDO_LOAD_SQL = " UNION ALL ".join(
    _stage_sql(stage, fact) for stage, fact in (("before", _BEFORE_SQL), ("loaded", FACT_SQL), ("restored", _BEFORE_SQL))
)
