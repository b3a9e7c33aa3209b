"""Load jobs: stored tables equal their SQL statement, reruns and failures are safe."""

from __future__ import annotations

import glob
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_same_rows, data_dir, duck, rows_of_duck, rows_of_spark
from tests.landing_fixture import EXPORTS, write_landing
from tradelake.model import FACT_COLUMNS
from tradelake.plans import jobs, star
from tradelake.plans.inputs import Landing
from tradelake.plans.rows import default_cutoffs


def _fresh(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"tradelake-{prefix}-")


@pytest.fixture(scope="module")
def tiny():
    return write_landing(_fresh("landing"))


def _same_as_fact(df, con, where="TRUE"):
    cols = list(FACT_COLUMNS)
    sql = f"SELECT * FROM ({star.FACT_SQL}) f WHERE {where}"
    assert_same_rows(rows_of_spark(df, cols), rows_of_duck(con, sql, cols))


def test_backfill_stores_fact_and_rerun_is_identical(spark):
    src = data_dir("sf0.001")
    wh = _fresh("wh")
    first = jobs.backfill_years(spark, src, warehouse=wh)
    _same_as_fact(first, duck(src))
    again = jobs.backfill_years(spark, src, warehouse=wh)
    _same_as_fact(again, duck(src))
    assert glob.glob(f"{wh}/f_trading/co_ano=*"), "one folder per year"


def test_refresh_year_replaces_only_that_year(spark, tiny):
    wh = _fresh("wh")
    jobs.backfill_years(spark, tiny, warehouse=wh)
    before = {r["co_ano"]: r["n"] for r in jobs.read_fact(spark, wh).groupBy("co_ano").count().withColumnRenamed("count", "n").collect()}
    summary = jobs.refresh_year(spark, tiny, year=2020, skip_dimensions="TRUE", warehouse=wh).first()
    assert summary["year"] == 2020
    assert summary["dimension_rows_loaded"] == {}
    assert summary["fact_rows_loaded"] == before[2020]
    _same_as_fact(jobs.read_fact(spark, wh), duck(tiny))


def test_refresh_year_loads_dimensions_unless_skipped(spark, tiny):
    wh = _fresh("wh")
    summary = jobs.refresh_year(spark, tiny, year=2022, skip_dimensions="no", warehouse=wh).first()
    assert summary["dimension_rows_loaded"] == {"d_country": 5, "d_state": 3, "d_ncm": 4, "d_sh": 2}
    names = {r["no_pais"] for r in spark.read.parquet(f"{wh}/d_country").collect()}
    assert "Países Baixos (Holanda)" not in names and "Holanda" in names


def test_year_without_rows_ends_empty(spark, tiny):
    wh = _fresh("wh")
    jobs.backfill_years(spark, tiny, warehouse=wh)
    # Made-up reload in which 2022 has no rows any more.
    src2 = write_landing(_fresh("landing"), exports=[r for r in EXPORTS if r[0] != 2022])
    jobs.refresh(spark, Landing(spark, src2), wh, 2022, skip_dimensions=True)
    years = {r[0] for r in jobs.read_fact(spark, wh).select("co_ano").distinct().collect()}
    assert 2022 not in years and 2020 in years and 2023 in years


def test_failed_build_keeps_stored_fact(spark, tiny):
    wh = _fresh("wh")
    jobs.backfill_years(spark, tiny, warehouse=wh)
    before = sorted(rows_of_spark(jobs.read_fact(spark, wh)))
    # Made-up corrupt value in a reload of 2020.
    bad = write_landing(_fresh("landing"), exports=EXPORTS + [(2020, 8, 9011110, 160, "SP", "abc", 1, EXPORTS[0][7])])
    with pytest.raises(Exception):
        jobs.refresh(spark, Landing(spark, bad), wh, 2020, skip_dimensions=True)
    assert sorted(rows_of_spark(jobs.read_fact(spark, wh))) == before


def test_null_dimension_key_fails_before_replace(spark, tiny):
    wh = _fresh("wh")
    jobs.refresh_dimensions(spark, Landing(spark, tiny), wh)
    import pyarrow as pa

    broken = write_landing(_fresh("landing"))
    t = pq.read_table(f"{broken}/uf.parquet").to_pydict()
    t["SG_UF"][0] = None  # made-up NULL key
    pq.write_table(pa.table(t), f"{broken}/uf.parquet")
    with pytest.raises(jobs.NullKeyError):
        jobs.refresh_dimensions(spark, Landing(spark, broken), wh)
    assert spark.read.parquet(f"{wh}/d_state").count() == 3


def test_delete_year_removes_only_that_year(spark, tiny):
    wh = _fresh("wh")
    out = jobs.delete_year(spark, tiny, year=2020, warehouse=wh)
    _same_as_fact(out, duck(tiny), "co_ano <> 2020")
    again = jobs.delete_year(spark, tiny, year=2019, warehouse=_fresh("wh"))
    _same_as_fact(again, duck(tiny))


def test_resume_backfill_after_stop(spark):
    src = data_dir("sf0.001")
    wh = _fresh("wh")
    land = Landing(spark, src)
    first = jobs.resume_backfill(spark, land, wh, years_per_job=10, stop_after=1)
    assert len(first) == 10
    rest = jobs.resume_backfill(spark, land, wh, years_per_job=10)
    assert not set(first) & set(rest)
    assert jobs.resume_backfill(spark, land, wh, years_per_job=10) == []
    _same_as_fact(jobs.read_fact(spark, wh), duck(src))


def test_merge_late_rows_equals_full_fact_and_is_idempotent(spark):
    src = data_dir("sf0.001")
    wh = _fresh("wh")
    out = jobs.merge_late_rows_job(spark, src, warehouse=wh)
    _same_as_fact(out, duck(src))
    land = Landing(spark, src)
    cutoff = default_cutoffs(land)[0]
    jobs.merge_late_rows(spark, land, wh, cutoff)
    _same_as_fact(jobs.read_merged(spark, wh, cutoff), duck(src))


def test_cluster_fact_files_are_sorted(spark):
    src = data_dir("sf0.001")
    wh = _fresh("wh")
    out = jobs.cluster_fact_files(spark, src, warehouse=wh)
    _same_as_fact(out, duck(src))
    for f in glob.glob(f"{wh}/f_trading/co_ano=*/*.parquet"):
        t = pq.read_table(f, columns=["sg_uf_ncm", "cod_pais"]).to_pylist()
        keys = [(r["sg_uf_ncm"], r["cod_pais"]) for r in t]
        assert keys == sorted(keys), f


def test_register_report_views_readable_by_sql(spark):
    src = data_dir("sf0.001")
    counts = {r["view_name"]: r["row_count"] for r in jobs.register_report_views(spark, src, warehouse=_fresh("wh")).collect()}
    con = duck(src)
    assert counts["v_trading_enriched"] == con.sql(f"SELECT COUNT(*) FROM ({star.ENRICHED_SQL}) e").fetchall()[0][0]
    assert counts["v_country_concentration"] == spark.sql("SELECT COUNT(*) FROM v_country_concentration").first()[0]
    got = rows_of_spark(spark.sql("SELECT co_ano, hhi FROM v_country_concentration"))
    assert_same_rows(got, rows_of_duck(con, star.COUNTRY_CONCENTRATION_SQL, ["co_ano", "hhi"]))


def test_materialize_enriched_equals_report(spark):
    src = data_dir("sf0.001")
    wh = _fresh("wh")
    out = jobs.materialize_enriched_job(spark, src, warehouse=wh)
    cols = out.columns
    expected = rows_of_duck(duck(src), star.ENRICHED_SQL, cols)
    assert_same_rows(rows_of_spark(out, cols), expected)
    again = jobs.materialize_enriched_job(spark, src, warehouse=wh)
    assert_same_rows(rows_of_spark(again, cols), expected)


def test_seed_labels_round_trip(spark, tiny):
    out = jobs.seed_chapter_labels_job(spark, tiny, warehouse=_fresh("wh"))
    assert sorted(rows_of_spark(out, ["co_sh2", "no_sh2_curto_por", "no_sh2_curto_ing"])) == [
        (9, "Café e chá", "Coffee and tea"),
        (12, "Oleaginosas", None),
    ]


def test_custom_dataset_refresh(spark):
    src = data_dir("sf0.001")
    out = jobs.custom_dataset_refresh(spark, src, warehouse=_fresh("wh"))
    cols = ["co_ano", "co_urf", "co_via", "cod_pais", "vl_fob_expo", "vl_fob_impo"]
    assert_same_rows(rows_of_spark(out, cols), rows_of_duck(duck(src), jobs.CUSTOM_DATASET_REFRESH_SQL, cols))


def test_create_star_schema_is_idempotent(spark, tiny):
    wh = _fresh("wh")
    names = jobs.create_star_schema(spark, wh, database="trade_test")
    assert "trade_test.f_trading" in names
    assert spark.table("trade_test.f_trading").count() == 0
    jobs.backfill(spark, Landing(spark, tiny), wh)
    spark.sql("REFRESH TABLE trade_test.f_trading")
    spark.sql("MSCK REPAIR TABLE trade_test.f_trading")
    n = spark.table("trade_test.f_trading").count()
    jobs.create_star_schema(spark, wh, database="trade_test")
    assert spark.table("trade_test.f_trading").count() == n > 0


def test_append_fact_rejects_null_keys(spark, tiny):
    wh = _fresh("wh")
    fact = Landing(spark, tiny).fact()
    assert jobs.append_fact(spark, fact, wh) == fact.count()
    # Made-up row with a NULL state.
    bad = spark.createDataFrame([(2020, 1, None, 2, None, None)], jobs.FACT_SCHEMA.simpleString().replace("not null", ""))
    with pytest.raises(Exception):
        jobs.append_fact(spark, bad, wh)


def test_merge_leaves_stored_keys_as_they_are(spark, tiny):
    wh = _fresh("wh")
    land = Landing(spark, tiny)
    cutoff = "2021-12-31 00:00:00"
    jobs.store_fact_as_of(spark, land, wh, cutoff)
    before = {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{wh}/f_trading_as_of_*_base/*")}
    assert jobs.merge_late_rows(spark, land, wh, cutoff) > 0
    assert before == {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{wh}/f_trading_as_of_*_base/*")}
    _same_as_fact(jobs.read_merged(spark, wh, cutoff), duck(tiny))
