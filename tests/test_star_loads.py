"""Loads by name and from published files, and price indices, on small rows worked by hand."""

from __future__ import annotations

import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.landing_fixture import write_landing
from tradelake.functions.columns import hhi_from_sums
from tradelake.operators.rows import terms_of_trade
from tradelake.plans import files, jobs, named_star
from tradelake.plans.inputs import Landing


@pytest.fixture(scope="module")
def tiny():
    return write_landing(tempfile.mkdtemp(prefix="tradelake-landing-"))


def test_an_omitted_measure_is_zero_and_bad_keys_change_nothing(spark, tiny, tmp_path):
    wh = str(tmp_path)
    rows = Landing(spark, tiny).fact()
    exports = rows.select("vl_fob_expo", "cod_pais", "co_ncm", "sg_uf_ncm", "co_ano")
    assert jobs.append_fact(spark, exports, wh) == rows.count()
    assert {r[0] for r in jobs.read_fact(spark, wh).select("vl_fob_impo").collect()} == {0}
    with pytest.raises(Exception, match="NOT NULL"):
        jobs.append_fact(spark, exports.withColumn("cod_pais", F.lit(None).cast("long")), wh)
    with pytest.raises(Exception, match="co_ncm"):
        jobs.append_fact(spark, exports.drop("co_ncm"), wh)
    assert jobs.read_fact(spark, wh).count() == rows.count()


def test_named_tables_keep_their_rows_and_refuse_null_keys(spark, tiny, tmp_path):
    named_star.live_star_reports(spark, tiny, str(tmp_path), "trade_named_test").collect()
    counts = {t: spark.table(f"trade_named_test.{t}").count() for t in ("f_trading", "d_country", "v_trading_enriched")}
    jobs.create_star_schema(spark, str(tmp_path), "trade_named_test")
    assert counts == {t: spark.table(f"trade_named_test.{t}").count() for t in counts} and all(counts.values())
    countries = spark.createDataFrame([(None, "Nowhere", None)], "co_pais long, no_pais string, no_pais_ing string")
    with pytest.raises(jobs.NullKeyError):
        named_star.load_lookup(countries, "trade_named_test.d_country", "co_pais")
    assert spark.table("trade_named_test.d_country").count() == counts["d_country"]


def test_published_files_load_by_their_own_headers_or_not_at_all(spark, tiny, tmp_path):
    folder, wh = f"{tmp_path}/files", f"{tmp_path}/wh"
    land = Landing(spark, tiny)
    files.land_flows(spark, land, folder)
    files.land_dimensions(spark, land, folder)
    written = {p.name: p for p in Path(folder).glob("???_*.csv")}
    for name, path in written.items():  # a flow without rows in a year is published as a header
        other = path.with_name(("IMP" if name.startswith("EXP") else "EXP") + name[3:])
        if other.name not in written:
            other.write_text(next(p for n, p in written.items() if n[:3] == other.name[:3]).read_text().split("\n")[0] + "\n")
    files.load_published(spark, files.PublishedFiles(spark, folder, tiny), wh)
    stored = sorted(jobs.read_fact(spark, wh).collect())
    assert stored == sorted(land.fact().collect())

    # A made-up year whose files order their columns differently; one state text holds a line break.
    head = "VL_FOB;CO_PAIS;EXTRA;SG_UF_NCM;CO_NCM;CO_ANO\n"
    Path(folder, "EXP_1999.csv").write_text(head + '5;1;x;"S\nP";7;1999\n', encoding="utf-8")
    with pytest.raises(FileNotFoundError, match="IMP_1999"):
        files.load_published(spark, files.PublishedFiles(spark, folder, tiny), wh)
    Path(folder, "IMP_1999.csv").write_text(head + "no number;1;x;SP;7;1999\n", encoding="utf-8")
    with pytest.raises(Exception, match="no number"):
        files.load_published(spark, files.PublishedFiles(spark, folder, tiny), wh)
    assert sorted(jobs.read_fact(spark, wh).collect()) == stored
    Path(folder, "IMP_1999.csv").write_text(head, encoding="utf-8")
    files.load_published(spark, files.PublishedFiles(spark, folder, tiny), wh)
    assert [tuple(r)[:5] for r in jobs.read_fact(spark, wh).where("co_ano = 1999").collect()] == [(1999, 7, "S\nP", 1, 5)]


def test_price_indices_chain_and_end_at_a_gap(spark):
    rows = [("EXP", 2000, 1, 100, 10), ("IMP", 2000, 1, 100, 10), ("IMP", 1999, 1, 5, 5)]
    rows += [("EXP", 2001, 1, 400, 20), ("IMP", 2001, 1, 50, 10)]  # prices double and halve
    rows += [("EXP", 2002, 2, 10, 10), ("IMP", 2002, 1, 100, 10)]  # no exported product in common
    rows += [("EXP", 2003, 2, 10, 10), ("IMP", 2003, 1, 100, 10)]
    counted = spark.createDataFrame(rows, "flow string, CO_ANO long, CO_NCM long, v long, KG_LIQUIDO long")
    got = {r["co_ano"]: tuple(None if v is None else round(v, 6) for v in r[1:]) for r in terms_of_trade(counted).collect()}
    assert got == {2000: (100, 100, 100), 2001: (200, 50, 400), 2002: (None, 100, None), 2003: (None, 100, None)}


def test_concentration_has_a_value_for_the_largest_totals(spark):
    total = 10**18 - 1  # cents
    half = total // 2
    sums = spark.createDataFrame([(str(total**2), str(total)), (str(2 * half**2), str(2 * half))], "s2 string, t string")
    exact = sums.select(F.col("s2").cast("decimal(38,0)"), F.col("t").cast("decimal(38,0)"))
    assert [r[0] for r in exact.select(hhi_from_sums("s2", "t")).collect()] == [10000, 5000]
