"""Physical plans: pruned scans, one shuffle for the fact, broadcast lookups, no Python rows."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from tests.helpers import data_dir
from tradelake.plans import partners, quality, reports, rows, star


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_fact_scans_five_columns_and_shuffles_once(spark):
    plan = plan_of(star.build_fact(spark, data_dir("sf0.01")))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert len(schemas) == 2
    for s in schemas:
        assert sorted(c.split(":")[0] for c in s.split(",")) == ["CO_ANO", "CO_NCM", "CO_PAIS", "SG_UF_NCM", "VL_FOB"]
    assert "IsNotNull(CO_ANO)" in plan
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.M)) == 1


def test_year_filter_reaches_the_scan(spark):
    plan = plan_of(star.build_fact(spark, data_dir("sf0.01"), years=[2020]))
    assert re.search(r"PushedFilters: \[[^\]]*In\(CO_ANO, \[2020\]\)|EqualTo\(CO_ANO,2020\)", plan)


def test_enriched_report_broadcasts_lookups(spark):
    plan = plan_of(star.trading_enriched(spark, data_dir("sf0.01")))
    assert plan.count("BroadcastHashJoin LeftOuter BuildRight") >= 3
    # The only shuffle of fact rows is the fact's own aggregation.
    assert len(re.findall(r"hashpartitioning\(co_ano#\d+L, co_ncm", plan)) == 1


def test_partner_metrics_skip_the_full_key_aggregation(spark):
    for df in (
        star.country_concentration(spark, data_dir("sf0.01")),
        partners.top_partner_by_year(spark, data_dir("sf0.01")),
    ):
        plan = plan_of(df)
        assert "co_ncm" not in "".join(re.findall(r"hashpartitioning\([^)]*\)", plan))


@pytest.mark.parametrize(
    "query",
    [
        reports.balance_by_region,
        reports.kpi_totals,
        reports.period_comparison,
        reports.state_drilldown,
        reports.state_map_totals,
        reports.top_partners,
        reports.top_products,
        reports.yearly_trend,
    ],
    ids=lambda f: f.__name__,
)
def test_reports_never_shuffle_on_the_fact_keys(spark, query):
    shuffles = re.findall(r"hashpartitioning\([^)]*\)", plan_of(query(spark, data_dir("sf0.01"))))
    assert not [s for s in shuffles if "co_ncm" in s and "cod_pais" in s]


@pytest.mark.parametrize(
    "query",
    [
        star.build_fact,
        star.trading_enriched,
        star.country_concentration,
        star.product_concentration,
        partners.partner_ranking,
        partners.pareto_products,
        reports.yearly_trend,
        reports.top_products,
        rows.monthly_trend,
        rows.rolling_12_month_exports,
        rows.unit_value_outliers,
        rows.approx_unit_value_quantiles,
        quality.validate_flow_rows,
        quality.unmatched_dimension_keys,
    ],
    ids=lambda f: f.__name__,
)
def test_no_python_in_the_plan(spark, query):
    plan = plan_of(query(spark, data_dir("sf0.01")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_exact_median_spreads_groups_by_value_range(spark):
    from tradelake.operators.rows import exact_group_median

    # Made-up rows: a single hot group.
    df = spark.createDataFrame([("hot", float(i)) for i in range(500)], "g string, v double")
    plan = plan_of(exact_group_median(df, ["g"], "v", partitions=8))
    # Rows are ranked within (group, range piece); only piece sizes and the
    # middle rows are ever grouped by the group alone.
    assert re.search(r"hashpartitioning\(g#\d+, _pid#\d+", plan)
