"""Input that must not get lost or swapped: folder tables by URI, reordered headers, years whose rows stop counting."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from tests.helpers import assert_same_rows, rows_of_spark
from tests.landing_fixture import write_landing
from tradelake.model import COUNTRY, DatasetSpec
from tradelake.plans import jobs, models, quality, rows, streams
from tradelake.plans.inputs import Landing
from tradelake.sources import csv_files


def test_streams_read_folder_tables_named_by_uri(spark, tmp_path):
    source, folders = write_landing(str(tmp_path / "files")), tmp_path / "folders"
    for name in ("exp_ncm", "imp_ncm"):
        os.makedirs(folders / f"{name}.parquet")
        pq.write_table(pq.read_table(f"{source}/{name}.parquet"), folders / f"{name}.parquet" / "part-0.parquet")
    expected = rows.monthly_trend(spark, source)
    got = streams.stream_monthly_totals(spark, f"file://{folders}")
    assert expected.count() > 0
    assert_same_rows(rows_of_spark(got, expected.columns), rows_of_spark(expected))


def test_columns_are_bound_by_each_files_own_header(spark, tmp_path):
    # Made-up files whose columns stand in another order in the second year.
    (tmp_path / "EXP_2030.csv").write_text("CO_ANO;CO_NCM;SG_UF_NCM;CO_PAIS;VL_FOB\n2030;11;SP;160;5\n")
    (tmp_path / "EXP_2031.csv").write_text("CO_ANO;CO_PAIS;SG_UF_NCM;CO_NCM;VL_FOB\n2031;160;SP;11;7\n")
    got = csv_files.read_flow_files(spark, str(tmp_path), [2030, 2031], flows=("EXP",)).collect()
    assert {(r["CO_ANO"], r["CO_NCM"], r["CO_PAIS"]) for r in got} == {(2030, 11, 160), (2031, 11, 160)}


def test_backfill_clears_a_year_whose_rows_no_longer_count(spark, tmp_path):
    source, warehouse = write_landing(str(tmp_path / "landing")), str(tmp_path / "warehouse")
    stored = {r["co_ano"] for r in jobs.backfill_years(spark, source, warehouse=warehouse).select("co_ano").distinct().collect()}
    path = f"{source}/exp_ncm.parquet"
    table = pq.read_table(path)
    keys = pc.if_else(pc.equal(table["CO_ANO"], 2023), pa.scalar(None, table["CO_PAIS"].type), table["CO_PAIS"])
    pq.write_table(table.set_column(table.column_names.index("CO_PAIS"), "CO_PAIS", keys), path)
    spark.catalog.refreshByPath(source)
    after = {r["co_ano"] for r in jobs.backfill_years(spark, source, warehouse=warehouse).select("co_ano").distinct().collect()}
    assert 2023 in stored and after == stored - {2023}


def test_forecast_covers_partners_without_recent_exports(spark, tmp_path):
    source = write_landing(str(tmp_path))
    buyers = {r["cod_pais"] for r in models.export_forecast_by_partner(spark, source).collect()}
    assert {573, 574, 249} <= buyers  # these bought in the first year only


def test_report_views_show_a_later_load(spark, tmp_path):
    source, warehouse = write_landing(str(tmp_path / "landing")), str(tmp_path / "warehouse")
    jobs.register_report_views(spark, source, warehouse=warehouse)
    land = Landing(spark, source)
    jobs.delete_fact_year(spark, warehouse, 2023)
    years = lambda view: {r["co_ano"] for r in spark.table(view).select("co_ano").distinct().collect()}
    assert all(2023 not in years(view) for view in jobs.REPORT_VIEWS)
    jobs.refresh(spark, land, warehouse, 2023)
    assert all(2023 in years(view) for view in jobs.REPORT_VIEWS)


def test_dataset_keyed_by_text_reads_back(spark, tmp_path):
    source = write_landing(str(tmp_path))
    by_state = DatasetSpec(
        name="by_state", flows={"EXP": "exp_ncm", "IMP": "imp_ncm"}, keys=("CO_ANO", "SG_UF_NCM"),
        fact_keys=("co_ano", "state"), text_keys=("state",), dimensions=(COUNTRY,), fact_table="f_state", cluster_by=("state",),
    )
    got = {r["state"]: r["vl_fob_expo"] for r in jobs.custom_dataset_refresh(spark, source, 2023, by_state).collect()}
    assert got == {"SP": 100}


def test_late_rows_of_a_second_flow_with_the_same_load_time_are_merged(spark, tmp_path):
    source, warehouse, cutoff = write_landing(str(tmp_path / "landing")), str(tmp_path / "warehouse"), "2021-12-31 00:00:00"
    jobs.store_fact_as_of(spark, Landing(spark, source), warehouse, cutoff)
    jobs.merge_late_rows(spark, Landing(spark, source), warehouse, cutoff)
    exports, path = pq.read_table(f"{source}/exp_ncm.parquet"), f"{source}/imp_ncm.parquet"
    late = exports.filter(pc.greater(exports["DT_CARGA"], pa.scalar(exports["DT_CARGA"][0].as_py(), exports["DT_CARGA"].type)))
    pq.write_table(pa.concat_tables([pq.read_table(path), late], promote_options="permissive"), path)
    spark.catalog.refreshByPath(source)
    jobs.merge_late_rows(spark, Landing(spark, source), warehouse, cutoff)
    merged = jobs.read_merged(spark, warehouse, cutoff)
    assert_same_rows(rows_of_spark(merged), rows_of_spark(jobs.backfill_years(spark, source), merged.columns))


def test_quarantined_rows_keep_every_raw_column(spark, tmp_path):
    source, path = write_landing(str(tmp_path / "landing")), str(tmp_path / "quarantine")
    quality.null_key_rows(spark, source, path)
    raw = {c for t in ("exp_ncm", "imp_ncm") for c in pq.read_schema(f"{source}/{t}.parquet").names}
    assert raw <= set(spark.read.parquet(path).columns)


def test_alert_ends_when_a_later_batch_takes_the_month_under_the_threshold(spark, tmp_path):
    # Made-up month: 100 in time and 10 late are over 5%; another 900 in time take it under.
    source = write_landing(str(tmp_path / "landing"))
    template = pq.read_table(f"{source}/exp_ncm.parquet").slice(0, 1).to_pylist()[0]
    schema = pq.read_schema(f"{source}/exp_ncm.parquet")
    folder = tmp_path / "stream" / "exp_ncm.parquet"
    os.makedirs(folder)
    pq.write_table(pq.read_table(f"{source}/imp_ncm.parquet").slice(0, 0), tmp_path / "stream" / "imp_ncm.parquet")

    def alerts(part: int, *values: tuple[str, int]) -> int:
        rows = [template | {"VL_FOB": v, "DT_CARGA": template["DT_CARGA"].replace(year=y)} for v, y in values]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"part-{part}.parquet")
        got = streams.stream_late_revision_alerts(
            spark, str(tmp_path / "stream"), table=str(tmp_path / "months"), checkpoint=str(tmp_path / "checkpoint")
        )
        return got.count()

    assert alerts(0, ("100", 2020), ("10", 2021)) == 1
    assert alerts(1, ("900", 2020)) == 0
