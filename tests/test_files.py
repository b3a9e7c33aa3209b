"""The published file format: quoting, encoding, header binding and failures."""

from __future__ import annotations

import os
import tempfile

import pytest

from tests.landing_fixture import write_landing
from tradelake.plans import files
from tradelake.plans.inputs import Landing
from tradelake.sources import csv_files


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="tradelake-files-")


def test_lookup_file_quotes_and_latin1(spark):
    # Made-up lookup rows with separators, quotes, a line break and outer spaces.
    rows = [
        (1, 'Côte "Nord"; sul', " espaço ", None),
        (2, "linha\nquebrada", "plain", "x"),
    ]
    df = spark.createDataFrame(rows, "CO_PAIS bigint, NO_PAIS string, NO_PAIS_ING string, NO_PAIS_ESP string")
    folder = _fresh()
    counts = {r["file_name"]: r["row_count"] for r in csv_files.land_dimension_files(spark, {"pais": df}, folder, f"{folder}/_s").collect()}
    assert counts == {"PAIS.csv": 2}
    raw = open(f"{folder}/PAIS.csv", "rb").read()
    text = raw.decode("latin-1")
    assert raw.startswith(b"CO_PAIS;NO_PAIS;NO_PAIS_ING;NO_PAIS_ESP\n")
    assert '"C\xf4te ""Nord""; sul"' in text
    assert '"linha\nquebrada"' in text
    assert "; espaço ;" in text or ';" espaço ";' in text
    back = csv_files.read_delimited(
        spark,
        f"{folder}/PAIS.csv",
        {"CO_PAIS": "bigint", "NO_PAIS": "string", "NO_PAIS_ING": "string", "NO_PAIS_ESP": "string"},
        encoding=csv_files.LATIN1,
        multiline=True,
        null_tokens=("",),
    )
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)
    assert not [p for p in os.listdir(folder) if p.startswith("_s")]


def test_flow_files_round_trip_and_fail_loudly(spark):
    src = write_landing(_fresh())
    folder = _fresh()
    counts = files.land_flows(spark, Landing(spark, src), folder).collect()
    assert {r["file_name"] for r in counts} == {"EXP_2020.csv", "EXP_2022.csv", "EXP_2023.csv", "IMP_2020.csv", "IMP_2021.csv"}
    with pytest.raises(Exception):
        csv_files.read_flow_files(spark, folder, [2020, 2021]).collect()  # no EXP_2021.csv
    got = csv_files.read_flow_files(spark, folder, [2020], flows=("EXP",)).collect()
    assert len(got) == 10
    assert {r["SG_UF_NCM"] for r in got} == {"SP", "MG", "PA", "sp", None}

    # Made-up files: one without the value column, one with a value that is no number.
    no_col = f"{folder}/x/EXP_2030.csv"
    os.makedirs(os.path.dirname(no_col))
    open(no_col, "w").write("CO_ANO;CO_NCM;SG_UF_NCM;CO_PAIS\n2030;1;SP;160\n")
    with pytest.raises(ValueError):
        csv_files.read_flow_files(spark, f"{folder}/x", [2030], flows=("EXP",))
    bad = f"{folder}/y/EXP_2031.csv"
    os.makedirs(os.path.dirname(bad))
    open(bad, "w").write("CO_ANO;CO_NCM;SG_UF_NCM;CO_PAIS;VL_FOB\n2031;1;SP;160;abc\n")
    with pytest.raises(Exception):
        csv_files.read_flow_files(spark, f"{folder}/y", [2031], flows=("EXP",)).collect()


def test_landing_into_a_used_folder_refuses_to_overwrite(spark):
    src = write_landing(_fresh())
    folder = _fresh()
    files.land_flows(spark, Landing(spark, src), folder)
    with pytest.raises(Exception):
        files.land_flows(spark, Landing(spark, src), folder)


def test_a_year_is_written_by_several_tasks_and_published_whole(spark, tmp_path):
    # Made-up rows of one year.
    df = spark.range(500).selectExpr("2020L AS CO_ANO", "id AS CO_NCM", "'S;P' AS SG_UF_NCM", "1L AS CO_PAIS", "id AS VL_FOB")
    merging = "spark.sql.adaptive.coalescePartitions.enabled"  # would give so few rows to one task
    spark.conf.set(merging, "false")
    try:
        csv_files._write_year_parts(df, f"{tmp_path}/parts", "CO_ANO", 16)
        counts = csv_files.land_flow_files(spark, {"EXP": df}, f"{tmp_path}", f"{tmp_path}/_s").collect()
    finally:
        spark.conf.unset(merging)
    assert len(list((tmp_path / "parts" / "_year=2020").glob("part-*"))) > 1
    assert [tuple(r) for r in counts] == [("EXP_2020.csv", 500)]
    lines = (tmp_path / "EXP_2020.csv").read_text().splitlines()
    assert lines[0].startswith("CO_ANO;") and sorted(lines[1:]) == sorted(f'2020;{i};"S;P";1;{i}' for i in range(500))


def test_tasks_write_the_rows_that_they_read(spark, tmp_path):
    # Made-up rows of four years, each read by a task of its own.
    df = spark.range(0, 400, 1, 4).selectExpr("2020L + id div 100 AS CO_ANO", "id AS CO_NCM")
    merging = "spark.sql.adaptive.coalescePartitions.enabled"  # would hide that rows were dealt out anew
    spark.conf.set(merging, "false")
    try:
        csv_files._write_year_parts(df, f"{tmp_path}/parts", "CO_ANO", 16)
    finally:
        spark.conf.unset(merging)
    assert [len(list((tmp_path / "parts" / f"_year={y}").glob("part-*"))) for y in range(2020, 2024)] == [1, 1, 1, 1]
