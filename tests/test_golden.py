"""Hand-worked example: small made-up flows and lookups with known results."""

from __future__ import annotations

import datetime
import os
import tempfile
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tradelake.plans import partners, star

T0 = datetime.datetime(2025, 2, 5, 6)

# (year, ncm, state, country, value); made-up rows.
EXP = [
    (2020, 9011110, "SP", 160, "100"),
    (2020, 9011110, "SP", 160, "200"),
    (2020, 12019000, "MG", 160, "100"),
    (2020, 9011110, "SP", 573, "250"),
    (2020, 12019000, "PA", 574, "250"),
    (2020, 26011100, "PA", 249, "100"),
    (2020, 77000000, "SP", 63, None),
    (2020, 9011110, None, 160, "5000"),
    (2020, 9011110, "NA", 160, "7000"),
    (2022, 9011110, "SP", 160, "50"),
    (2022, 9011110, "SP", 63, "50"),
    (2023, 9011110, "SP", 998, "30"),
    (2023, 9011110, "SP", 999, "30"),
    (2023, 9011110, "SP", 160, "40"),
    (2024, 9011110, "SP", 160, "101"),
    (2024, 9011110, "SP", 249, "99"),
]
IMP = [
    (2020, 9011110, "SP", 160, "120"),
    (2020, 99999999, "ZZ", 999, "70"),
    (2021, 12019000, "SP", 249, "40"),
]


def _flow(rows, imports=False):
    n = len(rows)
    cols = {
        "CO_ANO": pa.array([r[0] for r in rows], pa.int64()),
        "CO_MES": pa.array([1] * n, pa.int64()),
        "CO_NCM": pa.array([r[1] for r in rows], pa.int64()),
        "CO_UNID": pa.array([10] * n, pa.int64()),
        "CO_PAIS": pa.array([r[3] for r in rows], pa.int64()),
        "SG_UF_NCM": pa.array([r[2] for r in rows], pa.string()),
        "CO_VIA": pa.array([1] * n, pa.int64()),
        "CO_URF": pa.array([1] * n, pa.int64()),
        "QT_ESTAT": pa.array([1] * n, pa.int64()),
        "KG_LIQUIDO": pa.array([1] * n, pa.int64()),
        "VL_FOB": pa.array([r[4] for r in rows], pa.string()),
    }
    if imports:
        cols["VL_FRETE"] = pa.array([None] * n, pa.string())
        cols["VL_SEGURO"] = pa.array([None] * n, pa.string())
    cols["DT_CARGA"] = pa.array([T0] * n, pa.timestamp("us"))
    return pa.table(cols)


@pytest.fixture(scope="module")
def golden():
    d = tempfile.mkdtemp(prefix="tradelake-golden-")
    pq.write_table(_flow(EXP), os.path.join(d, "exp_ncm.parquet"))
    pq.write_table(_flow(IMP, True), os.path.join(d, "imp_ncm.parquet"))
    pq.write_table(
        pa.table(
            {
                "CO_PAIS": pa.array([63, 160, 249, 573, 574], pa.int64()),
                "NO_PAIS": ["Argentina", "China", "Estados Unidos", "Países Baixos (Holanda)", "Holanda"],
                "NO_PAIS_ING": ["Argentina", "China", "United States", "Netherlands", "Netherlands"],
            }
        ),
        os.path.join(d, "pais.parquet"),
    )
    pq.write_table(
        pa.table({"SG_UF": ["SP", "MG", "PA"], "NO_UF": ["São Paulo", "Minas Gerais", "Pará"], "NO_REGIAO": ["Sudeste", "Sudeste", "Norte"]}),
        os.path.join(d, "uf.parquet"),
    )
    pq.write_table(
        pa.table(
            {
                "CO_NCM": pa.array([9011110, 12019000, 26011100, 77000000], pa.int64()),
                "CO_SH6": pa.array([90111, 120190, 260111, 770000], pa.int64()),
                "NO_NCM_POR": ["Café", "Soja", "Minério", "Reservado"],
                "NO_NCM_ING": ['Coffee "green"', "Soy", "Ore", "Reserved"],
            }
        ),
        os.path.join(d, "ncm.parquet"),
    )
    pq.write_table(
        pa.table(
            {
                "CO_SH6": pa.array([90111, 120190, 770000], pa.int64()),
                "NO_SH6_POR": ["Café verde , não torrado", "Soja; triturada, a granel", ", sem prefixo"],
                "NO_SH6_ING": ["Green coffee, unroasted", " Soybeans ", None],
                "CO_SH4": pa.array([901, 1201, 7700], pa.int64()),
                "NO_SH4_POR": ["Café", "Soja", "Reservado"],
                "NO_SH4_ING": ["Coffee", "Soy", "Reserved"],
                "CO_SH2": pa.array([9, 12, 77], pa.int64()),
                "NO_SH2_POR": ["Capítulo nove", "Capítulo doze", "Capítulo reservado"],
                "NO_SH2_ING": ["Chapter nine", "Chapter twelve", "Reserved chapter"],
            }
        ),
        os.path.join(d, "ncm_sh.parquet"),
    )
    pq.write_table(
        pa.table(
            {
                "co_sh2": pa.array([9, 12], pa.int64()),
                "no_sh2_curto_por": ["Café e chá", "Oleaginosas"],
                "no_sh2_curto_ing": ["Coffee and tea", None],
            }
        ),
        os.path.join(d, "sh2_labels.parquet"),
    )
    return d


def test_fact_rows_and_totals(spark, golden):
    fact = star.build_fact(spark, golden).collect()
    assert len(fact) == 15
    assert sum(r["vl_fob_expo"] for r in fact) == Decimal("1400")
    assert sum(r["vl_fob_impo"] for r in fact) == Decimal("230")


def test_concentration_and_top_partner(spark, golden):
    hhi = {r["co_ano"]: r["hhi"] for r in star.country_concentration(spark, golden).collect()}
    assert hhi == {2020: 2950, 2021: None, 2022: 5000, 2023: 3400, 2024: 5001}
    top = {r["co_ano"]: (r["no_pais"], r["expo"], r["share"]) for r in partners.top_partner_by_year(spark, golden).collect()}
    assert top[2020] == ("Holanda", Decimal("500"), 0.5)
    assert top[2021] == ("Estados Unidos", Decimal("0"), None)
    assert top[2022] == ("Argentina", Decimal("50"), 0.5)
    assert top[2023] == (None, Decimal("60"), 0.6)
    assert top[2024][0] == "China" and top[2024][1] == Decimal("101") and abs(top[2024][2] - 0.505) < 1e-12


def test_enriched_rows_of_2020(spark, golden):
    rows = star.trading_enriched(spark, golden).where("co_ano = 2020").collect()
    assert len(rows) == 7
    by = {(r["no_pais"], r["geo_uf"], r["vl_fob_expo"], r["vl_fob_impo"]): r for r in rows}
    china_sp = by[("China", "BR-SP", Decimal("300"), Decimal("120"))]
    assert (china_sp["no_sh2_por"], china_sp["no_sh2_ing"]) == ("Café e chá", "Coffee and tea")
    assert (china_sp["no_sh6_por"], china_sp["no_sh6_ing"]) == ("Café verde", "Green coffee")
    assert china_sp["vl_saldo"] == Decimal("180")
    soy = by[("China", "BR-MG", Decimal("100"), Decimal("0"))]
    assert (soy["no_sh2_por"], soy["no_sh2_ing"]) == ("Oleaginosas", "Chapter twelve")
    assert (soy["no_sh6_por"], soy["no_sh6_ing"]) == ("Soja; triturada", "Soybeans")
    ore = by[("Estados Unidos", "BR-PA", Decimal("100"), Decimal("0"))]
    assert ore["co_sh2"] is None and ore["no_sh2_por"] is None and ore["no_sh6_por"] is None
    reserved = by[("Argentina", "BR-SP", Decimal("0"), Decimal("0"))]
    assert (reserved["no_sh2_por"], reserved["no_sh2_ing"]) == ("Capítulo reservado", "Reserved chapter")
    assert reserved["no_sh6_por"] == "" and reserved["no_sh6_ing"] is None
    unknown = by[(None, None, Decimal("0"), Decimal("70"))]
    assert unknown["sg_uf"] is None and unknown["vl_saldo"] == Decimal("-70")
    assert {r["no_pais"] for r in rows} >= {"Holanda"}
