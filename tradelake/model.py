"""Data model of the foreign-trade star schema.

The landing tables keep the upper-case headers of the published files
(``CO_ANO``, ``VL_FOB`` ...). The star schema stores lower-case names:

* ``f_trading`` - one row per (year, product, state, partner country) with the
  summed export and import FOB values, partitioned by year;
* ``d_country``, ``d_state``, ``d_ncm``, ``d_sh`` - current lookups, replaced in
  full on every refresh;
* ``sh2_labels`` - curated short chapter labels.

A :class:`DatasetSpec` bundles what the load needs to know about a recurring
public dataset (file names, key columns, flows, dimensions), so the same jobs
can run on another dataset with a different spec.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Money is stored as an exact decimal, never as a float.
MONEY = T.DecimalType(18, 2)
MONEY_SQL = "decimal(18,2)"

# Text values the published files use for "no value"; they read as NULL in
# the state code and in the money columns.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "None")

# The country lookup lists the Netherlands under two Portuguese names; the
# first is rewritten to the second so joins by name do not split it in two.
COUNTRY_NAME_ALIASES = {"Países Baixos (Holanda)": "Holanda"}

# ISO 3166-2 prefix of the country's subdivision codes.
GEO_PREFIX = "BR-"

# Flow tags used in every per-flow report.
EXPORT = "EXP"
IMPORT = "IMP"

# Key of the fact table, in stored order, and its measures.
FACT_KEYS = ("co_ano", "co_ncm", "sg_uf_ncm", "cod_pais")
FACT_MEASURES = ("vl_fob_expo", "vl_fob_impo")
FACT_COLUMNS = FACT_KEYS + FACT_MEASURES

# Raw columns that carry the fact keys, in the same order as FACT_KEYS.
RAW_KEYS = ("CO_ANO", "CO_NCM", "SG_UF_NCM", "CO_PAIS")

FACT_SCHEMA = T.StructType(
    [
        T.StructField("co_ano", T.LongType(), False),
        T.StructField("co_ncm", T.LongType(), False),
        T.StructField("sg_uf_ncm", T.StringType(), False),
        T.StructField("cod_pais", T.LongType(), False),
        T.StructField("vl_fob_expo", MONEY, True),
        T.StructField("vl_fob_impo", MONEY, True),
    ]
)

# Raw flow rows as landed. Imports carry freight and insurance as well.
FLOW_SCHEMA = T.StructType(
    [
        T.StructField("CO_ANO", T.LongType()),
        T.StructField("CO_MES", T.LongType()),
        T.StructField("CO_NCM", T.LongType()),
        T.StructField("CO_UNID", T.LongType()),
        T.StructField("CO_PAIS", T.LongType()),
        T.StructField("SG_UF_NCM", T.StringType()),
        T.StructField("CO_VIA", T.LongType()),
        T.StructField("CO_URF", T.LongType()),
        T.StructField("QT_ESTAT", T.LongType()),
        T.StructField("KG_LIQUIDO", T.LongType()),
        T.StructField("VL_FOB", T.StringType()),
        T.StructField("DT_CARGA", T.TimestampNTZType()),
    ]
)
IMPORT_FLOW_SCHEMA = T.StructType(
    FLOW_SCHEMA.fields[:-1]
    + [
        T.StructField("VL_FRETE", T.StringType()),
        T.StructField("VL_SEGURO", T.StringType()),
        FLOW_SCHEMA.fields[-1],
    ]
)


@dataclass(frozen=True)
class Dimension:
    """One lookup: its landing table, stored name and column mapping.

    ``columns`` maps landing column -> stored column, in stored order; the
    first entry is the key, which must never be NULL.
    """

    source: str
    table: str
    columns: tuple[tuple[str, str], ...]
    types: dict[str, T.DataType] = field(default_factory=dict)

    @property
    def key(self) -> str:
        return self.columns[0][1]

    @property
    def source_key(self) -> str:
        return self.columns[0][0]


COUNTRY = Dimension(
    "pais",
    "d_country",
    (("CO_PAIS", "co_pais"), ("NO_PAIS", "no_pais"), ("NO_PAIS_ING", "no_pais_ing")),
    {"co_pais": T.LongType()},
)
STATE = Dimension(
    "uf",
    "d_state",
    (("SG_UF", "sg_uf"), ("NO_UF", "no_uf"), ("NO_REGIAO", "no_regiao")),
)
PRODUCT = Dimension(
    "ncm",
    "d_ncm",
    (
        ("CO_NCM", "co_ncm"),
        ("CO_SH6", "co_sh6"),
        ("NO_NCM_POR", "no_ncm_por"),
        ("NO_NCM_ING", "no_ncm_ing"),
    ),
    {"co_ncm": T.LongType(), "co_sh6": T.LongType()},
)
HIERARCHY = Dimension(
    "ncm_sh",
    "d_sh",
    (
        ("CO_SH6", "co_sh6"),
        ("NO_SH6_POR", "no_sh6_por"),
        ("NO_SH6_ING", "no_sh6_ing"),
        ("CO_SH4", "co_sh4"),
        ("NO_SH4_POR", "no_sh4_por"),
        ("NO_SH4_ING", "no_sh4_ing"),
        ("CO_SH2", "co_sh2"),
        ("NO_SH2_POR", "no_sh2_por"),
        ("NO_SH2_ING", "no_sh2_ing"),
    ),
    {"co_sh6": T.LongType(), "co_sh4": T.LongType(), "co_sh2": T.LongType()},
)
CHAPTER_LABELS = Dimension(
    "sh2_labels",
    "sh2_labels",
    (
        ("co_sh2", "co_sh2"),
        ("no_sh2_curto_por", "no_sh2_curto_por"),
        ("no_sh2_curto_ing", "no_sh2_curto_ing"),
    ),
    {"co_sh2": T.LongType()},
)

MUNICIPALITY = Dimension(
    "mun",
    "d_municipality",
    (("CO_MUN", "co_mun"), ("NO_MUN", "no_mun"), ("SG_UF", "sg_uf")),
    {"co_mun": T.LongType()},
)

DIMENSIONS = (COUNTRY, STATE, PRODUCT, HIERARCHY)


@dataclass(frozen=True)
class DatasetSpec:
    """What the load needs to know about one recurring trade dataset.

    ``flows`` maps a flow tag to its landing table; ``keys`` are the raw key
    columns (year first) and ``fact_keys`` their stored names, of which
    ``text_keys`` hold text and the others whole numbers; ``value`` is the raw money column; ``measures`` names the stored measure of each flow.
    ``renames`` maps a dimension's stored column to {raw value: replacement}
    for the name clean-ups applied on refresh.
    """

    name: str
    flows: dict[str, str]
    keys: tuple[str, ...] = RAW_KEYS
    fact_keys: tuple[str, ...] = FACT_KEYS
    text_keys: tuple[str, ...] = ("sg_uf_ncm",)
    value: str = "VL_FOB"
    measures: dict[str, str] = field(
        default_factory=lambda: {EXPORT: "vl_fob_expo", IMPORT: "vl_fob_impo"}
    )
    dimensions: tuple[Dimension, ...] = DIMENSIONS
    renames: dict[str, dict[str, dict[str, str]]] = field(
        default_factory=lambda: {"d_country": {"no_pais": dict(COUNTRY_NAME_ALIASES)}}
    )
    null_tokens: tuple[str, ...] = NULL_TOKENS
    token_columns: tuple[str, ...] = ("SG_UF_NCM",)
    fact_table: str = "f_trading"
    cluster_by: tuple[str, ...] = ("sg_uf_ncm", "cod_pais")

    @property
    def year_key(self) -> str:
        return self.fact_keys[0]


# The product-level (NCM) export/import dataset this library is built around.
TRADE_BY_PRODUCT = DatasetSpec(
    name="trade_by_product",
    flows={EXPORT: "exp_ncm", IMPORT: "imp_ncm"},
)


# Trade by customs office and transport mode: the same landed rows keyed by
# (year, customs office, transport mode, partner), with the country lookup.
TRADE_BY_CUSTOMS_OFFICE = DatasetSpec(
    name="trade_by_customs_office",
    flows={EXPORT: "exp_ncm", IMPORT: "imp_ncm"},
    keys=("CO_ANO", "CO_URF", "CO_VIA", "CO_PAIS"),
    fact_keys=("co_ano", "co_urf", "co_via", "cod_pais"),
    dimensions=(COUNTRY,),
    token_columns=(),
    fact_table="f_trading_by_office",
    cluster_by=("co_via", "cod_pais"),
)


# Trade by the municipality of the trading company: another published dataset,
# by four-digit heading, which does not add up to the product-level one.
TRADE_BY_MUNICIPALITY = DatasetSpec(
    name="trade_by_municipality",
    flows={EXPORT: "exp_mun", IMPORT: "imp_mun"},
    keys=("CO_ANO", "CO_SH4", "SG_UF_MUN", "CO_MUN", "CO_PAIS"),
    fact_keys=("co_ano", "co_sh4", "sg_uf_mun", "co_mun", "cod_pais"),
    text_keys=("sg_uf_mun",),
    dimensions=(MUNICIPALITY,),
    token_columns=("SG_UF_MUN",),
    fact_table="f_trading_by_municipality",
    cluster_by=("sg_uf_mun", "co_mun"),
)
