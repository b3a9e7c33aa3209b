"""The enriched report row: the fact with readable labels, date and balance.

Five left joins hang the lookups off each fact row: state, country, product,
then the product's heading and its chapter's curated label. Lookups are
bounded by the nomenclature (hundreds to a few thousand rows); their row
counts are checked and lookups under the bound are broadcast, so the fact is
never shuffled for enrichment. A lookup past the bound falls back to a
shuffle join. Keys listed twice in a lookup
multiply fact rows, as a plain join does; nothing is deduplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.functions.columns import geo_code, label_fallback, short_label, year_start_date
from tradelake.operators.joins import MAX_BROADCAST_ROWS, bounded_broadcasts, hint_if, lookup_sizes

ENRICHED_COLUMNS = (
    "co_ano",
    "dt_ano",
    "sg_uf",
    "geo_uf",
    "no_uf",
    "no_regiao",
    "no_pais",
    "no_pais_ing",
    "co_sh2",
    "no_sh2_por",
    "no_sh2_ing",
    "no_sh2_por_oficial",
    "no_sh6_por",
    "no_sh6_ing",
    "no_sh6_por_oficial",
    "vl_fob_expo",
    "vl_fob_impo",
    "vl_saldo",
)


def product_chapters(fact: DataFrame, d_ncm: DataFrame, d_sh: DataFrame, levels: bool = False) -> DataFrame:
    """Add each fact row's heading codes: ``co_sh2`` (and ``co_sh6``/``co_sh4``).

    ``co_ncm`` -> ``co_sh6`` through the product lookup, then the heading's
    chapter through the hierarchy; a miss at either hop gives NULL codes.
    """
    keep = ["co_sh4", "co_sh2"] if levels else ["co_sh2"]
    n, h = bounded_broadcasts(
        d_ncm.select(F.col("co_ncm").alias("_ncm"), F.col("co_sh6").alias("_sh6")),
        d_sh.select(F.col("co_sh6").alias("_h6"), *keep),
    )
    j = fact.join(n, fact.co_ncm == n._ncm, "left").join(h, F.col("_sh6") == F.col("_h6"), "left")
    if levels:
        j = j.withColumn("co_sh6", F.col("_sh6"))
    return j.drop("_ncm", "_sh6", "_h6")


def product_labels(
    d_ncm: DataFrame,
    d_sh: DataFrame,
    labels: DataFrame,
    broadcast_headings: bool = False,
    broadcast_labels: bool = False,
) -> DataFrame:
    """One lookup from product code to every product label of the report.

    Chains product -> six-digit heading -> chapter label once over the
    lookups (a few thousand rows), so the short names and label fallbacks are
    computed per heading instead of per fact row. Left joins chained this way
    equal the fact's own chain of left joins, because each hop's condition only
    involves the previous lookup; a code listed twice still multiplies rows.
    """
    h = d_sh.select(
        F.col("co_sh6").alias("_h6"),
        "co_sh2",
        F.col("no_sh2_por").alias("_sh2_por"),
        F.col("no_sh2_ing").alias("_sh2_ing"),
        short_label("no_sh6_por").alias("no_sh6_por"),
        short_label("no_sh6_ing").alias("no_sh6_ing"),
        F.col("no_sh6_por").alias("no_sh6_por_oficial"),
    )
    lab = labels.select(F.col("co_sh2").alias("_l2"), "no_sh2_curto_por", "no_sh2_curto_ing")
    if broadcast_labels:
        lab = F.broadcast(lab)
    headings = h.join(lab, F.col("co_sh2") == F.col("_l2"), "left").select(
        "_h6",
        "co_sh2",
        label_fallback("no_sh2_curto_por", "_sh2_por").alias("no_sh2_por"),
        label_fallback("no_sh2_curto_ing", "_sh2_ing").alias("no_sh2_ing"),
        F.col("_sh2_por").alias("no_sh2_por_oficial"),
        "no_sh6_por",
        "no_sh6_ing",
        "no_sh6_por_oficial",
    )
    if broadcast_headings:
        headings = F.broadcast(headings)
    n = d_ncm.select(F.col("co_ncm").alias("_ncm"), F.col("co_sh6").alias("_sh6"))
    return n.join(headings, F.col("_sh6") == F.col("_h6"), "left").drop("_sh6", "_h6")


def enrich(
    fact: DataFrame,
    d_state: DataFrame,
    d_country: DataFrame,
    d_ncm: DataFrame,
    d_sh: DataFrame,
    labels: DataFrame,
) -> DataFrame:
    """One enriched row per fact row (per lookup match), in report column order.

    The fact meets three small lookups: state, country and the pre-joined
    product labels. Each is bounded by the nomenclature, not by the fact; one
    small job measures the lookups (rows and largest key multiplicity), which
    proves each joined lookup's size, and those under the bound are broadcast.
    """
    size = lookup_sizes(
        {
            "state": (d_state, None),
            "country": (d_country, None),
            "ncm": (d_ncm, None),
            "sh": (d_sh, "co_sh6"),
            "labels": (labels, "co_sh2"),
        }
    )
    (ns, _), (nc, _), (nn, _), (nh, dh), (nl, dl) = (
        size[k] for k in ("state", "country", "ncm", "sh", "labels")
    )
    # A left join keeps every left row and multiplies it by at most the right
    # key's largest multiplicity, which bounds each chained lookup.
    s = hint_if(d_state.select("sg_uf", "no_uf", "no_regiao"), ns)
    c = hint_if(d_country.select("co_pais", "no_pais", "no_pais_ing"), nc)
    headings_bound = nh * max(dl, 1)
    p = hint_if(
        product_labels(
            d_ncm,
            d_sh,
            labels,
            broadcast_headings=headings_bound <= MAX_BROADCAST_ROWS,
            broadcast_labels=nl <= MAX_BROADCAST_ROWS,
        ),
        nn * max(dh, 1) * max(dl, 1),
    )
    j = (
        fact.join(s, fact.sg_uf_ncm == s.sg_uf, "left")
        .join(c, fact.cod_pais == c.co_pais, "left")
        .join(p, fact.co_ncm == p._ncm, "left")
    )
    return j.select(
        "co_ano",
        year_start_date("co_ano").alias("dt_ano"),
        "sg_uf",
        geo_code("sg_uf").alias("geo_uf"),
        "no_uf",
        "no_regiao",
        "no_pais",
        "no_pais_ing",
        "co_sh2",
        "no_sh2_por",
        "no_sh2_ing",
        "no_sh2_por_oficial",
        "no_sh6_por",
        "no_sh6_ing",
        "no_sh6_por_oficial",
        "vl_fob_expo",
        "vl_fob_impo",
        (F.col("vl_fob_expo") - F.col("vl_fob_impo")).alias("vl_saldo"),
    )
