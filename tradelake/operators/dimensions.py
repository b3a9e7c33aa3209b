"""Conformed dimensions: lookups renamed to the star schema's columns.

Values are copied unchanged (no trimming or case change, repeated rows and
codes kept); the only clean-up is the country alias rewrite, so that names
used for grouping do not split one country in two.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.functions.columns import label_fallback, short_label
from tradelake.model import (
    CHAPTER_LABELS,
    COUNTRY,
    COUNTRY_NAME_ALIASES,
    HIERARCHY,
    PRODUCT,
    STATE,
    Dimension,
)


def conform(df: DataFrame, dim: Dimension, renames: dict[str, dict[str, str]] | None = None) -> DataFrame:
    """Select and rename a lookup's columns; apply exact-value renames.

    ``renames`` maps a stored column to {old value: new value}; only exact
    matches change, NULL stays NULL.
    """
    cols = []
    for src, dst in dim.columns:
        c = F.col(src)
        if dst in dim.types:
            c = c.cast(dim.types[dst])
        for old, new in (renames or {}).get(dst, {}).items():
            c = F.when(c == F.lit(old), F.lit(new)).otherwise(c)
        cols.append(c.alias(dst))
    return df.select(*cols)


def conform_country(pais: DataFrame) -> DataFrame:
    """``d_country``: code and names, alias name aligned."""
    return conform(pais, COUNTRY, {"no_pais": COUNTRY_NAME_ALIASES})


def conform_state(uf: DataFrame) -> DataFrame:
    """``d_state``: state code, name and region."""
    return conform(uf, STATE)


def conform_ncm(ncm: DataFrame) -> DataFrame:
    """``d_ncm``: product code, its six-digit heading and names."""
    return conform(ncm, PRODUCT)


def conform_sh(ncm_sh: DataFrame) -> DataFrame:
    """``d_sh``: six-digit heading with its four-digit heading and chapter."""
    return conform(ncm_sh, HIERARCHY)


def conform_labels(labels: DataFrame) -> DataFrame:
    """The curated chapter-label lookup."""
    return conform(labels, CHAPTER_LABELS)


def sh6_short_labels(d_sh: DataFrame) -> DataFrame:
    """Chart-ready six-digit heading names: the official name cut at its first comma."""
    return d_sh.select(
        "co_sh6",
        short_label("no_sh6_por").alias("no_sh6_por"),
        short_label("no_sh6_ing").alias("no_sh6_ing"),
        F.col("no_sh6_por").alias("no_sh6_por_oficial"),
    )


def chapter_labels_resolved(d_sh: DataFrame, labels: DataFrame) -> DataFrame:
    """Every chapter of the hierarchy with its report label per language.

    The curated label wins where present (each language falls back on its own
    official name). Chapter names repeat on every heading of the chapter, so
    one row per chapter is taken with ``first`` after grouping by code.
    """
    chapters = d_sh.groupBy("co_sh2").agg(
        F.first("no_sh2_por", ignorenulls=True).alias("no_sh2_por_oficial"),
        F.first("no_sh2_ing", ignorenulls=True).alias("_official_ing"),
    )
    lab = labels.select("co_sh2", "no_sh2_curto_por", "no_sh2_curto_ing", F.lit(True).alias("_has"))
    j = chapters.join(lab, "co_sh2", "left")
    return j.select(
        "co_sh2",
        label_fallback("no_sh2_curto_por", "no_sh2_por_oficial").alias("no_sh2_por"),
        label_fallback("no_sh2_curto_ing", "_official_ing").alias("no_sh2_ing"),
        "no_sh2_por_oficial",
        F.coalesce(F.col("_has"), F.lit(False)).alias("has_label"),
    )


def dimension_key_duplicates(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Lookup codes listed on more than one row, and whether those rows are identical.

    ``tables`` maps a table name to (DataFrame, key column). Rows count as
    identical when equal in every column, NULL equal to NULL: the group's count
    of distinct whole rows is 1. Distinct rows are counted per key after a
    first aggregation by (key, row), so no key's rows are gathered in one list.
    """
    parts = []
    for name, (df, key) in tables.items():
        cols = df.columns
        row = F.struct(*[F.col(c) for c in cols])
        per_row = df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_k"), row.alias("_row")).agg(
            F.count(F.lit(1)).alias("_n")
        )
        per_key = per_row.groupBy("_k").agg(
            F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("_variants")
        )
        parts.append(
            per_key.where(F.col("copies") > 1).select(
                F.lit(name).alias("table_name"),
                F.col("_k").cast("string").alias("key_value"),
                F.col("copies").cast("long"),
                (F.col("_variants") == 1).alias("identical"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Letters that carry an accent in Unicode's Latin blocks, with their bare letter; marks of their own are dropped.
_ACCENTED = {c: unicodedata.normalize("NFD", c)[0] for c in map(chr, [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)])}
_ACCENTED = {c: bare for c, bare in _ACCENTED.items() if c != bare}
_MARKS = "".join(map(chr, range(0x300, 0x370)))


def name_forms(name: str) -> Column:
    """The comparable forms of a country name: the text before brackets and that inside, or the name itself.

    Forms are lower-case without accents, with single spaces between runs of
    letters and digits; empty forms are left out.
    """
    bare = F.translate(F.lower(name), "".join(_ACCENTED) + _MARKS, "".join(_ACCENTED.values()))
    parts = F.array(F.substring_index(bare, "(", 1), F.regexp_extract(bare, r"\(([^)]*)", 1))
    forms = F.transform(parts, lambda x: F.trim(F.regexp_replace(x, r"[^\p{L}\p{N}]+", " ")))
    return F.array_distinct(F.filter(forms, lambda x: x != ""))


def country_alias_candidates(d_country: DataFrame, per_edit: int = 5) -> DataFrame:
    """Pairs of country codes whose names have forms that differ in at most one edit per ``per_edit`` characters.

    Forms meet over the letter pairs they share, not each with every other. An
    edit changes two letter pairs at most, so with ``per_edit`` of 3 or more two
    forms that match always share one (a form of one letter stands for itself).
    Rows without a code or name match nothing; repeated rows count once.
    """
    if per_edit < 3:
        raise ValueError("per_edit must be at least 3")
    entries = d_country.select(F.col("co_pais").alias("code"), F.col("no_pais").alias("name")).distinct()
    formed = entries.select("code", "name", F.explode(name_forms("name")).alias("form"))
    pairs = F.transform(F.sequence(F.lit(1), F.greatest(F.length("form") - 1, F.lit(1))), lambda i: F.substring("form", i, F.lit(2)))
    met = formed.select("*", F.explode(F.array_distinct(pairs)).alias("letters"))
    one, other = (met.select("letters", *(F.col(c).alias(f"{c}_{side}") for c in ("code", "name", "form"))) for side in "ab")
    longer = F.greatest(F.length("form_a"), F.length("form_b"))
    compared = one.join(other, "letters").where("code_a < code_b").drop("letters").distinct()
    near = compared.withColumn("distance", F.levenshtein("form_a", "form_b")).where(F.col("distance") * per_edit <= longer)
    return near.groupBy("code_a", "name_a", "code_b", "name_b").agg(F.min("distance").alias("distance"))
