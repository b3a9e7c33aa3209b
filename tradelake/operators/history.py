"""Past versions of a lookup: each row with the dates between which it was published."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def next_history(history: DataFrame, publication: DataFrame, day) -> DataFrame:
    """The history after a lookup is published anew on ``day``.

    ``history`` has the publication's columns, ``valid_from`` and ``valid_to``
    (NULL while the row is still published). A row that the publication repeats
    unchanged stays open, one that it lacks or changes ends on ``day``, and a new or
    changed one starts then. NULLs equal each other, texts compare exactly, and
    rows repeated within a publication count once.
    """
    columns = publication.columns
    day = F.lit(day).cast("date")
    past = history.where("valid_to IS NOT NULL")
    open_rows = history.where("valid_to IS NULL").alias("h")
    new = publication.distinct().withColumn("published", F.lit(True)).alias("p")
    same = reduce(lambda a, b: a & b, (F.col(f"h.{c}").eqNullSafe(F.col(f"p.{c}")) for c in columns))
    merged = open_rows.join(new, same, "full_outer").select(
        *(F.coalesce(f"p.{c}", f"h.{c}").alias(c) for c in columns),
        F.coalesce("h.valid_from", day).alias("valid_from"),
        F.when(F.col("p.published").isNull(), day).alias("valid_to"),
    )
    return past.unionByName(merged)


def lookup_as_of(history: DataFrame, day) -> DataFrame:
    """The lookup as last published by ``day``, ready to join like the current one."""
    day = F.lit(day).cast("date")
    valid = (F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day))
    return history.where(valid).drop("valid_from", "valid_to")
