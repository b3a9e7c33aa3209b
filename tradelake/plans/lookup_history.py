"""A stored history of a lookup, so that reports on earlier loads keep the names and headings of their time.

Each publication stores the history anew in a folder of its own date, built on
the folder before. Lookups are small, and this way an interrupted run harms nothing and
a corrected file of the same day replaces the wrong one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelake.operators.history import next_history
from tradelake.sources.tables import overwrite_table, path_exists, table_location


def _path(warehouse: str, name: str) -> str:
    return table_location(warehouse, f"{name}_history")


def publish(spark: SparkSession, publication: DataFrame, warehouse: str, name: str, day) -> int:
    """Bring a lookup published on ``day`` into its stored history; returns the history's rows.

    Publishing the same day again replaces that day's publication. A day before the
    latest one fails, as later rows build on it.
    """
    path, day = _path(warehouse, name), str(day)
    dates = [T.StructField("valid_from", T.DateType()), T.StructField("valid_to", T.DateType())]
    history = spark.createDataFrame([], T.StructType([*publication.schema.fields, *dates]))
    if path_exists(spark, path):
        stored = spark.read.parquet(path)
        if not stored.where(F.col("published") > F.lit(day).cast("date")).isEmpty():
            raise ValueError(f"{name} has a publication later than {day}")
        history = _latest(stored.where(F.col("published") < F.lit(day).cast("date")))
    return overwrite_table(next_history(history, publication, day), f"{path}/published={day}")


def _latest(stored: DataFrame) -> DataFrame:
    last = stored.agg(F.max("published")).first()[0]
    return stored.where(F.col("published") == F.lit(last)).drop("published")


def read_history(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """The history after the latest publication."""
    return _latest(spark.read.parquet(_path(warehouse, name)))
