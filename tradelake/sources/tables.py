"""Stored tables of the star schema: Parquet folders, the fact partitioned by year.

Writes go through Spark's file commit protocol: a dynamic partition overwrite
stages the new files and swaps in only the partitions present in the output
when the job commits, so a failed job leaves every stored partition as it was.
Tables are addressed by path (a warehouse folder plus the table name), and
read back with their declared schema so the partition column keeps its type.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_location(warehouse: str, name: str) -> str:
    """Folder of a stored table inside a warehouse folder."""
    return f"{warehouse.rstrip('/')}/{name}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder on its file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def read_stored(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A stored table; empty with the given schema when nothing is stored yet."""
    if schema is not None and not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def write_counted(df: DataFrame, write) -> int:
    """Run ``write(df_observed)`` and return the number of rows it wrote.

    The count is an observed metric of the write itself, so the rows are not
    computed twice.
    """
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    write(observed)
    return int(obs.get["rows"])


def overwrite_table(df: DataFrame, path: str) -> int:
    """Replace a whole (unpartitioned) table; returns the rows written."""
    return write_counted(df, lambda d: d.write.mode("overwrite").parquet(path))


def replace_partitions(
    df: DataFrame,
    path: str,
    partition_col: str | list[str],
    sort_within: Iterable[str] = (),
    clear: Iterable[int] = (),
) -> int:
    """Replace only the partitions present in ``df``; returns the rows written.

    ``partition_col`` is one column or a list (nested partition folders).
    ``clear`` lists values of a single partition column that must end up empty
    when ``df`` holds no rows for them (a dynamic overwrite alone leaves such
    partitions as they were). The row count and the set of partition values
    written are observed metrics of the write itself, so ``df`` is computed
    once. Rows are sorted within each file by ``sort_within``.
    """
    cols = [partition_col] if isinstance(partition_col, str) else list(partition_col)
    # Rebalance by the partition columns so each task writes a few partitions in
    # large files, rather than every task writing a small file into every
    # partition; adaptive execution splits a partition value too large for one
    # task and merges small ones.
    out = df.hint("rebalance", *cols)
    sort_within = list(sort_within)
    if sort_within:
        out = out.sortWithinPartitions(*cols, *sort_within)
    obs = Observation()
    observed = out.observe(obs, F.count(F.lit(1)).alias("rows"), F.collect_set(cols[0]).alias("values"))
    (
        observed.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*cols)
        .parquet(path)
    )
    metrics = obs.get
    written = set(metrics["values"] or [])
    for value in clear:
        if int(value) not in written:
            clear_partition(df.sparkSession, path, cols[0], int(value), df.schema)
    return int(metrics["rows"])


def clear_partition(spark: SparkSession, path: str, partition_col: str, value: int, schema: T.StructType) -> None:
    """Make one partition of a stored table empty (a static overwrite with no rows)."""
    data_schema = T.StructType([f for f in schema.fields if f.name != partition_col])
    empty = spark.createDataFrame([], data_schema)
    empty.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{partition_col}={value}")
