"""Structured Streaming jobs over landed flow rows.

Landed rows are read with the file stream source, in whatever order and
batches they arrive. Each job keeps its aggregate in Spark's state store and
checkpoints its progress, so a stop and restart neither loses nor re-counts a
row. The sinks are stored tables upserted by key in ``foreachBatch``: a batch
carries the keys it changed with their *absolute* totals from the state store,
so replaying a batch after a failure rewrites the same values.

State grows with the number of distinct keys (fact keys, months or distinct
rows); for large keyspaces run the session with the RocksDB state store
provider (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelake.functions.columns import sum_money
from tradelake.model import (
    EXPORT,
    FLOW_SCHEMA,
    IMPORT,
    IMPORT_FLOW_SCHEMA,
    TRADE_BY_PRODUCT,
    DatasetSpec,
)
from tradelake.operators.fact import counted_flow_rows, flow_value
from tradelake.sources.tables import is_folder, read_stored, replace_partitions


def read_landed_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of landed Parquet rows from a folder (or a single landed file)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if path.endswith(".parquet") and not is_folder(spark, path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def flow_streams(
    spark: SparkSession,
    paths: dict[str, str],
    max_files_per_trigger: int | None = None,
) -> dict[str, DataFrame]:
    """One stream per flow; imports carry freight and insurance columns too."""
    return {
        flow: read_landed_stream(
            spark, path, IMPORT_FLOW_SCHEMA if flow == IMPORT else FLOW_SCHEMA, max_files_per_trigger
        )
        for flow, path in paths.items()
    }


def _upsert_by_key(
    spark: SparkSession,
    table: str,
    keys: list[str],
    partition_col: str,
    schema: T.StructType,
    buckets: int | None = None,
):
    """A ``foreachBatch`` function that upserts changed keys into a stored table.

    Only the partitions holding changed keys are rewritten: their stored rows
    minus the changed keys, plus the changed rows. With ``buckets``, each
    ``partition_col`` value is further split into key-hash buckets
    (``key_bucket``), so a batch that changes few keys rewrites few files.
    """
    names = [f.name for f in schema.fields]
    parts = [partition_col] + (["key_bucket"] if buckets else [])
    stored_schema = T.StructType(schema.fields + ([T.StructField("key_bucket", T.IntegerType())] if buckets else []))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select(*names)
        if buckets:
            others = [k for k in keys if k != partition_col]
            changed = changed.withColumn("key_bucket", F.pmod(F.xxhash64(*others), F.lit(buckets)).cast("int"))
        # The batch is used three times below; persist it so it runs once.
        changed = changed.persist()
        try:
            stored = read_stored(spark, table, stored_schema).select(*stored_schema.names)
            touched = changed.select(*parts).distinct()
            kept = stored.join(touched, parts, "left_semi").join(changed.select(*keys), keys, "left_anti")
            replace_partitions(kept.unionByName(changed), table, parts)
        finally:
            changed.unpersist()

    return upsert


def _run(query_writer, checkpoint: str, available_now: bool = True):
    writer = query_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    q = writer.start()
    if available_now:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
    return q


# Key-hash buckets per year of the streamed fact (see ``_upsert_by_key``);
# size it so a bucket holds about a gigabyte.
FACT_BUCKETS = 8

STREAM_FACT_SCHEMA = T.StructType(
    [
        T.StructField("co_ano", T.LongType()),
        T.StructField("co_ncm", T.LongType()),
        T.StructField("sg_uf_ncm", T.StringType()),
        T.StructField("cod_pais", T.LongType()),
        T.StructField("vl_fob_expo", T.DecimalType(18, 2)),
        T.StructField("vl_fob_impo", T.DecimalType(18, 2)),
    ]
)


def ingest_fact(
    spark: SparkSession,
    paths: dict[str, str],
    table: str,
    checkpoint: str,
    spec: DatasetSpec = TRADE_BY_PRODUCT,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    buckets: int = FACT_BUCKETS,
):
    """Keep the fact table current from landed flow rows.

    The counted rows of both streams are summed per fact key in the state
    store (update mode); each batch upserts the keys it changed.
    """
    streams = flow_streams(spark, paths, max_files_per_trigger)
    counted = counted_flow_rows(streams, spec)
    keyed = counted.select(
        *[F.col(raw).alias(k) for raw, k in zip(spec.keys, spec.fact_keys)], "flow", "v"
    )
    agg = keyed.groupBy(*spec.fact_keys).agg(
        sum_money(flow_value(EXPORT)).alias("vl_fob_expo"),
        sum_money(flow_value(IMPORT)).alias("vl_fob_impo"),
    )
    writer = agg.writeStream.outputMode("update").foreachBatch(
        _upsert_by_key(spark, table, list(spec.fact_keys), spec.year_key, STREAM_FACT_SCHEMA, buckets=buckets)
    )
    return _run(writer, checkpoint, available_now)


MONTHLY_SCHEMA = T.StructType(
    [
        T.StructField("co_ano", T.LongType()),
        T.StructField("co_mes", T.LongType()),
        T.StructField("expo", T.DecimalType(18, 2)),
        T.StructField("impo", T.DecimalType(18, 2)),
    ]
)


def monthly_totals_stream(
    spark: SparkSession,
    paths: dict[str, str],
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Monthly export and import totals kept current from landed rows.

    No watermark: a row for a long-closed month still updates it. The state
    holds one entry per (year, month), so it stays small.
    """
    streams = flow_streams(spark, paths, max_files_per_trigger)
    counted = counted_flow_rows(streams, TRADE_BY_PRODUCT, extra=("CO_MES",))
    agg = counted.groupBy(F.col("CO_ANO").alias("co_ano"), F.col("CO_MES").alias("co_mes")).agg(
        sum_money(flow_value(EXPORT)).alias("expo"),
        sum_money(flow_value(IMPORT)).alias("impo"),
    )
    writer = agg.writeStream.outputMode("update").foreachBatch(
        _upsert_by_key(spark, table, ["co_ano", "co_mes"], "co_ano", MONTHLY_SCHEMA)
    )
    return _run(writer, checkpoint, available_now)


DEDUP_SCHEMA = T.StructType(FLOW_SCHEMA.fields + [T.StructField("copies", T.LongType())])


def dedup_rows_stream(
    spark: SparkSession,
    path: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Land export rows keeping one copy of each exactly repeated row, with its count.

    Rows are grouped on every column (NULL equal to NULL); each batch upserts
    the distinct rows it saw with their total copies so far.
    """
    stream = read_landed_stream(spark, path, FLOW_SCHEMA, max_files_per_trigger)
    cols = [f.name for f in FLOW_SCHEMA.fields]
    agg = stream.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select(*DEDUP_SCHEMA.names).persist()
        try:
            stored = read_stored(spark, table, DEDUP_SCHEMA).select(*DEDUP_SCHEMA.names)
            years = changed.select("CO_ANO").distinct()
            keys = changed.select(*[F.col(c).alias(f"_k_{c}") for c in cols])
            # Null-safe equality on every column identifies the same distinct row.
            cond = [stored[c].eqNullSafe(keys[f"_k_{c}"]) for c in cols]
            kept = stored.join(years, "CO_ANO", "left_semi").join(keys, cond, "left_anti")
            replace_partitions(kept.unionByName(changed), table, "CO_ANO")
        finally:
            changed.unpersist()

    writer = agg.writeStream.outputMode("update").foreachBatch(upsert)
    return _run(writer, checkpoint, available_now)


MONTH_SCHEMA = T.StructType(
    [
        T.StructField("flow", T.StringType()),
        T.StructField("co_ano", T.LongType()),
        T.StructField("co_mes", T.LongType()),
        T.StructField("regular_fob", T.DecimalType(18, 2)),
        T.StructField("revision_fob", T.DecimalType(18, 2)),
        T.StructField("regular_rows", T.LongType()),
        T.StructField("revision_rows", T.LongType()),
        T.StructField("last_revision_load", T.TimestampNTZType()),
    ]
)


def revised_months_stream(
    spark: SparkSession,
    paths: dict[str, str],
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Keep every month's regular and revised totals, for :func:`read_revision_alerts`.

    A counted row is a revision when it lands two or more months after its own
    month (after the regular load of the following month). Each batch replaces
    the totals of the months it changed.
    """
    streams = flow_streams(spark, paths, max_files_per_trigger)
    counted = counted_flow_rows(streams, TRADE_BY_PRODUCT, extra=("CO_MES", "DT_CARGA"))
    lag = (F.year("DT_CARGA") * 12 + F.month("DT_CARGA")) - (F.col("CO_ANO") * 12 + F.col("CO_MES"))
    late = lag >= 2
    agg = counted.groupBy("flow", F.col("CO_ANO").alias("co_ano"), F.col("CO_MES").alias("co_mes")).agg(
        sum_money(F.when(~late, F.col("v"))).alias("regular_fob"),
        sum_money(F.when(late, F.col("v"))).alias("revision_fob"),
        F.count(F.when(~late, 1)).alias("regular_rows"),
        F.count(F.when(late, 1)).alias("revision_rows"),
        F.max(F.when(late, F.col("DT_CARGA"))).alias("last_revision_load"),
    )
    upsert = _upsert_by_key(spark, table, ["flow", "co_ano", "co_mes"], "co_ano", MONTH_SCHEMA)
    writer = agg.writeStream.outputMode("update").foreachBatch(upsert)
    return _run(writer, checkpoint, available_now)


def read_revision_alerts(spark: SparkSession, table: str, threshold: float = 0.05) -> DataFrame:
    """The months now over the threshold, from the totals of :func:`revised_months_stream`.

    A month is closed once it has regular rows, and it is flagged while
    |revision| exceeds ``threshold`` times |regular|.
    """
    over = F.abs(F.col("revision_fob")) > F.abs(F.col("regular_fob")) * F.lit(threshold)
    share = F.try_divide(F.col("revision_fob").cast("double"), F.col("regular_fob").cast("double"))
    return read_stored(spark, table, MONTH_SCHEMA).where((F.col("regular_rows") > 0) & over).select(
        "flow", "co_ano", "co_mes", "regular_fob", "revision_fob", "revision_rows", share.alias("revision_share"),
        "last_revision_load",
    )


def read_stream_fact(spark: SparkSession, table: str) -> DataFrame:
    """The fact kept by :func:`ingest_fact`, in fact columns."""
    stored = T.StructType(STREAM_FACT_SCHEMA.fields + [T.StructField("key_bucket", T.IntegerType())])
    return read_stored(spark, table, stored).select(*STREAM_FACT_SCHEMA.names)
