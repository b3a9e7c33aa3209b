"""Streaming jobs: rows landing in several batches, with restarts, give the batch result."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq

from tests.helpers import assert_same_rows, duck, rows_of_duck, rows_of_spark
from tests.landing_fixture import write_landing
from tradelake.model import EXPORT, FACT_COLUMNS, IMPORT
from tradelake.plans import rows, star
from tradelake.sources.tables import read_stored
from tradelake.streaming import ingest


def _split(src: str, name: str, folder: str, parts: int) -> list[str]:
    """Cut a landed table into ``parts`` files (reversed order) for arrival batches."""
    t = pq.read_table(f"{src}/{name}.parquet")
    n = t.num_rows
    os.makedirs(folder, exist_ok=True)
    os.makedirs(folder + "_staging", exist_ok=True)
    files = []
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    for i in reversed(range(parts)):
        f = f"{folder}/part-{parts - i:03d}.parquet"
        files.append(f)
        pq.write_table(t.slice(bounds[i], bounds[i + 1] - bounds[i]), _staged(f))
    return files


def _staged(f: str) -> str:
    folder, name = os.path.split(f)
    return f"{folder}_staging/{name}"


def _land(files: list[str]) -> None:
    # Files appear in the watched folder whole, as a landing process would.
    for f in files:
        os.rename(_staged(f), f)


def test_stream_fact_ingest_in_batches_with_restart(spark):
    src = write_landing(tempfile.mkdtemp(prefix="tradelake-landing-"))
    base = tempfile.mkdtemp(prefix="tradelake-stream-")
    exp_files = _split(src, "exp_ncm", f"{base}/in/exp", 3)
    imp_files = _split(src, "imp_ncm", f"{base}/in/imp", 2)
    paths = {EXPORT: f"{base}/in/exp", IMPORT: f"{base}/in/imp"}
    table, ckpt = f"{base}/fact", f"{base}/ckpt"
    # First arrivals, one run, then a stop.
    _land(exp_files[:1] + imp_files[:1])
    ingest.ingest_fact(spark, paths, table, ckpt, max_files_per_trigger=1)
    # The rest arrives; a restart from the same checkpoint picks it up.
    _land(exp_files[1:] + imp_files[1:])
    ingest.ingest_fact(spark, paths, table, ckpt, max_files_per_trigger=1)
    # A further restart with nothing new changes nothing.
    ingest.ingest_fact(spark, paths, table, ckpt)
    out = ingest.read_stream_fact(spark, table)
    cols = list(FACT_COLUMNS)
    assert_same_rows(rows_of_spark(out, cols), rows_of_duck(duck(src), star.FACT_SQL, cols))


def test_stream_monthly_totals_in_batches(spark):
    src = write_landing(tempfile.mkdtemp(prefix="tradelake-landing-"))
    base = tempfile.mkdtemp(prefix="tradelake-stream-")
    exp_files = _split(src, "exp_ncm", f"{base}/in/exp", 4)
    imp_files = _split(src, "imp_ncm", f"{base}/in/imp", 2)
    paths = {EXPORT: f"{base}/in/exp", IMPORT: f"{base}/in/imp"}
    table, ckpt = f"{base}/monthly", f"{base}/ckpt"
    _land(exp_files[:2] + imp_files[:1])
    ingest.monthly_totals_stream(spark, paths, table, ckpt, max_files_per_trigger=1)
    _land(exp_files[2:] + imp_files[1:])
    ingest.monthly_totals_stream(spark, paths, table, ckpt, max_files_per_trigger=1)
    out = read_stored(spark, table, ingest.MONTHLY_SCHEMA)
    cols = ["co_ano", "co_mes", "expo", "impo"]
    assert_same_rows(rows_of_spark(out, cols), rows_of_duck(duck(src), rows.MONTHLY_TREND_SQL, cols))


def test_stream_dedup_counts_copies_across_batches(spark):
    src = write_landing(tempfile.mkdtemp(prefix="tradelake-landing-"))
    base = tempfile.mkdtemp(prefix="tradelake-stream-")
    # The same rows land twice, in different files: every row gets two more copies.
    first = _split(src, "exp_ncm", f"{base}/in", 2)
    _land(first)
    table, ckpt = f"{base}/distinct", f"{base}/ckpt"
    ingest.dedup_rows_stream(spark, f"{base}/in", table, ckpt, max_files_per_trigger=1)
    t = pq.read_table(f"{src}/exp_ncm.parquet")
    pq.write_table(t, f"{base}/in/part-999.parquet")
    ingest.dedup_rows_stream(spark, f"{base}/in", table, ckpt)
    out = read_stored(spark, table, ingest.DEDUP_SCHEMA)
    cols = ingest.DEDUP_SCHEMA.names
    sql = "SELECT *, 2 * COUNT(*) AS copies FROM exp_ncm GROUP BY ALL"
    assert_same_rows(rows_of_spark(out, cols), rows_of_duck(duck(src), sql, cols))
