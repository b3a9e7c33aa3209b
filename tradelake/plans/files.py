"""Queries that write or read the published file format.

Landing writes the landing tables as the source publishes them; reading binds
the files' columns by header name. The ``(spark, source_dir)`` forms land the
tables into a fresh folder under the session's checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.plans import jobs
from tradelake.plans.inputs import Landing
from tradelake.plans.star import ENRICHED_SQL, _clean
from tradelake.session import run_folder
from tradelake.sources import csv_files


class PublishedFiles(Landing):
    """A folder of published files, read as the landing tables are; chapter labels come from ``labels_dir``."""

    def __init__(self, spark: SparkSession, folder: str, labels_dir: str):
        super().__init__(spark, labels_dir)
        self.folder = folder
        self._flows: dict[str, DataFrame] | None = None  # every file's header is read once

    def table(self, name: str) -> DataFrame:
        dim = next((d for d in self.spec.dimensions if d.source == name), None)
        if dim is None:
            return super().table(name)
        types = {source: dim.types.get(stored, "string") for source, stored in dim.columns}
        path = f"{self.folder}/{csv_files.DIMENSION_FILES[name]}"
        return csv_files.read_delimited(self.spark, path, types, csv_files.LATIN1, multiline=True, null_tokens=("",))

    def flows(self) -> dict[str, DataFrame]:
        if self._flows is None:
            self._flows = self._read_flows()
        return self._flows

    def _read_flows(self) -> dict[str, DataFrame]:
        files = csv_files.published_files(self.spark, self.folder)
        years = sorted({year for _, year in files})
        missing = [f"{flow}_{year}.csv" for flow in self.spec.flows for year in years if (flow, year) not in files]
        if missing or not years:
            raise FileNotFoundError(f"{self.folder} lacks {', '.join(missing) or 'flow files'}")
        rows = csv_files.read_flow_files(self.spark, self.folder, years, self.spec.flows)
        rows = rows.withColumn("VL_FOB", F.col("VL_FOB").cast("string"))
        return {flow: rows.where(F.col("flow") == flow).drop("flow") for flow in self.spec.flows}


def load_published(spark: SparkSession, files: PublishedFiles, warehouse: str) -> None:
    """Replace the stored star from published files.

    Every lookup value is read first, then the fact is replaced in one job that
    fails as a whole, then the lookups: a missing file or column, or a value that
    is no number, leaves the stored fact as it was.
    """
    for dim in files.spec.dimensions:
        lookup = files.table(dim.source)
        lookup.agg(*(F.count(c) for c in lookup.columns)).collect()
    jobs.check_dimension_keys(files)
    jobs.backfill(spark, files, warehouse)
    jobs.refresh_dimensions(spark, files, warehouse)
    jobs.seed_chapter_labels(spark, files.table("sh2_labels"), warehouse)


def _staging(folder: str) -> str:
    # A new staging folder per run, so only folders this run made are removed.
    return f"{folder.rstrip('/')}/_staging-{uuid.uuid4().hex[:12]}"


def land_flows(spark: SparkSession, land: Landing, folder: str) -> DataFrame:
    """Write every flow's raw rows as yearly files into ``folder``; one row per file."""
    counts = csv_files.land_flow_files(spark, land.flows(), folder, _staging(folder))
    flow = F.regexp_extract("file_name", r"^([A-Z]+)_", 1)
    year = F.regexp_extract("file_name", r"_(\d+)\.csv$", 1).cast("long")
    return counts.select("file_name", flow.alias("flow"), year.alias("co_ano"), "row_count")


def land_flow_csv(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Write the raw export and import rows as yearly ';'-separated files."""
    return land_flows(spark, Landing(spark, source_dir), folder or run_folder(spark, "landing"))


LAND_FLOW_CSV_SQL = """
SELECT 'EXP_' || CO_ANO || '.csv' AS file_name, 'EXP' AS flow, CO_ANO AS co_ano, COUNT(*) AS row_count FROM exp_ncm GROUP BY CO_ANO
UNION ALL
SELECT 'IMP_' || CO_ANO || '.csv', 'IMP', CO_ANO, COUNT(*) FROM imp_ncm GROUP BY CO_ANO"""


def read_flow_csv(spark: SparkSession, source_dir: str, years=None, folder: str | None = None) -> DataFrame:
    """Read landed yearly flow files by header name (landing them first when no folder is given)."""
    land = Landing(spark, source_dir)
    if folder is None:
        folder = run_folder(spark, "landing")
        land_flows(spark, land, folder)
    if years is None:
        years = sorted(
            {r[0] for df in land.flows().values() for r in df.select("CO_ANO").distinct().collect()}
        )
    return csv_files.read_flow_files(spark, folder, years)


READ_FLOW_CSV_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS flow, CO_ANO, CO_NCM, {_clean('SG_UF_NCM')} AS SG_UF_NCM, CO_PAIS, "
    f"CAST({_clean('VL_FOB')} AS DECIMAL(18,2)) AS VL_FOB FROM {t}"
    for f, t in (("EXP", "exp_ncm"), ("IMP", "imp_ncm"))
)


def land_dimensions(spark: SparkSession, land: Landing, folder: str) -> DataFrame:
    """Write the four lookups as Latin-1 files into ``folder``; one row per file."""
    lookups = {name: land.table(name) for name in csv_files.DIMENSION_FILES}
    return csv_files.land_dimension_files(spark, lookups, folder, _staging(folder))


def land_dimension_csv(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Write the four lookups as Latin-1 ';'-separated files with headers."""
    return land_dimensions(spark, Landing(spark, source_dir), folder or run_folder(spark, "lookups"))


LAND_DIMENSION_CSV_SQL = """
SELECT 'PAIS.csv' AS file_name, COUNT(*) AS row_count FROM pais
UNION ALL SELECT 'UF.csv', COUNT(*) FROM uf
UNION ALL SELECT 'NCM.csv', COUNT(*) FROM ncm
UNION ALL SELECT 'NCM_SH.csv', COUNT(*) FROM ncm_sh"""


def read_hierarchy_csv(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Read the Latin-1 product-hierarchy file (landing the lookups first when no path is given)."""
    if path is None:
        folder = run_folder(spark, "lookups")
        land_dimensions(spark, Landing(spark, source_dir), folder)
        path = f"{folder}/{csv_files.DIMENSION_FILES['ncm_sh']}"
    return csv_files.read_hierarchy_file(spark, path)


READ_HIERARCHY_CSV_SQL = (
    "SELECT CO_SH6 AS co_sh6, NO_SH6_POR AS no_sh6_por, NO_SH6_ING AS no_sh6_ing, CO_SH4 AS co_sh4, "
    "NO_SH4_POR AS no_sh4_por, NO_SH4_ING AS no_sh4_ing, CO_SH2 AS co_sh2, NO_SH2_POR AS no_sh2_por, "
    "NO_SH2_ING AS no_sh2_ing FROM ncm_sh"
)


def load_published_files(
    spark: SparkSession, source_dir: str, folder: str | None = None, warehouse: str | None = None
) -> DataFrame:
    """Load the star from published yearly and lookup files (writing them first when no folder is given); its report rows."""
    land = Landing(spark, source_dir)
    if folder is None:
        folder = run_folder(spark, "published")
        land_flows(spark, land, folder)
        land_dimensions(spark, land, folder)
    warehouse = warehouse or run_folder(spark, "warehouse")
    load_published(spark, PublishedFiles(spark, folder, source_dir), warehouse)
    return jobs.stored_enriched(spark, warehouse)


LOAD_PUBLISHED_FILES_SQL = ENRICHED_SQL
