"""The published file format: ';'-separated text files with a header line.

Flow files are UTF-8, one per flow and year (``EXP_<year>.csv``,
``IMP_<year>.csv``); lookup files are Latin-1 (``PAIS.csv``, ``UF.csv``,
``NCM.csv``, ``NCM_SH.csv``). Fields are quoted with '"' only when they hold
the separator, a quote or a line break, inner quotes doubled; NULL is an empty
field; outer spaces are kept.

Reading binds columns by header name: every column is read as text (no
schema inference, no positional schema), the wanted ones are selected by
name, null tokens become NULL and the rest is cast with ANSI casts, so a
missing file, a missing column or a value that is no number fails the read.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelake.functions.columns import null_if_token
from tradelake.model import MONEY_SQL, NULL_TOKENS

_WRITE_OPTIONS = {
    "sep": ";",
    "quote": '"',
    "escape": '"',
    "header": "true",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

_READ_OPTIONS = {
    "sep": ";",
    "quote": '"',
    "escape": '"',
    "header": "true",
    "inferSchema": "false",
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

LATIN1 = "ISO-8859-1"

# Lookup tables and the file names they are published under.
DIMENSION_FILES = {"pais": "PAIS.csv", "uf": "UF.csv", "ncm": "NCM.csv", "ncm_sh": "NCM_SH.csv"}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _publish_single_files(spark: SparkSession, staging: str, targets: dict[str, str]) -> None:
    """Give each staged one-file folder its published name.

    ``targets`` maps a staged sub-folder (relative to ``staging``) to the final
    file path; the folder's single part file is renamed to it.
    """
    fs, _, jvm = _fs(spark, staging)
    for sub, target in targets.items():
        folder = jvm.org.apache.hadoop.fs.Path(f"{staging}/{sub}")
        parts = [s.getPath() for s in fs.listStatus(folder) if s.getPath().getName().startswith("part-")]
        if len(parts) != 1:
            raise RuntimeError(f"expected one part file in {staging}/{sub}, found {len(parts)}")
        dest = jvm.org.apache.hadoop.fs.Path(target)
        if fs.exists(dest):
            raise FileExistsError(f"{target} already exists; land into a new folder")
        if not fs.rename(parts[0], dest):
            raise RuntimeError(f"could not publish {target}")
    # The staging folder was made by this run and now holds only empty folders.
    fs.delete(jvm.org.apache.hadoop.fs.Path(staging), True)


def _write_year_parts(df: DataFrame, folder: str, year_col: str, parts: int) -> None:
    """Write ``df`` under ``folder`` by year, each task the rows that it reads.

    Only where a single task would read all rows they are dealt out first, each
    year to up to ``parts`` tasks.
    """
    out = df.withColumn("_year", F.col(year_col))
    if df.select(F.spark_partition_id()).distinct().count() < 2:
        out = out.repartition("_year", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    out.write.options(**_WRITE_OPTIONS).partitionBy("_year").mode("overwrite").csv(folder)


def _join_parts(spark: SparkSession, folder: str) -> None:
    """Replace a staged folder's part files by one with their bytes, the header line only once."""
    fs, path, jvm = _fs(spark, folder)
    parts = sorted((s.getPath() for s in fs.listStatus(path) if s.getPath().getName().startswith("part-")), key=str)
    if len(parts) < 2:
        return
    first = fs.open(parts[0])
    header = 1
    while first.read() != ord("\n"):
        header += 1
    first.close()
    joined = jvm.org.apache.hadoop.fs.Path(f"{folder}/joined")
    out = fs.create(joined)
    for i, part in enumerate(parts):
        source = fs.open(part)
        source.seek(header if i else 0)
        jvm.org.apache.hadoop.io.IOUtils.copyBytes(source, out, 1 << 20, False)
        source.close()
        fs.delete(part, False)  # written by this run
    out.close()
    if not fs.rename(joined, parts[0]):
        raise RuntimeError(f"could not join the parts of {folder}")


def land_flow_files(
    spark: SparkSession,
    flows: dict[str, DataFrame],
    folder: str,
    staging: str,
    year_col: str = "CO_ANO",
    parts: int = 16,
) -> DataFrame:
    """Write each flow's rows as one text file per year: ``<FLOW>_<year>.csv``.

    Several tasks write each flow's rows, in one pass; their files are then
    joined byte by byte and given their published names. Returns one row per
    file with its flow, year and data lines.
    """
    targets = {}
    groups = []
    for flow, df in flows.items():
        _write_year_parts(df, f"{staging}/{flow}", year_col, parts)
        years = [r[0] for r in df.select(year_col).distinct().collect()]
        files = {f"{flow}/_year={y}": f"{folder.rstrip('/')}/{flow}_{y}.csv" for y in years}
        for sub in files:
            _join_parts(spark, f"{staging}/{sub}")
        targets.update(files)
        groups.append(list(files.values()))
    _publish_single_files(spark, staging, targets)
    return landed_file_counts(spark, groups, encoding="UTF-8")


def files_with_line_breaks(spark: SparkSession, paths: list[str]) -> set[str]:
    """Names of the files with a line break inside quotes: there a line holds an odd number of quotes.

    Such files must be read whole; all others are split among tasks.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    name = F.regexp_extract(F.input_file_name(), r"([^/]+)$", 1)
    return {r[0] for r in spark.read.text(paths).where(quotes % 2 == 1).select(name).distinct().collect()}


def published_files(spark: SparkSession, folder: str) -> dict[tuple[str, int], str]:
    """The yearly flow files of a folder by flow and year."""
    fs, path, _ = _fs(spark, folder)
    names = [s.getPath().getName() for s in fs.listStatus(path)]
    found = (re.fullmatch(r"([A-Z]+)_(\d+)\.csv", n) for n in names)
    return {(m[1], int(m[2])): f"{folder.rstrip('/')}/{m[0]}" for m in found if m}


def landed_file_counts(
    spark: SparkSession, groups: list[list[str]], encoding: str, multiline: bool | None = None
) -> DataFrame:
    """Data records per published file, counted by reading the files back.

    Each group holds files that share one header, read together. Unless
    ``multiline`` is given, only files that need it are read whole.
    """
    if multiline is None:
        broken = files_with_line_breaks(spark, [f for files in groups for f in files])
        split = [[[f for f in files if (f.rsplit("/", 1)[1] in broken) == whole] for files in groups] for whole in (False, True)]
        counts = [landed_file_counts(spark, list(filter(None, g)), encoding, bool(i)) for i, g in enumerate(split) if any(g)]
        return counts[0] if len(counts) == 1 else counts[0].unionByName(counts[1])
    parts = []
    for files in groups:
        df = (
            spark.read.options(**_READ_OPTIONS)
            .option("encoding", encoding)
            .option("multiLine", str(multiline).lower())
            .csv(files)
        )
        name = F.regexp_extract(F.input_file_name(), r"([^/]+)$", 1)
        parts.append(df.groupBy(name.alias("file_name")).agg(F.count(F.lit(1)).alias("row_count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def land_dimension_files(spark: SparkSession, lookups: dict[str, DataFrame], folder: str, staging: str) -> DataFrame:
    """Write each lookup as one Latin-1 file under its published name.

    Lookups are bounded by the nomenclature (thousands of rows), so each is
    written by a single task as one file.
    """
    targets = {}
    for name, df in lookups.items():
        (
            df.coalesce(1)
            .write.options(**_WRITE_OPTIONS)
            .option("encoding", LATIN1)
            .mode("overwrite")
            .csv(f"{staging}/{name}")
        )
        targets[name] = f"{folder.rstrip('/')}/{DIMENSION_FILES.get(name, name.upper() + '.csv')}"
    _publish_single_files(spark, staging, targets)
    return landed_file_counts(spark, [[f] for f in targets.values()], encoding=LATIN1, multiline=True)


def read_delimited(
    spark: SparkSession,
    paths: str | list[str],
    columns: dict[str, T.DataType | str],
    encoding: str = "UTF-8",
    multiline: bool = False,
    null_tokens: Iterable[str] = NULL_TOKENS,
) -> DataFrame:
    """Read ';'-separated files by header name into typed columns.

    ``columns`` maps header name -> type. Every file column is read as text;
    the named ones are selected (a missing one fails), null tokens become NULL
    and values are cast (a value that is no number fails). Files must share one
    header; read files with different headers separately.
    """
    raw = (
        spark.read.options(**_READ_OPTIONS)
        .option("encoding", encoding)
        .option("multiLine", str(multiline).lower())
        .csv(paths)
    )
    missing = [c for c in columns if c not in raw.columns]
    if missing:
        raise ValueError(f"missing columns {missing} in {paths}")
    tokens = list(null_tokens)
    return raw.select(
        *[
            (null_if_token(F.col(c), tokens) if t in ("string", T.StringType()) else null_if_token(F.col(c), tokens).cast(t)).alias(c)
            for c, t in columns.items()
        ]
    )


FLOW_FILE_COLUMNS = {
    "CO_ANO": "bigint",
    "CO_NCM": "bigint",
    "SG_UF_NCM": "string",
    "CO_PAIS": "bigint",
    "VL_FOB": MONEY_SQL,
}


def read_flow_files(spark: SparkSession, folder: str, years: Iterable[int], flows: Iterable[str] = ("EXP", "IMP")) -> DataFrame:
    """Landed flow files of the given years as typed rows with a ``flow`` tag.

    A requested year whose file is missing fails the whole read. Every file's
    columns are bound by its own header, so years may order them differently.
    """
    parts = []
    files = {(flow, int(year)): f"{folder.rstrip('/')}/{flow}_{int(year)}.csv" for flow in flows for year in years}
    broken = files_with_line_breaks(spark, list(files.values()))
    for (flow, _), path in files.items():
        df = read_delimited(spark, path, FLOW_FILE_COLUMNS, multiline=path.rsplit("/", 1)[1] in broken)
        parts.append(df.select(F.lit(flow).alias("flow"), *FLOW_FILE_COLUMNS))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


HIERARCHY_FILE_COLUMNS = {
    "CO_SH6": "bigint",
    "NO_SH6_POR": "string",
    "NO_SH6_ING": "string",
    "CO_SH4": "bigint",
    "NO_SH4_POR": "string",
    "NO_SH4_ING": "string",
    "CO_SH2": "bigint",
    "NO_SH2_POR": "string",
    "NO_SH2_ING": "string",
}


def read_hierarchy_file(spark: SparkSession, path: str) -> DataFrame:
    """The Latin-1 product-hierarchy file as typed, lower-case columns.

    Names are kept exactly: only empty fields become NULL (a name that reads
    'NA' is a name), quoted separators and doubled quotes decode as text.
    """
    df = read_delimited(spark, path, HIERARCHY_FILE_COLUMNS, encoding=LATIN1, multiline=True, null_tokens=("",))
    return df.select(*[F.col(c).alias(c.lower()) for c in HIERARCHY_FILE_COLUMNS])
