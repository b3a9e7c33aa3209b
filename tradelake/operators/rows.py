"""Analytics over raw flow rows: months, transport modes, unit values, repeats, lateness.

These need columns the fact drops (month, weight, transport mode, load time),
so they aggregate the landed rows directly. Every query reduces rows with a
map-side partial aggregation before its first shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.functions.columns import money, safe_ratio, sum_money, wall_time
from tradelake.model import EXPORT, IMPORT, MONEY_SQL, NULL_TOKENS
from tradelake.operators.fact import flow_value
from tradelake.session import checkpoint_root, run_folder


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def monthly_totals(counted: DataFrame) -> DataFrame:
    """Exports and imports per (year, month) over counted raw rows."""
    return counted.groupBy(F.col("CO_ANO").alias("co_ano"), F.col("CO_MES").alias("co_mes")).agg(
        sum_money(flow_value(EXPORT)).alias("expo"),
        sum_money(flow_value(IMPORT)).alias("impo"),
    )


def year_to_date(monthly: DataFrame) -> DataFrame:
    """Running year-to-date totals through each month 1..12 of every year present.

    Each monthly row feeds every target month from its own to December, so the
    running sums are one aggregation, with no window over a year's months.
    """
    fed = monthly.select(
        "co_ano",
        F.explode(F.sequence(F.lit(1).cast("long"), F.lit(12).cast("long"))).alias("target"),
        "co_mes",
        "expo",
        "impo",
    )
    upto = F.col("co_mes") <= F.col("target")
    return fed.groupBy("co_ano", F.col("target").alias("co_mes")).agg(
        sum_money(F.when(upto, F.col("expo"))).alias("ytd_expo"),
        sum_money(F.when(upto, F.col("impo"))).alias("ytd_impo"),
    )


def rolling_months(monthly: DataFrame, value: str = "expo", months: int = 12) -> DataFrame:
    """Trailing sums over each present month and the ``months - 1`` before it.

    Each month's row is copied forward to the months it belongs to; summing by
    target month gives the trailing sum and the count of months with data, and
    only targets that are themselves present are kept. No single-partition
    window over the whole calendar is needed.
    """
    idx = F.col("co_ano") * 12 + F.col("co_mes") - 1
    fed = monthly.select(
        idx.alias("_m"),
        F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("_off"),
        F.col(value).alias("_v"),
    ).select((F.col("_m") + F.col("_off")).alias("_t"), "_off", "_v")
    agg = fed.groupBy("_t").agg(
        sum_money("_v").alias(f"{value}_12m"),
        F.count(F.lit(1)).cast("int").alias("months_with_data"),
        F.max((F.col("_off") == 0).cast("int")).alias("_present"),
    )
    return agg.where(F.col("_present") == 1).select(
        F.floor(F.col("_t") / 12).cast("long").alias("co_ano"),
        (F.col("_t") % 12 + 1).cast("long").alias("co_mes"),
        f"{value}_12m",
        "months_with_data",
    )


def transport_mode_split(counted: DataFrame) -> DataFrame:
    """FOB per flow, year and transport mode, with the mode's share of the flow-year."""
    per_mode = counted.groupBy("flow", F.col("CO_ANO").alias("co_ano"), F.col("CO_VIA").alias("co_via")).agg(
        sum_money("v").alias("fob")
    )
    total = F.sum("fob").over(Window.partitionBy("flow", "co_ano"))
    return per_mode.withColumn("share", safe_ratio(F.col("fob"), total))


def import_cif_value(counted_imports: DataFrame, tokens: Iterable[str] = NULL_TOKENS) -> DataFrame:
    """Import FOB, freight, insurance and their sum (CIF) per year and partner code."""
    tokens = list(tokens)
    out = counted_imports.groupBy(F.col("CO_ANO").alias("co_ano"), F.col("CO_PAIS").alias("cod_pais")).agg(
        sum_money("v").alias("fob"),
        sum_money(money("VL_FRETE", tokens)).alias("freight"),
        sum_money(money("VL_SEGURO", tokens)).alias("insurance"),
    )
    return out.withColumn("cif", (F.col("fob") + F.col("freight") + F.col("insurance")).cast(MONEY_SQL))


def priced_rows(counted_exports: DataFrame) -> DataFrame:
    """Export rows with a value and positive weight, with ``usd_per_kg``."""
    ok = counted_exports.where(F.col("v").isNotNull() & (F.col("KG_LIQUIDO") > 0))
    return ok.withColumn("usd_per_kg", F.col("v").cast("double") / F.col("KG_LIQUIDO").cast("double"))


def unit_value_by_product(priced: DataFrame) -> DataFrame:
    """FOB, weight and value per kilogram per product and year."""
    out = priced.groupBy(F.col("CO_ANO").alias("co_ano"), F.col("CO_NCM").alias("co_ncm")).agg(
        sum_money("v").alias("fob"),
        F.sum("KG_LIQUIDO").cast("long").alias("kg"),
        F.count(F.lit(1)).alias("shipments_rows"),
    )
    return out.select(
        "co_ano", "co_ncm", "fob", "kg", safe_ratio(F.col("fob"), F.col("kg")).alias("usd_per_kg"), "shipments_rows"
    )


def exact_group_median(df: DataFrame, keys: list[str], value: str, partitions: int | None = None) -> DataFrame:
    """Exact median of ``value`` per group without gathering any group in one task.

    Rows are range-partitioned on (group, value), so a hot group is cut into
    contiguous value ranges spread over many tasks. Each (group, range) piece
    ranks its own rows; the small table of piece sizes gives every piece its
    offset within the group, which turns local ranks into global ones. The
    median is the middle row, or the mean of the two middle rows for an even
    count. Returns one row per group: the keys, ``n`` and ``median``. Only
    the grouping keys and the value are checkpointed, to the session's shared
    checkpoint folder.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = int(partitions or spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.select(*keys, F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    # Range bounds come from sampling; a reliable checkpoint fixes each row's
    # piece once, so the piece sizes and the ranks below see the same pieces.
    pieces = ranged.repartitionByRange(parts, *keys, "_v").withColumn("_pid", F.spark_partition_id()).checkpoint()
    piece = Window.partitionBy(*keys, "_pid")
    local = pieces.select(
        *keys,
        "_pid",
        "_v",
        F.row_number().over(piece.orderBy("_v")).alias("_r"),
        F.count(F.lit(1)).over(piece).alias("_pc"),
    )
    sizes = local.groupBy(*keys, "_pid").agg(F.max("_pc").alias("_pc"))
    offsets = sizes.select(
        *keys,
        "_pid",
        (F.sum("_pc").over(Window.partitionBy(*keys).orderBy("_pid")) - F.col("_pc")).alias("_off"),
        F.sum("_pc").over(Window.partitionBy(*keys)).alias("_n"),
    )
    ranked = local.join(offsets, [*keys, "_pid"]).withColumn("_g", F.col("_off") + F.col("_r"))
    lower = F.floor((F.col("_n") + 1) / 2)
    upper = F.floor((F.col("_n") + 2) / 2)
    middle = ranked.where((F.col("_g") == lower) | (F.col("_g") == upper))
    return middle.groupBy(*keys).agg(F.max("_n").alias("n"), F.avg("_v").alias("median"))


def unit_value_outliers(priced: DataFrame, min_rows: int = 5, factor: float = 10.0) -> DataFrame:
    """Rows whose value per kilogram is over ``factor`` times (or under 1/factor)
    the exact median of their product and year.

    The medians come from :func:`exact_group_median`, which splits a hot
    product-year over many tasks. They are stored before they are joined back to
    the rows: a few are then broadcast, and else adaptive execution can split a
    skewed key, which it can't where the join's input is still being aggregated.
    """
    keys = ["CO_ANO", "CO_NCM"]
    stats = (
        exact_group_median(priced, keys, "usd_per_kg")
        .where((F.col("n") >= min_rows) & (F.col("median") > 0))
        .select(*keys, F.col("median").alias("group_median"))
    )
    path = run_folder(priced.sparkSession, "group-medians")
    stats.write.parquet(path)
    j = priced.join(priced.sparkSession.read.schema(stats.schema).parquet(path), keys)
    far = (F.col("usd_per_kg") > F.col("group_median") * factor) | (
        F.col("usd_per_kg") < F.col("group_median") / factor
    )
    return j.where(far).select(
        F.col("CO_ANO").alias("co_ano"),
        F.col("CO_MES").alias("co_mes"),
        F.col("CO_NCM").alias("co_ncm"),
        F.col("CO_PAIS").alias("co_pais"),
        F.col("SG_UF_NCM").alias("sg_uf_ncm"),
        "usd_per_kg",
        "group_median",
        (F.col("usd_per_kg") / F.col("group_median")).alias("ratio"),
    )


def approx_unit_value_quantiles(priced_with_chapter: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of value per kilogram per chapter and year.

    Quantile sketches are merged map-side, so a hot chapter never gathers its
    rows in one task. With the default accuracy the rank error is at most
    rows / 10000.
    """
    q = F.percentile_approx("usd_per_kg", [0.5, 0.9], accuracy)
    out = priced_with_chapter.groupBy(F.col("CO_ANO").alias("co_ano"), "co_sh2").agg(
        F.count(F.lit(1)).alias("rows"), q.alias("_q")
    )
    return out.select("co_ano", "co_sh2", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def duplicate_raw_rows(flows: dict[str, DataFrame], value: str = "VL_FOB") -> DataFrame:
    """Exact repeats among raw rows, per flow and year.

    Rows are grouped on every column (NULL equal to NULL), so copies of one row
    collapse in the map-side partial aggregation however many there are.
    """
    parts = []
    for flow, df in flows.items():
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        per_year = per_row.groupBy(F.col("CO_ANO").alias("co_ano")).agg(
            F.sum("_copies").alias("total_rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            sum_money(money(value) * (F.col("_copies") - 1)).alias("repeated_fob"),
        )
        parts.append(
            per_year.select(
                F.lit(flow).alias("flow"),
                "co_ano",
                F.col("total_rows").cast("long"),
                "distinct_rows",
                (F.col("total_rows") - F.col("distinct_rows")).cast("long").alias("repeated_rows"),
                "repeated_fob",
            )
        )
    return _union(parts)


def load_lag_months(load_time: str = "DT_CARGA") -> Column:
    """Months between a row's own month and the month it landed in."""
    return (F.year(load_time) * 12 + F.month(load_time)) - (F.col("CO_ANO") * 12 + F.col("CO_MES"))


def late_rows_by_year(flows: dict[str, DataFrame], late_after: int = 2) -> DataFrame:
    """Per flow and year: rows landed late (as revisions) and their FOB."""
    parts = []
    for flow, df in flows.items():
        lag = load_lag_months()
        late = lag >= late_after
        parts.append(
            df.groupBy(F.col("CO_ANO").alias("co_ano")).agg(
                F.count(F.lit(1)).alias("total_rows"),
                F.count(F.when(late, 1)).alias("late_rows"),
                sum_money(F.when(late, money("VL_FOB"))).alias("late_fob"),
                F.max(lag).cast("int").alias("max_lag_months"),
            ).select(F.lit(flow).alias("flow"), "*")
        )
    return _union(parts)


def year_coverage(flows: dict[str, DataFrame]) -> DataFrame:
    """Per flow and year: months landed, first and last month, rows and last load."""
    parts = []
    for flow, df in flows.items():
        agg = df.groupBy(F.col("CO_ANO").alias("co_ano")).agg(
            F.count_distinct("CO_MES").cast("int").alias("months_present"),
            F.min("CO_MES").alias("first_month"),
            F.max("CO_MES").alias("last_month"),
            F.count(F.lit(1)).alias("rows"),
            F.max("DT_CARGA").alias("last_load"),
        )
        parts.append(
            agg.select(
                F.lit(flow).alias("flow"),
                "co_ano",
                "months_present",
                "first_month",
                "last_month",
                (F.col("months_present") == 12).alias("complete"),
                "rows",
                "last_load",
            )
        )
    return _union(parts)


def refresh_delta(counted: DataFrame, c1, c2, load_time: str = "DT_CARGA") -> DataFrame:
    """Fact keys inserted or updated between two load cutoffs ``c1 < c2``.

    Both versions of the fact come from one aggregation of the rows landed by
    ``c2``: sums restricted to rows landed by ``c1`` give the old version, so
    no join of two full facts is needed.
    """
    rows = counted.where(F.col(load_time) <= wall_time(c2))
    by_c1 = F.col(load_time) <= wall_time(c1)
    agg = rows.groupBy(
        F.col("CO_ANO").alias("co_ano"),
        F.col("CO_NCM").alias("co_ncm"),
        F.col("SG_UF_NCM").alias("sg_uf_ncm"),
        F.col("CO_PAIS").alias("cod_pais"),
    ).agg(
        F.count(F.when(by_c1, 1)).alias("_n1"),
        sum_money(F.when(by_c1 & (F.col("flow") == EXPORT), F.col("v"))).alias("old_expo"),
        sum_money(F.when(by_c1 & (F.col("flow") == IMPORT), F.col("v"))).alias("old_impo"),
        sum_money(flow_value(EXPORT)).alias("new_expo"),
        sum_money(flow_value(IMPORT)).alias("new_impo"),
    )
    existed = F.col("_n1") > 0
    changed = (F.col("old_expo") != F.col("new_expo")) | (F.col("old_impo") != F.col("new_impo"))
    change = F.when(~existed, F.lit("insert")).when(changed, F.lit("update"))
    return agg.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "co_ano",
        "co_ncm",
        "sg_uf_ncm",
        "cod_pais",
        "change",
        F.when(existed, F.col("old_expo")).alias("old_expo"),
        F.when(existed, F.col("old_impo")).alias("old_impo"),
        "new_expo",
        "new_impo",
    )


def terms_of_trade(counted: DataFrame) -> DataFrame:
    """Yearly price indices of exports and imports, and their ratio in percent.

    ``counted`` holds raw rows with ``flow``, ``v`` and ``KG_LIQUIDO``. A flow's
    price change is the Fisher index over the products it has in two years
    running; the indices start at 100 in the first year with both flows and end
    (NULL) at the first year that shares no product with the year before. Rows
    are summed per product first, so only those sums are joined.
    """
    priced = counted.where("v > 0 AND KG_LIQUIDO > 0")
    sums = priced.groupBy("flow", "CO_ANO", "CO_NCM").agg(F.sum("v").cast("double").alias("v"), F.sum("KG_LIQUIDO").cast("double").alias("q"))
    before = sums.select("flow", (F.col("CO_ANO") + 1).alias("CO_ANO"), "CO_NCM", F.col("v").alias("v0"), F.col("q").alias("q0"))
    old_basket = F.sum(F.expr("v / q * q0")) / F.sum("v0")
    new_basket = F.sum("v") / F.sum(F.expr("v0 / q0 * q"))
    change = sums.join(before, ["flow", "CO_ANO", "CO_NCM"]).groupBy("flow", "CO_ANO").agg(F.sqrt(old_basket * new_basket).alias("change"))

    years = priced.groupBy("CO_ANO").agg(F.collect_set("flow").alias("flows"))
    first = years.where(F.size("flows") == 2).agg(F.min("CO_ANO").alias("base"))
    spine = years.join(F.broadcast(first), F.col("CO_ANO") >= F.col("base")).select("CO_ANO", "base", F.explode(F.array(F.lit("EXP"), F.lit("IMP"))).alias("flow"))
    so_far = Window.partitionBy("flow").orderBy("CO_ANO")  # a row per year
    step = F.when(F.col("CO_ANO") > F.col("base"), F.log("change")).otherwise(0.0)
    chained = spine.join(change, ["flow", "CO_ANO"], "left").withColumn("step", step).select(
        "CO_ANO", "flow",
        F.when(F.count("step").over(so_far) == F.count("*").over(so_far), 100 * F.exp(F.sum("step").over(so_far))).alias("price"),
    )
    prices = [F.max(F.when(F.col("flow") == f, F.col("price"))).alias(n) for f, n in (("EXP", "export_price"), ("IMP", "import_price"))]
    out = chained.groupBy(F.col("CO_ANO").alias("co_ano")).agg(*prices)
    return out.withColumn("terms_of_trade", F.expr("100 * export_price / import_price"))
