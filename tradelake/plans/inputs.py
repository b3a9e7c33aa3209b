"""Lazy access to one landing folder: raw flows, conformed lookups and the fact."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tradelake.model import TRADE_BY_PRODUCT, DatasetSpec
from tradelake.operators import dimensions as dims
from tradelake.operators.enrich import enrich
from tradelake.operators.fact import counted_flow_rows, fact_from_flows, fact_rollup, flow_rows
from tradelake.sources.landing import read_flows, read_table


class Landing:
    """The tables of one landing folder, read lazily by name.

    Every accessor returns a new lazy DataFrame, so each query's plan prunes
    columns and pushes filters into its own scans.
    """

    def __init__(self, spark: SparkSession, source_dir: str, spec: DatasetSpec = TRADE_BY_PRODUCT):
        self.spark = spark
        self.source_dir = source_dir
        self.spec = spec

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)

    def flows(self) -> dict[str, DataFrame]:
        return read_flows(self.spark, self.source_dir, self.spec)

    def counted(self, years: Iterable[int] | None = None, extra: Iterable[str] = ()) -> DataFrame:
        return counted_flow_rows(self.flows(), self.spec, years, tuple(extra))

    def fact(self, years: Iterable[int] | None = None) -> DataFrame:
        return fact_from_flows(self.flows(), self.spec, years)

    def fact_by(self, *keys: str) -> DataFrame:
        """The fact already summed by some of its keys (see ``fact_rollup``)."""
        return fact_rollup(self.flows(), keys, self.spec)

    def countries(self) -> DataFrame:
        return dims.conform_country(self.table("pais"))

    def states(self) -> DataFrame:
        return dims.conform_state(self.table("uf"))

    def products(self) -> DataFrame:
        return dims.conform_ncm(self.table("ncm"))

    def hierarchy(self) -> DataFrame:
        return dims.conform_sh(self.table("ncm_sh"))

    def labels(self) -> DataFrame:
        return dims.conform_labels(self.table("sh2_labels"))

    def enriched_rows(self) -> DataFrame:
        """The enriched report before equal keys are summed, for totals by its other columns."""
        return self.enriched(flow_rows(self.counted(), self.spec))

    def enriched(self, fact: DataFrame | None = None) -> DataFrame:
        return enrich(
            self.fact() if fact is None else fact,
            self.states(),
            self.countries(),
            self.products(),
            self.hierarchy(),
            self.labels(),
        )
