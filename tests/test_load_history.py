"""Loads kept as differences, on made-up rows: repeated, taken back, with a removed year; and past lookups."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from tests.landing_fixture import write_landing
from tradelake.operators.history import lookup_as_of
from tradelake.plans import load_history as loads
from tradelake.plans import lookup_history
from tradelake.plans.inputs import Landing

FACT = "co_ano long, co_ncm long, sg_uf_ncm string, cod_pais long, vl_fob_expo long, vl_fob_impo long"
COFFEE, SOY, UNKNOWN = 9011110, 12019000, 1


@pytest.fixture
def star(spark, tmp_path):
    """A function storing rows as a load, and the warehouse folder, which holds a first load."""
    land = Landing(spark, write_landing(str(tmp_path / "landing")))
    wh = str(tmp_path / "wh")

    def store(rows, load):
        money = {m: F.col(m).cast("decimal(18,2)") for m in ("vl_fob_expo", "vl_fob_impo")}
        return loads.store_load(spark, spark.createDataFrame(rows, FACT).withColumns(money), land.products(), land.hierarchy(), wh, load)

    store([(2020, COFFEE, "SP", 1, 10, 0), (2020, SOY, "SP", 1, 5, 5), (2021, UNKNOWN, "sp", 2, 7, 0)], 0)
    return store, wh


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _summed_anew(spark, wh):
    """The totals by a plain sum over the stored fact."""
    chapter = F.when(F.col("co_ncm") == COFFEE, 9).when(F.col("co_ncm") == SOY, 12).cast("long")
    fact = loads.read_fact(spark, wh).withColumn("co_sh2", chapter)
    return _rows(fact.groupBy(*loads.TOTALS_KEYS).agg(F.count("*"), F.sum("vl_fob_expo"), F.sum("vl_fob_impo")))


LATE = [(2020, COFFEE, "SP", 1, 1, 2), (2020, COFFEE, "MG", 1, 3, 0), (2022, SOY, "SP", 1, 4, 0)]


def test_a_load_counts_once_and_can_be_taken_back(spark, star):
    store, wh = star
    before, totals_before = _rows(loads.read_fact(spark, wh)), _rows(loads.read_totals(spark, wh))
    assert totals_before == _summed_anew(spark, wh)
    for _ in range(2):
        assert store(LATE, 1) == 3
        loaded = _rows(loads.read_fact(spark, wh))
        assert len(loaded) == 5 and (2020, COFFEE, "SP", 1, 11, 2) in loaded
        totals = _rows(loads.read_totals(spark, wh))
        assert totals == _summed_anew(spark, wh)
        assert (2020, "SP", 1, 9, 1, 11, 2) in totals  # a revised key is still one fact row
    store([(2022, SOY, "SP", 1, 1, 0)], 2)
    with pytest.raises(ValueError, match="later"):
        loads.take_back_load(spark, wh, 1)
    for load in (2, 2, 1, 1):
        loads.take_back_load(spark, wh, load)
    assert _rows(loads.read_fact(spark, wh)) == before and _rows(loads.read_totals(spark, wh)) == totals_before
    store(LATE, 1)
    assert _rows(loads.read_fact(spark, wh)) == loaded


def test_a_removed_year_stays_out_until_new_rows_land(spark, star):
    store, wh = star
    store(LATE, 1)
    for _ in range(2):
        loads.remove_year(spark, wh, 2020)
    loads.remove_year(spark, wh, 1900)
    store(LATE, 1)  # the same load again does not bring the year back
    assert {r[0] for r in _rows(loads.read_totals(spark, wh))} == {2021, 2022}
    assert _rows(loads.read_totals(spark, wh)) == _summed_anew(spark, wh)
    store([(2020, COFFEE, "SP", 1, 8, 0)], 2)
    assert (2020, COFFEE, "SP", 1, 8, 0) in _rows(loads.read_fact(spark, wh))
    assert (2020, "SP", 1, 9, 1, 8, 0) in _rows(loads.read_totals(spark, wh))


def test_a_null_key_stores_nothing(spark, star):
    store, wh = star
    before = _rows(loads.read_fact(spark, wh))
    with pytest.raises(Exception, match="NOT NULL"):
        store([(2020, None, "SP", 1, 1, 1)], 1)
    assert _rows(loads.read_fact(spark, wh)) == before


def test_every_publication_of_a_lookup_can_be_read_again(spark, tmp_path):
    day = [datetime.date(2024, m, 1) for m in range(1, 5)]
    first = [(1, 10, "a"), (2, None, "b "), (3, 30, "c"), (3, 30, "c")]
    second = [(1, 10, "A"), (2, None, "b ")]
    third = [(1, 10, "A"), (2, None, "b"), (3, 30, "c"), (None, 1, "d")]
    schema, wh = "code long, heading long, name string", str(tmp_path)

    def publish(rows, date):
        lookup_history.publish(spark, spark.createDataFrame(rows, schema), wh, "products", date)
        return lookup_history.read_history(spark, wh, "products")

    publish(first, day[0])
    publish([(9, 9, "a wrong file")], day[1])
    publish(second, day[1])  # the corrected file of the same day
    for date in (day[2], day[3]):  # the last one changes nothing
        history = publish(third, date)
        assert _rows(history) == sorted(
            [
                (1, 10, "a", day[0], day[1]), (1, 10, "A", day[1], None), (2, None, "b ", day[0], day[2]),
                (2, None, "b", day[2], None), (3, 30, "c", day[0], day[1]), (3, 30, "c", day[2], None),
                (None, 1, "d", day[2], None),
            ],
            key=str,
        )
    for date, rows in zip(day, (first, second, third, third)):
        assert _rows(lookup_as_of(history, date)) == sorted(set(rows), key=str)
    assert lookup_as_of(history, datetime.date(2023, 1, 1)).isEmpty()
    with pytest.raises(ValueError, match="later"):
        publish(first, day[0])
