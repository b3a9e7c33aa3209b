"""Properties of the fact on generated raw rows, odd values included."""

from __future__ import annotations

import datetime
from collections import defaultdict
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tradelake.model import EXPORT, FLOW_SCHEMA, IMPORT, IMPORT_FLOW_SCHEMA, NULL_TOKENS
from tradelake.operators.fact import fact_from_flows

# Made-up raw rows: few keys so they repeat, null tokens, NULLs and odd case.
_row = st.tuples(
    st.sampled_from([2019, 2020]),
    st.sampled_from([1, 12]),
    st.sampled_from([1011, 2022, None]),
    st.sampled_from([63, 160, None]),
    st.sampled_from(["SP", "sp", "MG", "NA", "", None, " SP"]),
    st.sampled_from(["1", "2.50", "0", "-3", "", "NA", "None", None, "1000000"]),
)


def _frame(spark, rows, schema):
    t = datetime.datetime(2021, 2, 5, 6)
    data = []
    for y, m, ncm, pais, uf, v in rows:
        base = [y, m, ncm, 10, pais, uf, 1, 1, 1, 1, v]
        if schema is IMPORT_FLOW_SCHEMA:
            base += ["1", None]
        data.append(tuple(base + [t]))
    return spark.createDataFrame(data, schema)


def _expected(exports, imports):
    out = defaultdict(lambda: [Decimal(0), Decimal(0)])
    for i, rows in enumerate((exports, imports)):
        for y, _m, ncm, pais, uf, v in rows:
            uf = None if uf in NULL_TOKENS else uf
            if ncm is None or pais is None or uf is None:
                continue
            cell = out[(y, ncm, uf, pais)]
            if v not in NULL_TOKENS and v is not None:
                cell[i] += Decimal(v)
    return {k: (v[0], v[1]) for k, v in out.items()}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(_row, max_size=25), st.lists(_row, max_size=25), st.integers(1, 4))
def test_fact_equals_brute_force_whatever_the_partitioning(spark, exports, imports, parts):
    flows = {
        EXPORT: _frame(spark, exports, FLOW_SCHEMA).repartition(parts),
        IMPORT: _frame(spark, imports, IMPORT_FLOW_SCHEMA).repartition(parts),
    }
    got = {
        (r["co_ano"], r["co_ncm"], r["sg_uf_ncm"], r["cod_pais"]): (r["vl_fob_expo"], r["vl_fob_impo"])
        for r in fact_from_flows(flows).collect()
    }
    want = _expected(exports, imports)
    assert got == want
