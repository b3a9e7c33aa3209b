"""Country alias candidates, survival of sales relationships and sources of growth, on rows worked by hand."""

from tradelake.operators import dimensions, products


def test_names_that_differ_little_become_candidates(spark):
    # Made-up codes; some names are misspelt on purpose.
    rows = [(1, "Países Baixos (Holanda)"), (2, "Holanda"), (2, "Holanda"), (3, "Alemanha"), (4, "ALEMANIA"), (5, "Irã"), (6, "Iraque"),
            (7, "X"), (8, "x."), (9, None), (None, "Holanda"), (10, "Coreia, do Sul"), (11, "Coreia do Norte"), (12, "()"), (13, "")]
    got = {tuple(r) for r in dimensions.country_alias_candidates(spark.createDataFrame(rows, "co_pais long, no_pais string")).collect()}
    assert got == {(1, rows[0][1], 2, "Holanda", 0), (3, "Alemanha", 4, "ALEMANIA", 1), (7, "X", 8, "x.", 0)}


def test_survival_of_relationships(spark):
    # Product 1 sells to partner 1 in 2001-2002 and from 2004 on, to partner 2 since the first year, to partner 3 once.
    sold = [(2001, 1, 1), (2002, 1, 1), (2004, 1, 1), (2005, 1, 1), (2000, 1, 2), (2001, 1, 2), (2003, 1, 3)]
    fact = spark.createDataFrame([(*s, 5) for s in sold] + [(2003, 1, 1, 0)], "co_ano long, co_ncm long, cod_pais long, vl_fob_expo long")
    spells = products.export_spells(fact)
    assert sorted(map(tuple, spells.collect())) == [(1, 1, 2001, 2002), (1, 1, 2004, 2005), (1, 2, 2000, 2001), (1, 3, 2003, 2003)]
    got = products.relationship_survival(spells.selectExpr("1 AS co_sh2", "start", "end"), 2000, 2005).orderBy("years").collect()
    assert [(r["years"], r["at_risk"], r["ended"], round(r["survival"], 9)) for r in got] == [(1, 3, 1, round(2 / 3, 9)), (2, 2, 1, round(1 / 3, 9))]


def test_growth_splits_into_country_mix_and_own_part(spark):
    # Two chapters: 1 doubles in the country, 2 stays. State B stops exporting in 2002; 2003 has no rows at all.
    rows = [(2001, "A", 1, 10), (2001, "A", 2, 10), (2001, "B", 1, 20), (2002, "A", 1, 60), (2002, "A", 2, 10), (2004, "A", 1, 5)]
    fact = spark.createDataFrame(rows, "co_ano long, sg_uf_ncm string, co_sh2 long, vl_fob_expo long")
    got = {tuple(r) for r in products.state_growth_sources(fact).collect()}
    # The country grows from 40 to 70 (0.75). A's chapters grow by 1 and 0, half each: -0.25. B has chapter 1 only: 0.25.
    assert got == {(2002, "A", 2.5, 0.75, -0.25, 2.0), (2002, "B", -1.0, 0.75, 0.25, -2.0)}
