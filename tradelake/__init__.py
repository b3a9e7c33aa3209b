"""tradelake: foreign-trade statistics on Spark.

Loads monthly export and import rows and their lookups into a year-partitioned
star schema, keeps it current, and answers trade questions (balances, partner
shares and rankings, concentration, comparative advantage, unit values, load
quality) as Spark DataFrame plans. See ``tradelake.plans`` for the queries.
"""
