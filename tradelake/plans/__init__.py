"""Queries and jobs over a landing folder, each a function of ``(spark, source_dir, ...)``.

Modules: ``star`` (fact, lookups, enriched report, concentration), ``partners``,
``products``, ``reports`` (dashboard), ``rows`` (raw-row analytics),
``quality`` (load checks), ``jobs`` (stored star: refresh, backfill, merge,
views), ``files`` (published file format), ``streams`` and ``models``.
Where a result can be stated in SQL, the module holds it as ``NAME_SQL``.
"""
