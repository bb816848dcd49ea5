"""shoplytics: retail order-line cleaning and sales reporting on Spark.

The library turns monthly order-line feeds of an online electronics shop
network into one typed sales table (one row per order) and reports on
revenue, order value, pricing, product mix, geography and buying patterns.

Layout:

* ``functions``  -- reusable ``Column`` expressions (months, measures, order
  times, address parts, rule labels, exact decimal ratios).
* ``sources``    -- reading the raw tables and CSV feeds, publishing tables
  and single-file CSV exports.
* ``operators``  -- DataFrame-to-DataFrame cleaning steps (delivery choice,
  line validation, one line per order, time parsing, enrichment).
* ``plans``      -- the jobs: cleaning pipeline, audits and reports.
* ``streaming``  -- incremental ingestion of new deliveries.
"""

__version__ = "0.1.0"
