"""shoplens: monthly peer benchmarks and written summaries for online shops, on Spark.

The library turns raw monthly shop traffic (revenue, orders, visits per web domain)
and a shop-category list into per-shop profiles benchmarked against category peers,
renders prompts for a caller-supplied text model, stores every generation outcome,
and publishes checked monthly CSV exports, as batch jobs or as streaming refreshes.

Layout:

* ``shoplens.sources``   typed reads of the input tables, ingestion and CSV exports
* ``shoplens.functions`` column expressions: ratios, bands, display strings, dates, prompts
* ``shoplens.operators`` DataFrame-to-DataFrame steps: metrics, benchmarks, profiles,
  generation results, quality reports
* ``shoplens.plans``     whole jobs that read a table folder and return a DataFrame
* ``shoplens.streaming`` Structured Streaming jobs over delivery notices and facts
"""

__version__ = "0.1.0"
