"""payflux: payment-transaction analytics on Spark DataFrames.

The library turns a payments ledger, its versioned analytical copy, legacy
reference data and the sync's control tables into rollups, reports,
reconciliation and quality checks, lifecycle jobs and monitoring series.

Layout:

* ``payflux.sources``   - table schemas, readers and partitioned writers
* ``payflux.functions`` - reusable column expressions (validation, latency,
  exact rounding, digests)
* ``payflux.operators`` - DataFrame -> DataFrame building blocks
* ``payflux.plans``     - runnable jobs: ``job(spark, data_dir, **params)``
* ``payflux.streaming`` - Structured Streaming jobs (sync, rollup upkeep)
"""

__version__ = "0.1.0"
