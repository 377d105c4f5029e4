"""ledgerlens: transaction analytics for many accounts at once, on Spark.

The package turns stored transactions and uploaded bank statements into a
clean ledger and computes cash flow, budgets, spending patterns, KPIs, risk,
forecasts, recurring charges, anomalies and text analytics as DataFrame jobs.

Layout:

* ``functions``  column expressions (money, dates, text, rules, schemas)
* ``operators``  ``DataFrame -> DataFrame`` building blocks
* ``sources``    table readers, statement ingestion, the store and exports
* ``plans``      runnable jobs: ``job(spark, data_dir, ...) -> DataFrame``
* ``streaming``  incremental versions of the monthly roll-up and ingestion
"""

__version__ = "0.1.0"
