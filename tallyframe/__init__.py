"""tallyframe: subscription, bank-ledger and weekly-sales analytics as Spark DataFrame jobs.

Layout:

* ``functions``  - column expressions (exact rounding, calendar keys, ledger signs).
* ``sources``    - declared table schemas, readers and validating ingest jobs.
* ``operators``  - reusable DataFrame -> DataFrame building blocks (event
  ordering, interval dwell, running balances, shares, percentiles, cleansing).
* ``plans``      - the reports, each a composition of operators, plus the
  end-to-end jobs that store them and the incremental (merge) jobs.
* ``streaming``  - Structured Streaming versions of the continuous jobs.
"""

__version__ = "0.1.0"
