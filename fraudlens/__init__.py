"""fraudlens: card-fraud feature engineering on Apache Spark.

The package turns raw authorization, account, statement, claim and call
feeds into per-account, per-customer and per-merchant risk features, rolls
lifetime state forward day by day, reconciles table versions, lands decision
message streams and publishes serving snapshots.

Layout:

* ``functions``  -- Column-level helpers (codes, dates, derived ratios, protection).
* ``sources``    -- readers and writers (Parquet, delimited text, JDBC, snapshots).
* ``operators``  -- DataFrame -> DataFrame building blocks (cleaning, identity,
  window aggregates, ranking, claims, scoring, incremental state, reconciliation).
* ``plans``      -- end-to-end jobs that compose operators over the feed tables.
* ``streaming``  -- Structured Streaming landing of decision messages.
"""

__version__ = "0.1.0"
