"""snapmart: turn messy periodic snapshots into a queryable star schema on Apache Spark.

The package is a set of plain functions:

* ``snapmart.functions``  -- ``Column -> Column`` parsers and cleaners (money, units,
  ranges, dates, tags, Unicode trimming).
* ``snapmart.operators``  -- ``DataFrame -> DataFrame`` building blocks: cleaning passes,
  cross-snapshot reconciliation, dense surrogate keys, size-checked lookups and
  integrity checks.
* ``snapmart.sources``    -- readers and writers: raw snapshot scans, CSV, JDBC and a
  versioned table store with atomic commits.
* ``snapmart.plans``      -- the football-ratings warehouse built from those pieces:
  the cleaning job, the star schema, the analytical questions and the checks.
* ``snapmart.streaming``  -- Structured Streaming versions of the cleaning job and an
  upsert of the latest scraped row.
"""

__version__ = "0.1.0"
