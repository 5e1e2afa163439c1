"""fleetledger: daily fine and partner reporting for a scooter-rental operator, on Spark.

The package is a set of ``DataFrame -> DataFrame`` transforms with I/O at the edges:

* ``sources``   - declared-schema readers for the warehouse tables, the vendor
  document collection, the published ledger sheet and the recipient directory.
* ``functions`` - ``Column`` helpers: business dates, keyword folding, money rules,
  locale numbers, message formatting, URL splitting, month periods.
* ``operators`` - reusable relational building blocks that Spark has no single
  operator for: the skew-safe as-of join, dimension lookups,
  distributed row numbering, numeric type profiling.
* ``plans``     - the reports and jobs: fine report and its variants, partner KPIs
  and digest, ledger import/append/backfill/export, ingestion, link analytics.
* ``streaming`` - Structured Streaming versions of the fine report, payment
  de-duplication, metric roll-up, latest-ride state and the digest outbox.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
