"""searchlens: site-search analytics for e-commerce clickstreams on Apache Spark.

Nested web-session tables (one row per visit, the clickstream nested in the
row) go in; daily per-visitor search KPI tables come out.  Every step is a
DataFrame transformation built from Spark's own column functions, so Catalyst
plans it and the work runs on the executors.

Packages:

* ``searchlens.functions`` – column functions: text folding, slugs, search-URL
  matching, configurable SKUs, date keys, NULL-preserving array sums.
* ``searchlens.sources`` – reading session tables and choosing shards/days.
* ``searchlens.operators`` – the per-session search logic and the rollups.
* ``searchlens.plans`` – the report and the queries built on it.
* ``searchlens.sinks`` – the dated report table (write, expire, rewrite).
* ``searchlens.streaming`` – the report and session summaries as streams.
"""

__version__ = "0.1.0"
