"""Rule-driven batch analytics for a bank, a staff register and a clinic, on Spark.

The package turns row-at-a-time business rules (loyalty points, loan installment
deferral, employee credentials, late-payment fines and community-service
placement) into set-based DataFrame plans that Catalyst can optimise:

* ``sources``   read the raw tables with their declared schemas.
* ``functions`` column expressions for the derived values (ids, names, dates,
  money, rule chains).
* ``operators`` reusable table operators (period filters, keyed upserts,
  dense positions, deduplication, sketches).
* ``plans``     the jobs and reports, each a function of DataFrames.
* ``sinks``     snapshot, partitioned and gated writers.
* ``streaming`` incremental versions of the jobs on Structured Streaming.
"""

__all__ = ["sources", "functions", "operators", "plans", "sinks", "streaming"]
