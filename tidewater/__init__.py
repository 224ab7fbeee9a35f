"""tidewater: a Spark-native incremental load for a leads-and-sales real-estate warehouse.

The package is organised by role:

* ``tidewater.model`` holds the fixed facts of the warehouse: schemas, keys,
  renames, defaults and the developer seed list.
* ``tidewater.functions`` holds Column expressions (call-time classifier, date keys).
* ``tidewater.operators`` holds DataFrame -> DataFrame steps (cleaning,
  high-water marks, upserts, key checks, dimensions).
* ``tidewater.sources`` reads and writes tables (declared-schema scans, CSV,
  JDBC, and the versioned warehouse store).
* ``tidewater.plans`` assembles whole jobs: the daily load and the reports.
* ``tidewater.streaming`` runs the same cleaning as Structured Streaming queries.
"""

__all__ = ["model"]
