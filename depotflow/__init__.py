"""depotflow: parcel-network analytics on Spark.

The library answers operational questions about a parcel delivery network
(stations, drivers, routes, packages and the delivery-attempt feed) with
DataFrame jobs that scale with the data:

* ``sources``    - typed readers and writers for the five delivery tables.
* ``functions``  - column expressions shared by the analyses (rounding, rates,
  Monday-based year-weeks, weekday labels, tenure buckets).
* ``operators``  - the analyses themselves, as pure DataFrame -> DataFrame
  functions.
* ``plans``      - runnable jobs that read a table folder and run an analysis,
  plus multi-step jobs (report export, incremental KPI maintenance).
* ``streaming``  - Structured Streaming versions of the feed-facing metrics.
"""

__all__ = ["schema"]
