"""pinpoint: Spark-native analytics for location-tagged request logs and task graphs.

The package is a set of DataFrame-to-DataFrame operators plus job functions that
read the tables, run the operators and (where a job must) write result tables:

* ``pinpoint.sources``   -- typed readers for the request log, the POI list, the
  raw CSV request feed and the task tables.
* ``pinpoint.functions`` -- column expressions: planar distance, coordinate
  parsing, CSV line splitting, place-name normalisation.
* ``pinpoint.operators`` -- cleaning (deduplication), nearest-POI search,
  POI profiles, popularity scores, device analytics, data quality and
  graph queries over dependency edges.
* ``pinpoint.plans``     -- job functions ``job(spark, source_dir)`` that compose
  the operators into the published queries, plus versioned table writing.
* ``pinpoint.streaming`` -- Structured Streaming versions of the live queries.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
