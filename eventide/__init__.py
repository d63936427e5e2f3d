"""eventide: event analytics and record-lifecycle jobs on Apache Spark.

The package is organised as
  * ``sources``   - declared schemas, table readers and writers, JSON documents, snapshots
  * ``functions`` - column expressions (time buckets, percentages, null-safe change tests)
  * ``operators`` - DataFrame -> DataFrame building blocks (filters, joins, mergeable
                    states, mutations, surrogate ids, type checks, audit rows)
  * ``plans``     - end-to-end jobs over the raw tables (retention, rollups, archiving,
                    auditing, the product catalogue, orders, sessions, ads)
  * ``streaming`` - Structured Streaming versions of the jobs that react to new data

Every job is a lazy Spark plan; rows never travel through the Spark driver.
"""

__version__ = "0.1.0"
