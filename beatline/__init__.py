"""beatline: monthly police-offense analytics on Apache Spark.

The package loads landed JSON feed pages into a month-partitioned Parquet
lake, keeps a load ledger, stages and classifies offenses as violent,
property or other, publishes partitioned and sorted fact tables, and answers
the dashboard questions (trend, worst areas, offense breakdown) plus data
quality audits, all as Spark DataFrame plans.

Subpackages:

* ``functions`` - column expressions: month arithmetic and offense labels.
* ``sources``   - readers for the lake, landed feed pages and the live feed.
* ``operators`` - DataFrame -> DataFrame transforms, analytics and audits.
* ``plans``     - table writers, the ledger and the refresh workflows.
* ``streaming`` - Structured Streaming pick-up of landed feed pages.
* ``jobs``      - one ``(spark, data_dir)`` entry point per named query.
"""

__version__ = "0.1.0"
