"""lakeline: a medallion-style event pipeline on Apache Spark.

Raw event deliveries land in Bronze with their lineage, are typed, validated and
deduplicated into Silver, aggregated into Gold daily metrics, and feed a regression
forest trained, scored and recorded with Spark ML.  Every stage is a DataFrame
job, so it runs unchanged from a laptop to a large cluster.
"""

__version__ = "0.1.0"
