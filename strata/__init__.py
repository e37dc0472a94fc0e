"""strata: layered (Bronze, Silver, Gold) batch analytics on Spark.

The package snapshots relational tables into Parquet, loads them unchanged into a
Bronze layer, trims them to analysis-ready Silver tables, publishes filtered and
joined Gold tables (twice: a lakehouse Gold rebuilt on every run and a warehouse
Gold built once and refreshed afterwards), and reports on data quality.

Everything is expressed as DataFrame operations so that Catalyst plans the work:

- ``strata.functions``  column helpers (case-insensitive names, flag tests)
- ``strata.operators``  generic DataFrame -> DataFrame operators
- ``strata.sources``    landing snapshots, JDBC extract, ingest, catalog tables
- ``strata.plans``      the card-catalog specs, Gold queries, layer jobs, audits
"""

__all__ = ["functions", "operators", "sources", "plans"]
