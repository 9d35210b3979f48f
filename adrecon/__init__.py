"""adrecon: reconcile advertising media plans with ad-server delivery on Spark.

The library answers one question at any scale: what did each ad placement
cost on each day, given what was planned and what was delivered?  Every
step is a plain ``DataFrame -> DataFrame`` function built from Spark SQL
built-ins, so Catalyst can push filters into scans, prune columns and pick
join strategies, and the work spreads over the cluster.

Packages:

* ``adrecon.sources``   readers: stored tables, raw delivery reports, plan
  CSV exports, saved report-catalog pages, a remote planning view.
* ``adrecon.sinks``     writers: CSV export, append, partition replacement
  and key-wise merges into stored Parquet tables.
* ``adrecon.functions`` column expressions: month labels, enum cleaning,
  text-to-number parsing and the pricing rules.
* ``adrecon.operators`` the relational steps: plan flattening, delivery
  roll-up, plan matching, costing, quality checks, reports, time series,
  estimates and the catalog lookups.
* ``adrecon.plans``     complete jobs over a folder of tables, each a
  function of ``(spark, tables_dir)``.
* ``adrecon.streaming`` Structured Streaming versions of ingest, validation
  and the running totals.
"""

__version__ = "0.1.0"
