"""Complete jobs, each a function of ``(spark, tables_dir)``.

``tables_dir`` is a folder holding one Parquet table per name
(``placements.parquet``, ``delivery.parquet``, ``landed_files.parquet`` and
the catalog tables).  Run parameters default to the values in
``adrecon.plans.defaults`` and can be passed as keywords.
"""
