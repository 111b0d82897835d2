"""Ready-made jobs over the standard tables in one folder.

Each job is a function ``(spark, base_dir) -> DataFrame`` that reads ``{base_dir}/{table}.parquet`` with
declared schemas and returns a lazy DataFrame; callers decide whether to show, write or collect it.
The deployment settings the jobs use (subject rules, limits, routes) are in ``plans.settings``.
"""
