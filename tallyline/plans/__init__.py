"""Named jobs over a folder of input tables.

Each function takes ``(spark, tables_dir, ...)`` and returns a DataFrame; the
folder holds ``amount_messages``, ``text_messages``, ``amount_files``,
``text_files``, ``hash_snapshot`` and ``list_snapshot`` as Parquet.  Where a
job's result can be stated in SQL, a DuckDB query over the same tables sits
beside it as a module constant ending in ``_SQL``.
"""
