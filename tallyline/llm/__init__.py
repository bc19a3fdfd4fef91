"""Preparing text for language-model training, on Spark.

Each module holds one operator with its own general interface, and a thin job
``f(spark, tables_dir)`` that applies it to a whole table.  Text work runs in
Arrow batches inside tasks; grouping, joining and counting are DataFrame
operations.  Models are fitted on a bounded sample of labelled rows, whose
size is a parameter, and applied to every row.
"""
