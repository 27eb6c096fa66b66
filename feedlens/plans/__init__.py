"""Jobs over a folder of input tables: read, run the operators, store, read back.

Each function here takes ``(spark, tables_dir)`` plus keyword parameters, and
returns a DataFrame. Jobs that store a table write under the session's shared
folder (``spark.checkpoint.dir``) unless given a location.
"""
