"""The football-ratings warehouse, composed from the generic functions and operators.

Every public job takes ``(spark, tables_dir)``, where ``tables_dir`` is a folder
holding one ``<table>.parquet`` per input table, and returns a DataFrame.
"""
