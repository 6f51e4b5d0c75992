"""Queries over a folder of tables, and the end-to-end jobs.

Every query function takes ``(spark, data_dir)``, reads the tables it needs
from ``<data_dir>/<table>.parquet`` and returns a DataFrame. The ``run_*``
jobs read arbitrary input paths and write result files. Modules also hold
reference SQL (``*_SQL`` constants) that states a query's result over the
same tables, used to test the Spark plans against another engine.
"""
