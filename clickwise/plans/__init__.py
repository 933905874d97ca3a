"""End-to-end jobs over the log tables.

Each job is a function ``(spark, root)`` that reads the ``<table>.parquet``
tables under ``root`` and returns a DataFrame; jobs that publish files take
an output folder as well.
"""
