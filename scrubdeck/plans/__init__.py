"""End-to-end jobs over a folder of listing tables, one function per report.

Every job takes ``(spark, data_dir)`` - ``data_dir`` holds the tables as
``<name>.parquet`` - and returns a DataFrame.  Jobs whose purpose is a written
table write it below the session's shared checkpoint folder and return it read
back, so the returned frame has no lineage to recompute.
"""
