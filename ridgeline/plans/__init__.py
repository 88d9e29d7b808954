"""The analyses and jobs.

Each analysis is a function of DataFrames returning a lazy DataFrame. Each
has a ``*_job(spark, tables_dir)`` companion that reads the stored tables
with declared schemas and, for jobs that write tables, writes them under a
fresh run folder of the session's shared checkpoint directory.
"""
