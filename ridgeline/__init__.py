"""ridgeline: batch and streaming analytics of card transactions, regional
demographics, road works and person records, written as Spark DataFrame jobs.

Layout:

* ``sources``   declared schemas, table readers, CSV/JSON/partitioned file I/O
* ``functions`` native column expressions (calendar months, PESEL, Luhn, ...)
* ``operators`` reusable DataFrame operators (dedup, grouped stats, top-N, ...)
* ``plans``     the analyses and jobs, each a function of DataFrames
* ``streaming`` Structured Streaming versions of the transaction jobs

Every analysis takes DataFrames and returns a lazy DataFrame; nothing is
collected to the Spark driver. Each also has a ``*_job(spark, tables_dir)``
form that reads the stored tables with declared schemas.
"""

__version__ = "0.1.0"
