"""Jobs: read the review tables from a folder, compose operators, return a DataFrame.

Each job takes ``(spark, tables_dir)``, where ``tables_dir`` holds one
``<name>.parquet`` per table.  Jobs that must write (the clean table, saved
models, run records) write under a fresh folder inside the session's shared
``spark.checkpoint.dir``.  Reference SQL for DuckDB sits beside the job it
checks, as module constants.
"""
