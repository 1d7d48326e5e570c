"""Jobs: each composes operators into one end-to-end task over named tables.

Every job here takes ``(spark, tables_dir)``, where ``tables_dir`` holds one
Parquet folder per input table (``person_records.parquet``, ...), and returns
a DataFrame. Jobs that store results write them under a fresh folder below
the session's checkpoint directory and return what they read back.
"""
