"""Results that a job needs more than once, kept as Parquet in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from privara.session import new_run_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once and read back: later steps neither recompute it nor depend on the executors that made it."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
