"""The command-line runner writes a job's result to the output folder."""

from __future__ import annotations

from privara.__main__ import JOBS, main
from privara.session import new_run_dir


def test_cli_writes_result(spark, sf0001):
    out = f"{new_run_dir(spark, 'cli')}/distinct_subjects"
    assert main(["distinct_subjects", sf0001, out]) == 0
    expected = JOBS["distinct_subjects"](spark, sf0001).count()
    assert spark.read.parquet(out).count() == expected > 0
