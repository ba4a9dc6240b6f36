"""The command line: argument checks and a conversion run."""

from __future__ import annotations

import os

from tidemark import cli


def test_convert_usage_error_writes_nothing(scratch, capsys):
    assert cli.main(["convert", os.path.join(scratch, "in")]) == 2
    assert "usage" in capsys.readouterr().err
    assert os.listdir(scratch) == []


def test_convert_run_reports_rows(spark, scratch, capsys):
    src = os.path.join(scratch, "in")
    spark.createDataFrame([(1, "x"), (2, None)], "n int, s string").write.option("header", "true").csv(src)
    assert cli.main(["convert", src, os.path.join(scratch, "out")]) == 0
    assert "Converted 2 rows" in capsys.readouterr().out
    assert spark.read.parquet(os.path.join(scratch, "out")).count() == 2
