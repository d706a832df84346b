"""The command line runs a job and writes its table."""

from __future__ import annotations

from loomtext.__main__ import main


def test_report_command_writes_the_table(spark, tables, scratch, capsys):
    out = f"{scratch}/label_counts"
    assert main(["--out", out, "report", "label_counts", tables]) == 0
    assert f"wrote {out}" in capsys.readouterr().out
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{tables}/headlines.parquet").where("label IS NOT NULL").select("label").distinct().count()


def test_test_command_reports_accuracy(spark, tables, scratch):
    out = f"{scratch}/evaluation"
    assert main(["--out", out, "test", tables]) == 0
    row = spark.read.parquet(out).collect()[0]
    assert row.n_rows % 16 == 0
    assert row.hits + row.n_bad <= row.n_rows
