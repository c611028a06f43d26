"""The command line over the small tables."""

from farebox.plans import cli


def test_report_to_parquet(spark, sf0001, tmp_path):
    out = str(tmp_path / "years")
    cli.main(["report", "distinct_years", "--tables", sf0001, "--out", out])
    assert sorted(r["year"] for r in spark.read.parquet(out).collect()) == [2015, 2016]


def test_clean_command_publishes_table(spark, sf0001, tmp_path):
    cli.main(["clean", "--tables", sf0001, "--out", str(tmp_path / "run"), "--table", "cli_clean_probe"])
    table = spark.read.table("cli_clean_probe")
    assert table.count() == spark.read.parquet(str(tmp_path / "run" / "clean_trips")).count() > 0
    assert spark.read.parquet(str(tmp_path / "run" / "quality_counts")).count() == 1


def test_every_report_is_offered():
    names = cli._report_names()
    assert "daily_summary" in names and "file_freshness" in names and "clean" not in names
