"""The command line lists reports and writes one as Parquet."""

from edgetally.__main__ import main, report_names
from tests.conftest import data_folder


def test_list_names_every_report(capsys):
    main(["--list"])
    names = capsys.readouterr().out.split()
    assert "usage_totals" in names and "script_references" in names
    assert names == report_names()


def test_report_written_as_parquet(spark, scratch):
    out = f"{scratch}/unused"
    main(["unused_assets", data_folder("sf0.001"), out])
    assert spark.read.parquet(out).columns == ["asset"]
