"""The command line lists queries and runs one into a new output folder."""

import pytest

from vidpulse.__main__ import main


def test_list_names_every_query(capsys):
    main(["list"])
    names = capsys.readouterr().out.split()
    assert "top_by_growth" in names and "stream_view_metrics" in names


def test_run_writes_a_new_output_and_refuses_to_replace_it(spark, sf0001, tmp_path):
    out = str(tmp_path / "top")
    main(["run", "top_by_growth", sf0001, "--out", out])
    assert spark.read.parquet(out).count() > 0
    with pytest.raises(Exception):
        main(["run", "top_by_growth", sf0001, "--out", out])
