"""The command line lists jobs and runs one over a data folder."""

import os

from incidentflow.__main__ import job_names, main


def test_list_names_every_job_and_live_stream(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert set(job_names()) <= set(listed) and {"console", "upsert"} <= set(listed)
    assert "top_countries" in listed and "_running" not in listed


def test_run_one_job(spark, data_root, capsys):
    assert main(["top_countries", f"{data_root}/sf0.001", "--rows", "3"]) == 0
    out = capsys.readouterr().out
    assert "country_txt" in out and "rank" in out
