"""The command-line entry runs a job and reports, shows or saves its result."""

import tempfile

from snapmart.__main__ import main


def test_cli_counts_and_saves(spark, data_root, capsys):
    main(["club_moves", f"{data_root}/sf0.01"])
    assert capsys.readouterr().out.startswith("club_moves: ")
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/best"
    main(["best_rated_club", f"{data_root}/sf0.01", "--save", target, "--format", "csv"])
    saved = spark.read.option("header", "true").csv(target).collect()
    assert len(saved) == 1 and saved[0]["clubname"]
