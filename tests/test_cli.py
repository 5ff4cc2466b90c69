import json

import pyarrow as pa
import pytest

from formlens.cli import get_jobs, main


def test_every_job_prints_help(capsys):
    for name in get_jobs():
        with pytest.raises(SystemExit, match="0"):
            main([name, "--help"])
        assert "--data" in capsys.readouterr().out


def test_unreadable_model_exits_with_error_message(spark, data, capsys):
    assert main(["predict_naive_bayes", "--data", data, "--model", "cut_off"]) == 1
    assert "'cut_off' is unreadable" in capsys.readouterr().err
