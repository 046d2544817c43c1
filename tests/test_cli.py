import json
import os

import pytest

from smallarea.__main__ import JOBS, main


@pytest.mark.parametrize("job", sorted(job for job, (_, inputs) in JOBS.items() if list(inputs) == ["tables"]))
def test_each_job_runs_from_the_command_line(spark, sf0001, tmp_out, capsys, job):
    assert main([job, "--tables", sf0001, "--out", tmp_out]) == 0
    report = json.loads(capsys.readouterr().out)
    assert report
    assert os.listdir(tmp_out)
