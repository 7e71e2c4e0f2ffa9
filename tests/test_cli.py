from datetime import date

import pytest

from barforge.cli import convert, find_job, main


def test_parameters_take_the_type_of_their_default():
    fn = find_job("volume_leaders")
    assert convert(fn, ["start=2026-01-02", "k=5"]) == {"start": date(2026, 1, 2), "k": 5}
    with pytest.raises(SystemExit):
        convert(fn, ["nope=1"])
    with pytest.raises(SystemExit):
        find_job("not_a_job")


def test_runs_a_job_and_writes_parquet(spark, sf01, tmp_path):
    out = str(tmp_path / "leaders")
    main(["volume_leaders", sf01, out, "k=3"])
    assert spark.read.parquet(out).count() == 3
