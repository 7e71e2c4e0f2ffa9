"""The stream that passes raw rows on without copies."""

from datetime import datetime, timedelta

import pytest
from oracle import assert_same_rows, scale_dir

from barforge.schemas import RAW_SCHEMA
from barforge.sources.tables import read_raw_table
from barforge.streaming.distinct import DISTINCT_LOADS_SQL, stream_distinct_loads

NOON = datetime(2026, 3, 2, 12)


def row(data, minutes=None, ticker="A", period="1d"):
    return (data, ticker, period, "1d", None if minutes is None else NOON + timedelta(minutes=minutes))


@pytest.fixture
def stream(spark, tmp_path):
    """Land rows as one more file, run the stream, and return all rows passed so far."""

    def run(rows):
        spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "raw"))
        passed = stream_distinct_loads(spark, *(str(tmp_path / name) for name in ("raw", "passed", "seen", "checkpoint")))
        return sorted(map(tuple, passed.collect()), key=repr)

    return run


def test_copies_that_arrive_together(stream):
    passing = [row("x", 0), row("x", 61 + 60), row("x", 0, "B"), row("x", 0, None), row(None, 0), row("x"), row("x ", 5)]
    copies = [row("x", 0), row("x", 60), row("x", 61 + 60), row(None, 30), row("x"), row("x", 1, None)]
    assert stream(passing + copies) == sorted(passing, key=repr)


def test_copies_that_arrive_later(stream):
    first = [row("x", 0), row("y", 0), row("z")]
    assert stream(first) == sorted(first, key=repr)
    late = [row("new", -600), row("y", 90)]
    assert stream([*late, row("x", 0), row("x", 20), row("x", -20), row("z")]) == sorted(first + late, key=repr)
    # By now nothing is remembered of the first rows' hour, and of the last one everything.
    assert stream([row("y", 80), row("y", 95), row("y", 200)]) == sorted([*first, *late, row("y", 200)], key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_whole_table(spark, scale, tmp_path):
    read_raw_table(spark, scale_dir(scale)).coalesce(1).write.parquet(str(tmp_path / "raw"))
    folders = [str(tmp_path / name) for name in ("raw", "passed", "seen", "checkpoint")]
    stream_distinct_loads(spark, *folders)
    assert assert_same_rows(stream_distinct_loads(spark, *folders), scale_dir(scale), DISTINCT_LOADS_SQL)
