"""Plan shape and partitioning properties of the flagship curation."""

import math
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barforge.functions.payload import bar_struct, encode_bars, parse_bars
from barforge.operators import curate
from barforge.plans import curation
from barforge.sources.tables import read_raw, table_path


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_parses_once_without_python(spark, sf01):
    plan = physical_plan(curation.curate_prices(spark, sf01))
    assert plan.count("Generate ") == 1
    assert "Python" not in plan and "ArrowEval" not in plan
    exchanges = [line for line in plan.splitlines() if "Exchange " in line]
    assert len([e for e in exchanges if "hashpartitioning" in e]) == 1
    assert len(exchanges) <= 2
    assert "WindowGroupLimit" in plan


def test_interval_filter_reaches_the_scan(spark, sf01):
    plan = physical_plan(curation.curate_prices(spark, sf01))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "PushedFilters: [IsNotNull(request_interval), EqualTo(request_interval,1d)]" in scan
    assert "request_period" not in scan.split("ReadSchema")[1]


def test_result_does_not_depend_on_partitioning(spark, sf01):
    raw = read_raw(spark, table_path(sf01, "raw_loads"))
    a = curate.curate_prices(raw.repartition(1))
    for other in (raw.repartition(13, "ticker"), raw.repartition(5)):
        b = curate.curate_prices(other)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


prices = st.one_of(
    st.none(), st.floats(allow_nan=True, allow_infinity=True, width=64),
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    bars=st.lists(
        st.tuples(
            st.dates(),
            prices, prices, prices, prices, prices,
            st.one_of(st.none(), st.integers(min_value=-(2**63), max_value=2**63 - 1)),
        ),
        min_size=1,
        max_size=6,
    )
)
def test_encoding_then_parsing_returns_the_bars(spark, bars):
    df = spark.createDataFrame(
        bars, "Date date, Open double, High double, Low double, Close double, Adj_Close double, Volume long"
    )
    packed = df.agg(encode_bars(F.collect_list(bar_struct(F.col("Date")))).alias("data"))
    back = packed.select(F.inline(parse_bars(F.col("data")))).collect()

    def norm(v):
        return "NaN" if isinstance(v, float) and math.isnan(v) else v

    expected = Counter((d.isoformat(), *map(norm, rest)) for d, *rest in bars)
    got = Counter((r["Date"], *(norm(r[c]) for c in ["Open", "High", "Low", "Close", "Adj Close", "Volume"])) for r in back)
    assert got == expected
