"""The daily fetch, cut down to what the target lacks."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.functions.dates import as_date, period_start
from barforge.operators import extract as X
from barforge.operators.curate import stamp_load
from barforge.operators.delta import FULL, delta_bars, last_held_bars
from barforge.plans.defaults import RUN_DAY
from barforge.plans.extraction import FETCH_HISTORY_SQL
from barforge.schemas import DEFAULT_PERIOD, RAW_COLUMNS, REQUEST_PERIODS
from barforge.sources import store
from barforge.sources.scratch import new_folder
from barforge.sources.tables import read_table


def _reaching_back_to(first: F.Column, as_of: date) -> F.Column:
    """The shortest standard request period whose answer includes the date."""
    periods = sorted(REQUEST_PERIODS, key=lambda p: ({"d": 0, "mo": 1, "y": 2}[p.lstrip("0123456789")], len(p), p))
    fits = [F.when(period_start(as_date(as_of), p) < first, F.lit(p)) for p in periods]
    return F.coalesce(*fits, F.lit(DEFAULT_PERIOD))


def delta_extract(
    spark: SparkSession,
    root: str,
    raw_dir: str | None = None,
    as_of: date = RUN_DAY,
    load_ts: datetime | None = None,
) -> DataFrame:
    """Fetch and land all ten years for new or restated symbols, for others only the days since their last bar.

    One raw row is appended to `raw_dir` (a new folder unless given) for each symbol
    that has bars to land. An empty symbol list raises. Returns the landed bars with
    the mode of their symbol.
    """
    symbols = X.require_rows(X.active_symbols(read_table(spark, root, "symbol_universe")), "symbols to fetch")
    held = store.materialize(last_held_bars(read_table(spark, root, "price_history"), as_of), "held")
    bars = store.materialize(delta_bars(read_table(spark, root, "provider_bars"), symbols, held, as_of), "delta")
    first = bars.groupBy("ticker").agg(F.first("mode").alias("mode"), F.min("Date").alias("first"))
    period = F.when(F.col("mode") == FULL, DEFAULT_PERIOD).otherwise(_reaching_back_to(F.col("first"), as_of))
    packed = X.pack_payloads(bars, ["ticker"]).join(first, "ticker")
    landed = stamp_load(packed, DEFAULT_PERIOD, at=load_ts).withColumn("request_period", period)
    store.append(landed.select(*RAW_COLUMNS), raw_dir or new_folder(spark, "raw"))
    return bars


#: The bars to land, over the views symbol_universe, provider_bars and price_history.
DELTA_EXTRACT_SQL = f"""WITH answer AS ({FETCH_HISTORY_SQL}),
held AS (
  SELECT * FROM price_history WHERE "Date" < DATE '2026-09-30'
  QUALIFY row_number() OVER (PARTITION BY "Symbol" ORDER BY "Date" DESC, "Load_Timestamp" DESC NULLS LAST,
    "Inserted_At" DESC NULLS LAST, "Open" DESC NULLS LAST, "High" DESC NULLS LAST, "Low" DESC NULLS LAST,
    "Close" DESC NULLS LAST, "Adj_Close" DESC NULLS LAST, "Volume" DESC NULLS LAST) = 1
),
same AS (
  SELECT a.ticker, a."Date" AS since FROM answer a JOIN held h ON h."Symbol" = a.ticker AND h."Date" = a."Date"
  WHERE nullif(a."Close", 'NaN'::DOUBLE) IS NOT DISTINCT FROM nullif(h."Close", 'NaN'::DOUBLE)
    AND nullif(a."Adj_Close", 'NaN'::DOUBLE) IS NOT DISTINCT FROM nullif(h."Adj_Close", 'NaN'::DOUBLE)
)
SELECT a.ticker, CASE WHEN s.since IS NULL THEN 'full' ELSE 'delta' END AS mode,
  a."Date", a."Open", a."High", a."Low", a."Close", a."Adj_Close", a."Volume"
FROM answer a LEFT JOIN same s ON s.ticker = a.ticker WHERE s.since IS NULL OR a."Date" > s.since"""
