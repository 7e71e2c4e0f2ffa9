"""Jobs over the symbol list and the provider's answers, before anything lands."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barforge.operators import extract as X
from barforge.operators.history import dedup_provider
from barforge.plans.defaults import RUN_DAY
from barforge.schemas import DAILY_INTERVAL, DEFAULT_PERIOD
from barforge.sources.tables import read_table


def _symbols(spark: SparkSession, root: str) -> DataFrame:
    return X.active_symbols(read_table(spark, root, "symbol_universe"))


def _provider(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "provider_bars")


def normalize_symbol_universe(spark: SparkSession, root: str) -> DataFrame:
    """The hand-kept symbol list cleaned into one row per symbol."""
    return X.normalize_universe(read_table(spark, root, "symbol_universe"))


def select_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Provider bars of symbols on the active list; an empty list raises."""
    symbols = X.require_rows(_symbols(spark, root), "active symbols")
    return X.select_symbols(_provider(spark, root), symbols)


def lookback_window(
    spark: SparkSession, root: str, as_of: date = date(2026, 3, 27), period: str = "3mo"
) -> DataFrame:
    """Stored target rows dated within the trailing period ending on `as_of`."""
    return X.lookback_window(read_table(spark, root, "price_history"), as_of, period)


def fetch_history(
    spark: SparkSession,
    root: str,
    as_of: date = RUN_DAY,
    period: str = DEFAULT_PERIOD,
    interval: str = DAILY_INTERVAL,
) -> DataFrame:
    """Each listed symbol's daily bars for the period before `as_of`, from the provider table."""
    return X.fetch_history(_provider(spark, root), _symbols(spark, root), as_of, period, interval)


def error_envelopes(
    spark: SparkSession, root: str, as_of: date = RUN_DAY, period: str = DEFAULT_PERIOD
) -> DataFrame:
    """Whether the provider answered each listed symbol, with the envelope if not."""
    return X.error_envelopes(_provider(spark, root), _symbols(spark, root), as_of, period)


def source_availability(
    spark: SparkSession, root: str, as_of: date = RUN_DAY, period: str = "1d"
) -> DataFrame:
    """Per listed symbol, whether the provider has bars for the latest day."""
    return X.source_availability(_provider(spark, root), _symbols(spark, root), as_of, period)


def encode_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Each provider fetch as the JSON payload text that lands in the raw table."""
    return X.encode_fetches(_provider(spark, root))


def pack_payloads_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's latest provider bars as one JSON payload per calendar year."""
    return X.pack_by_year(_provider(spark, root))


def flatten_wide_frame(spark: SparkSession, root: str) -> DataFrame:
    """A wide multi-symbol download as one bar row per symbol and date."""
    return X.flatten_wide(read_table(spark, root, "wide_frames"))


def dedup_provider_bars(spark: SparkSession, root: str) -> DataFrame:
    """Overlapping provider fetches reduced to one bar per symbol and date."""
    return dedup_provider(_provider(spark, root))


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, for the tests.

_ACTIVE = "symbols AS (SELECT DISTINCT symbol FROM symbol_universe WHERE is_active)"

NORMALIZE_SYMBOL_UNIVERSE_SQL = r"""
SELECT upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS symbol, count(*) AS entries,
       bool_or(is_active) AS is_active, min(added_at) AS first_added
FROM symbol_universe WHERE regexp_replace(symbol, '^\s+|\s+$', '', 'g') <> '' GROUP BY 1"""

SELECT_SYMBOLS_SQL = f"""WITH {_ACTIVE}
SELECT * FROM provider_bars WHERE ticker IN (SELECT symbol FROM symbols)"""

LOOKBACK_WINDOW_SQL = """SELECT * FROM price_history
WHERE "Date" > DATE '2026-03-27' - INTERVAL 3 MONTH AND "Date" <= DATE '2026-03-27'"""

FETCH_HISTORY_SQL = f"""WITH {_ACTIVE}
SELECT ticker, "Date", "Open", "High", "Low", "Close", "Adj_Close", "Volume" FROM provider_bars
WHERE ticker IN (SELECT symbol FROM symbols)
  AND "Date" > DATE '2026-09-30' - INTERVAL 10 YEAR AND "Date" < DATE '2026-09-30'
QUALIFY row_number() OVER (PARTITION BY ticker, "Date" ORDER BY fetched_at DESC, fetch_id DESC,
  "Open" DESC NULLS LAST, "High" DESC NULLS LAST, "Low" DESC NULLS LAST, "Close" DESC NULLS LAST,
  "Adj_Close" DESC NULLS LAST, "Volume" DESC NULLS LAST) = 1"""

ERROR_ENVELOPES_SQL = f"""WITH {_ACTIVE},
c AS (SELECT ticker, count(DISTINCT "Date") AS n FROM provider_bars
      WHERE "Date" > DATE '2026-09-30' - INTERVAL 10 YEAR AND "Date" < DATE '2026-09-30' GROUP BY 1)
SELECT s.symbol AS ticker, coalesce(c.n, 0) AS n_bars,
  CASE WHEN coalesce(c.n, 0) = 0 THEN 'No data returned for ' || s.symbol END AS error,
  CASE WHEN coalesce(c.n, 0) = 0 THEN json_object('error', 'No data returned for ' || s.symbol)::VARCHAR END AS payload
FROM symbols s LEFT JOIN c ON c.ticker = s.symbol"""

SOURCE_AVAILABILITY_SQL = f"""WITH {_ACTIVE},
c AS (SELECT ticker, count(*) AS n FROM provider_bars
      WHERE "Date" > DATE '2026-09-30' - INTERVAL 1 DAY AND "Date" <= DATE '2026-09-30' GROUP BY 1)
SELECT s.symbol AS ticker, coalesce(c.n, 0) AS n_bars, coalesce(c.n, 0) > 0 AS is_available
FROM symbols s LEFT JOIN c ON c.ticker = s.symbol"""

DEDUP_PROVIDER_BARS_SQL = """SELECT * FROM provider_bars
QUALIFY row_number() OVER (PARTITION BY ticker, "Date" ORDER BY fetched_at DESC,
  "Open" DESC NULLS LAST, "High" DESC NULLS LAST, "Low" DESC NULLS LAST, "Close" DESC NULLS LAST,
  "Adj_Close" DESC NULLS LAST, "Volume" DESC NULLS LAST, fetch_id DESC) = 1"""

FLATTEN_WIDE_FRAME_SQL = """WITH u AS (
  UNPIVOT wide_frames ON COLUMNS(* EXCLUDE ("Date")) INTO NAME name VALUE v
),
p AS (
  SELECT "Date", regexp_extract(name, '^(Adj_Close|Close|High|Low|Open|Volume)_(.+)$', 1) AS field,
         regexp_extract(name, '^(Adj_Close|Close|High|Low|Open|Volume)_(.+)$', 2) AS ticker, v
  FROM u
)
SELECT ticker, "Date",
  CAST(max(v) FILTER (WHERE field = 'Open') AS DOUBLE) AS "Open",
  CAST(max(v) FILTER (WHERE field = 'High') AS DOUBLE) AS "High",
  CAST(max(v) FILTER (WHERE field = 'Low') AS DOUBLE) AS "Low",
  CAST(max(v) FILTER (WHERE field = 'Close') AS DOUBLE) AS "Close",
  CAST(max(v) FILTER (WHERE field = 'Adj_Close') AS DOUBLE) AS "Adj_Close",
  CAST(max(v) FILTER (WHERE field = 'Volume') AS BIGINT) AS "Volume"
FROM p GROUP BY ticker, "Date" """
