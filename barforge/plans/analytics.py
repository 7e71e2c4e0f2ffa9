"""Reports over the curated history, each computed from all raw loads."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barforge.operators import analytics as A
from barforge.operators.correlation import block_count
from barforge.operators.correlation import return_correlations as correlate
from barforge.operators.curate import curate_prices as curate
from barforge.operators.extract import active_symbols
from barforge.plans.curation import CURATED_BARS_SQL, raw_loads
from barforge.plans.defaults import RUN_DAY, RUN_INSERTED_AT
from barforge.schemas import REQUEST_PERIODS
from barforge.sources.tables import read_raw_table, read_table


def curated(spark: SparkSession, root: str) -> DataFrame:
    return curate(raw_loads(spark, root), RUN_INSERTED_AT)


def daily_returns(spark: SparkSession, root: str) -> DataFrame:
    """Close-to-close and adjusted daily returns per symbol."""
    return A.daily_returns(curated(spark, root))


def moving_averages(spark: SparkSession, root: str) -> DataFrame:
    """20- and 50-bar simple moving averages of the adjusted close."""
    return A.moving_averages(curated(spark, root), (20, 50))


def rolling_volatility(spark: SparkSession, root: str) -> DataFrame:
    """20-bar rolling volatility of adjusted daily returns."""
    return A.rolling_volatility(A.daily_returns(curated(spark, root)), 20)


def weekly_bars(spark: SparkSession, root: str) -> DataFrame:
    """One OHLCV bar per symbol and Monday-to-Sunday week."""
    return A.rollup_bars(curated(spark, root), "week")


def monthly_bars(spark: SparkSession, root: str) -> DataFrame:
    """One OHLCV bar per symbol and calendar month."""
    return A.rollup_bars(curated(spark, root), "month")


def top_movers_by_day(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per trading date, the k symbols with the largest absolute daily return."""
    return A.top_movers(A.daily_returns(curated(spark, root)), k)


def volume_leaders(
    spark: SparkSession, root: str, start: date = date(2025, 10, 1), end: date = RUN_DAY, k: int = 20
) -> DataFrame:
    """Symbols ranked by mean daily volume between start and end, inclusive."""
    return A.volume_leaders(curated(spark, root), start, end, k)


def as_of_close(spark: SparkSession, root: str, as_of: date = RUN_DAY) -> DataFrame:
    """Every active symbol's last known close on or before `as_of`."""
    symbols = active_symbols(read_table(spark, root, "symbol_universe"))
    return A.as_of_close(symbols, curated(spark, root), as_of)


def stale_symbols(spark: SparkSession, root: str, as_of: date = RUN_DAY, max_days: int = 4) -> DataFrame:
    """Active symbols whose curated history stops more than `max_days` before `as_of`."""
    symbols = active_symbols(read_table(spark, root, "symbol_universe"))
    return A.stale_symbols(symbols, curated(spark, root), as_of, max_days)


def max_drawdown(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's largest peak-to-trough fall of the adjusted close."""
    return A.max_drawdown(curated(spark, root))


def adjusted_ohlc(spark: SparkSession, root: str) -> DataFrame:
    """Open, high and low on the same adjusted basis as the adjusted close."""
    return A.adjusted_ohlc(curated(spark, root))


def adjustment_events(spark: SparkSession, root: str) -> DataFrame:
    """Dividend adjustment steps inferred from the adjusted-to-raw close ratio."""
    return A.adjustment_events(curated(spark, root))


def ohlc_sanity_report(spark: SparkSession, root: str) -> DataFrame:
    """Curated bars with implausible prices or volume, kept, with issue codes."""
    return A.ohlc_sanity(curated(spark, root))


def symbol_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Span of each symbol's history and the trading days in it without a bar."""
    return A.symbol_coverage(curated(spark, root))


def trading_day_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive missing trading days inside each symbol's history."""
    return A.trading_day_gaps(curated(spark, root))


def latest_bar_per_symbol(spark: SparkSession, root: str) -> DataFrame:
    """The most recent curated bar of each symbol."""
    return A.latest_bars(curated(spark, root)).select(
        "Symbol", "Date", "Open", "High", "Low", "Close", "Adj_Close", "Volume", "Load_Timestamp"
    )


# ---------------------------------------------------------------------------
# DuckDB statements of the same reports, for the tests.

_W = 'OVER (PARTITION BY "Symbol" ORDER BY "Date")'
_RET = f"""returns AS (
  SELECT "Symbol", "Date", lag("Date") {_W} AS prev_date,
    CASE WHEN lag("Close") {_W} <> 0 THEN "Close" / lag("Close") {_W} - 1 END AS ret,
    CASE WHEN lag("Adj_Close") {_W} <> 0 THEN "Adj_Close" / lag("Adj_Close") {_W} - 1 END AS adj_ret
  FROM curated
)"""

DAILY_RETURNS_SQL = f"WITH {CURATED_BARS_SQL},\n{_RET}\nSELECT * FROM returns"



def _ROWS(n: int) -> str:
    return f'OVER (PARTITION BY "Symbol" ORDER BY "Date" ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)'


MOVING_AVERAGES_SQL = f"""WITH {CURATED_BARS_SQL}
SELECT "Symbol", "Date",
  CASE WHEN count(CASE WHEN NOT isnan("Adj_Close") THEN 1 END) {_ROWS(20)} = 20 THEN avg("Adj_Close") {_ROWS(20)} END AS sma_20,
  CASE WHEN count(CASE WHEN NOT isnan("Adj_Close") THEN 1 END) {_ROWS(50)} = 50 THEN avg("Adj_Close") {_ROWS(50)} END AS sma_50
FROM curated"""

ROLLING_VOLATILITY_SQL = f"""WITH {CURATED_BARS_SQL},
{_RET}
SELECT "Symbol", "Date",
  CASE WHEN count(CASE WHEN isfinite(adj_ret) THEN 1 END) {_ROWS(20)} = 20
       THEN stddev_samp(adj_ret) {_ROWS(20)} END AS vol_20
FROM returns"""


def _rollup_sql(start: str, name: str) -> str:
    return f"""WITH {CURATED_BARS_SQL}
SELECT "Symbol", {start} AS {name}, arg_min_null("Open", "Date") AS "Open", max("High") AS "High",
  min("Low") AS "Low", arg_max_null("Close", "Date") AS "Close", arg_max_null("Adj_Close", "Date") AS "Adj_Close",
  sum("Volume")::BIGINT AS "Volume", count(*) AS n_bars
FROM curated GROUP BY ALL"""


WEEKLY_BARS_SQL = _rollup_sql("CAST(date_trunc('week', \"Date\") AS DATE)", "week_start")
MONTHLY_BARS_SQL = _rollup_sql("CAST(date_trunc('month', \"Date\") AS DATE)", "month_start")

TOP_MOVERS_BY_DAY_SQL = f"""WITH {CURATED_BARS_SQL},
{_RET}
SELECT "Date", CAST(rank AS INTEGER) AS rank, "Symbol", ret FROM (
  SELECT *, row_number() OVER (PARTITION BY "Date" ORDER BY abs(ret) DESC, "Symbol") AS rank
  FROM returns WHERE "Symbol" IS NOT NULL AND isfinite(ret)
) WHERE rank <= 10"""

VOLUME_LEADERS_SQL = f"""WITH {CURATED_BARS_SQL}
SELECT CAST(row_number() OVER (ORDER BY avg_volume DESC, "Symbol") AS INTEGER) AS rank, * FROM (
  SELECT "Symbol", avg("Volume") AS avg_volume, count(*) AS n_bars FROM curated
  WHERE "Symbol" IS NOT NULL AND "Date" BETWEEN DATE '2025-10-01' AND DATE '2026-09-30'
  GROUP BY 1
) QUALIFY rank <= 20"""

_ACTIVE = "symbols AS (SELECT DISTINCT symbol FROM symbol_universe WHERE is_active)"

AS_OF_CLOSE_SQL = f"""WITH {CURATED_BARS_SQL}, {_ACTIVE},
last AS (SELECT "Symbol", "Date", "Close", "Adj_Close" FROM curated WHERE "Date" <= DATE '2026-09-30'
         QUALIFY row_number() OVER (PARTITION BY "Symbol" ORDER BY "Date" DESC) = 1)
SELECT s.symbol, l."Date" AS price_date, l."Close", l."Adj_Close"
FROM symbols s LEFT JOIN last l ON l."Symbol" = s.symbol"""

STALE_SYMBOLS_SQL = f"""WITH {CURATED_BARS_SQL}, {_ACTIVE},
last AS (SELECT "Symbol", max("Date") AS last_date FROM curated WHERE "Date" <= DATE '2026-09-30' GROUP BY 1)
SELECT s.symbol, l.last_date, CAST(DATE '2026-09-30' - l.last_date AS INTEGER) AS days_stale
FROM symbols s LEFT JOIN last l ON l."Symbol" = s.symbol
WHERE l.last_date IS NULL OR DATE '2026-09-30' - l.last_date > 4"""

MAX_DRAWDOWN_SQL = f"""WITH {CURATED_BARS_SQL},
kept AS (SELECT "Symbol", "Date", "Adj_Close" FROM curated
         WHERE "Symbol" IS NOT NULL AND isfinite("Adj_Close") AND "Adj_Close" > 0),
run AS (SELECT *, max("Adj_Close") OVER (PARTITION BY "Symbol" ORDER BY "Date"
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak FROM kept),
dd AS (SELECT *, "Adj_Close" / peak - 1 AS dd FROM run),
worst AS (SELECT "Symbol", arg_min(struct_pack(dd := dd, d := "Date", p := peak),
                                  struct_pack(dd := dd, d := "Date")) AS w FROM dd GROUP BY 1)
SELECT w."Symbol", (w.w).dd AS max_drawdown,
  (SELECT min(k."Date") FROM kept k WHERE k."Symbol" = w."Symbol" AND k."Adj_Close" = (w.w).p
     AND k."Date" <= (w.w).d) AS peak_date,
  (w.w).d AS trough_date
FROM worst w"""

ADJUSTED_OHLC_SQL = f"""WITH {CURATED_BARS_SQL}
SELECT "Symbol", "Date",
  CASE WHEN ok THEN "Open" * ("Adj_Close" / "Close") END AS adj_open,
  CASE WHEN ok THEN "High" * ("Adj_Close" / "Close") END AS adj_high,
  CASE WHEN ok THEN "Low" * ("Adj_Close" / "Close") END AS adj_low,
  CASE WHEN ok THEN "Adj_Close" END AS adj_close
FROM (SELECT *, "Adj_Close" IS NOT NULL AND NOT isnan("Adj_Close") AND isfinite("Close")
                AND "Close" <> 0 AS ok FROM curated)"""

ADJUSTMENT_EVENTS_SQL = f"""WITH {CURATED_BARS_SQL},
kept AS (SELECT "Symbol", "Date", "Adj_Close" / "Close" AS ratio FROM curated
         WHERE isfinite("Close") AND isfinite("Adj_Close") AND "Close" <> 0),
steps AS (SELECT "Symbol", "Date" AS ex_date, lag("Date") {_W} AS prev_date,
                 lag(ratio) {_W} / ratio AS factor FROM kept)
SELECT * FROM steps WHERE prev_date IS NOT NULL AND abs(factor - 1) > 0.0001"""

OHLC_SANITY_REPORT_SQL = f"""WITH {CURATED_BARS_SQL},
flags AS (SELECT "Symbol", "Date", list_sort(list_filter([
    CASE WHEN "High" < "Low" THEN 'high_below_low' END,
    CASE WHEN "Open" > "High" OR "Open" < "Low" THEN 'open_outside' END,
    CASE WHEN "Close" > "High" OR "Close" < "Low" THEN 'close_outside' END,
    CASE WHEN "Open" <= 0 OR "High" <= 0 OR "Low" <= 0 OR "Close" <= 0 THEN 'non_positive' END,
    CASE WHEN isinf("Open") OR isinf("High") OR isinf("Low") OR isinf("Close")
              OR coalesce(isinf("Adj_Close"), false) THEN 'infinite' END,
    CASE WHEN "Volume" = 0 THEN 'zero_volume' END,
    CASE WHEN "Volume" < 0 THEN 'negative_volume' END,
    CASE WHEN "Adj_Close" IS NULL OR isnan("Adj_Close") THEN 'null_adj' END], lambda x: x IS NOT NULL)) AS issues
  FROM curated)
SELECT * FROM flags WHERE len(issues) > 0"""

_TRADING = "(dayofweek(d) BETWEEN 1 AND 5 AND NOT ((month(d) = 1 AND day(d) = 1) OR (month(d) = 7 AND day(d) = 4) OR (month(d) = 12 AND day(d) = 25)))"

SYMBOL_COVERAGE_SQL = f"""WITH {CURATED_BARS_SQL},
per AS (SELECT "Symbol", min("Date") AS first_date, max("Date") AS last_date, count(*) AS n_bars
        FROM curated GROUP BY 1),
cal AS (SELECT p."Symbol", CAST(g.d AS DATE) AS d FROM per p,
        LATERAL (SELECT unnest(generate_series(p.first_date, p.last_date, INTERVAL 1 DAY)) AS d) g),
exp AS (SELECT c."Symbol", count(*) FILTER (WHERE {_TRADING}) AS expected_days,
               count(*) FILTER (WHERE {_TRADING} AND b."Date" IS NULL) AS missing_days
        FROM cal c LEFT JOIN curated b ON b."Symbol" IS NOT DISTINCT FROM c."Symbol" AND b."Date" = c.d
        GROUP BY 1)
SELECT p.*, e.expected_days, e.missing_days FROM per p JOIN exp e ON e."Symbol" IS NOT DISTINCT FROM p."Symbol" """

TRADING_DAY_GAPS_SQL = f"""WITH {CURATED_BARS_SQL},
per AS (SELECT "Symbol", min("Date") AS first_date, max("Date") AS last_date FROM curated GROUP BY 1),
cal AS (SELECT p."Symbol", CAST(g.d AS DATE) AS d FROM per p,
        LATERAL (SELECT unnest(generate_series(p.first_date, p.last_date, INTERVAL 1 DAY)) AS d) g),
tdays AS (SELECT c."Symbol", c.d, b."Date" IS NULL AS missing,
                 row_number() OVER (PARTITION BY c."Symbol" ORDER BY c.d) AS tn
          FROM cal c LEFT JOIN curated b ON b."Symbol" IS NOT DISTINCT FROM c."Symbol" AND b."Date" = c.d
          WHERE {_TRADING}),
miss AS (SELECT *, tn - row_number() OVER (PARTITION BY "Symbol" ORDER BY d) AS grp FROM tdays WHERE missing)
SELECT "Symbol", min(d) AS gap_start, max(d) AS gap_end, count(*) AS missing_days
FROM miss GROUP BY "Symbol", grp"""

LATEST_BAR_PER_SYMBOL_SQL = f"""WITH {CURATED_BARS_SQL}
SELECT "Symbol", "Date", "Open", "High", "Low", "Close", "Adj_Close", "Volume", "Load_Timestamp"
FROM curated QUALIFY row_number() OVER (PARTITION BY "Symbol" ORDER BY "Date" DESC) = 1"""


def return_correlations(
    spark: SparkSession, root: str, min_days: int = 60, block_size: int = 32
) -> DataFrame:
    """Pairwise correlations of daily adjusted returns over common dates.

    The block count only shapes the work, not the result; it is sized from
    the raw table's tickers, so the payloads are parsed once.
    """
    n_symbols = read_raw_table(spark, root).select("ticker").distinct().count()
    blocks = block_count(n_symbols, block_size)
    return correlate(A.daily_returns(curated(spark, root)), min_days, blocks=blocks)


RETURN_CORRELATIONS_SQL = f"""WITH {CURATED_BARS_SQL},
{_RET},
r AS (SELECT "Symbol", "Date", adj_ret FROM returns WHERE "Symbol" IS NOT NULL AND isfinite(adj_ret))
SELECT a."Symbol" AS symbol_a, b."Symbol" AS symbol_b, count(*) AS n_days,
  CASE WHEN var_samp(a.adj_ret) > 0 AND var_samp(b.adj_ret) > 0 THEN corr(a.adj_ret, b.adj_ret) END AS corr
FROM r a JOIN r b ON a."Date" = b."Date" AND a."Symbol" < b."Symbol"
GROUP BY 1, 2 HAVING count(*) >= 60"""


def market_correlation(spark: SparkSession, root: str, n: int = 60) -> DataFrame:
    """Rolling 60-bar correlation of each symbol's adjusted returns with the market's."""
    return A.market_correlation(A.daily_returns(curated(spark, root)), n)


MARKET_CORRELATION_SQL = f"""WITH {CURATED_BARS_SQL},
{_RET},
kept AS (SELECT "Symbol", "Date", adj_ret FROM returns WHERE "Symbol" IS NOT NULL),
market AS (SELECT "Date", avg(adj_ret) AS market_ret FROM kept WHERE isfinite(adj_ret) GROUP BY 1),
j AS (SELECT k.*, m.market_ret FROM kept k LEFT JOIN market m USING ("Date"))
SELECT "Symbol", "Date", market_ret,
  CASE WHEN count(CASE WHEN isfinite(adj_ret) AND market_ret IS NOT NULL THEN 1 END) {_ROWS(60)} = 60
        AND stddev_samp(adj_ret) {_ROWS(60)} * stddev_samp(market_ret) {_ROWS(60)} > 0
       THEN corr(adj_ret, market_ret) {_ROWS(60)} END AS corr_60
FROM j"""


def gap_refetch_requests(spark: SparkSession, root: str, as_of: date = RUN_DAY) -> DataFrame:
    """Each run of missing trading days with the shortest request period that refills it."""
    gaps = A.trading_day_gaps(curated(spark, root))
    return A.gap_refetch_requests(gaps, as_of, REQUEST_PERIODS)


GAP_REFETCH_REQUESTS_SQL = TRADING_DAY_GAPS_SQL.replace(
    'SELECT "Symbol", min(d) AS gap_start, max(d) AS gap_end, count(*) AS missing_days\nFROM miss GROUP BY "Symbol", grp',
    """, gaps AS (SELECT "Symbol", min(d) AS gap_start, max(d) AS gap_end, count(*) AS missing_days
FROM miss GROUP BY "Symbol", grp)
SELECT *, CASE WHEN DATE '2026-09-30' - INTERVAL 1 DAY < gap_start THEN '1d'
               WHEN DATE '2026-09-30' - INTERVAL 5 DAY < gap_start THEN '5d'
               WHEN DATE '2026-09-30' - INTERVAL 1 MONTH < gap_start THEN '1mo'
               WHEN DATE '2026-09-30' - INTERVAL 1 YEAR < gap_start THEN '1y'
               WHEN DATE '2026-09-30' - INTERVAL 10 YEAR < gap_start THEN '10y' END AS request_period
FROM gaps""",
)
