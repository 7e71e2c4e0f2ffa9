"""Audit, history and estimate reports over the raw table, provider and target."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.operators import audit as U
from barforge.operators import history as H
from barforge.operators import sketches as S
from barforge.operators.curate import clean_bars, curate_prices
from barforge.operators.extract import active_symbols, require_rows
from barforge.plans.curation import CURATED_BARS_SQL, EXPLODED_BARS_SQL, raw_loads
from barforge.plans.defaults import RUN_INSERTED_AT
from barforge.sources import store
from barforge.sources.scratch import new_folder
from barforge.sources.tables import read_raw_table, read_table

log = logging.getLogger(__name__)


def preview_raw(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first n raw rows in a fixed order, whole and untruncated."""
    return U.preview(read_raw_table(spark, root), n)


def raw_json_validity(spark: SparkSession, root: str) -> DataFrame:
    """Each landed payload classified as a schemaless JSON value."""
    return U.raw_json_validity(raw_loads(spark, root))


def split_rejects(spark: SparkSession, root: str, rejects_path: str | None = None) -> DataFrame:
    """Raw rows flagged when their data cannot be stored as JSON; an empty batch raises.

    The flagged batch is materialised once; its rejected rows are also kept
    as a separate table at `rejects_path` (a new scratch folder when
    omitted), and their count is logged.
    """
    require_rows(read_raw_table(spark, root), "raw rows in the batch")
    flagged = store.materialize(U.split_rejects(raw_loads(spark, root)), "split")
    rejected = store.write_new(flagged.where("rejected"), rejects_path, "rejected-raw")
    log.info("raw rows rejected: %d", rejected.count())
    return flagged


def payload_status_report(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker: usable loads, error envelopes, empty and broken loads."""
    return U.payload_status(raw_loads(spark, root))


def loads_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Per landing day: loads, tickers, bars, envelopes and unusable loads."""
    return U.loads_per_day(raw_loads(spark, root))


def load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker counts of a transform run, with the run totals logged.

    The per-ticker table is written once to the checkpoint folder; the
    totals are read from it and logged, and the written table is returned.
    """
    audit = U.load_audit(raw_loads(spark, root))
    path = new_folder(spark, "load-audit")
    audit.write.parquet(path)
    stored = spark.read.parquet(path)
    totals = U.audit_totals(stored).first()
    log.info(
        "load audit: raw=%s parsed=%s clean=%s curated=%s envelopes=%s tickers=%s",
        totals["raw_rows"], totals["parsed_bars"], totals["clean_bars"],
        totals["curated_rows"], totals["envelopes"], totals["tickers"],
    )
    return stored


def validate_raw_loads(spark: SparkSession, root: str, quarantine_path: str | None = None) -> DataFrame:
    """Raw rows that break the load contract, with their issue codes.

    The failing rows are written to the quarantine table at
    `quarantine_path` (a new scratch folder when omitted) and returned from it.
    """
    failing = U.validate_raw(read_table(spark, root, "raw_loads"))
    return store.write_new(failing, quarantine_path, "quarantine-raw")


def provider_bar_validation(spark: SparkSession, root: str) -> DataFrame:
    """Provider rows that are suspect before packing, with their issue codes."""
    return U.validate_provider(read_table(spark, root, "provider_bars"))


def target_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """How plain appends have repeated bars in the target."""
    return U.target_duplicates(read_table(spark, root, "price_history"))


def unknown_tickers(spark: SparkSession, root: str) -> DataFrame:
    """Loaded tickers that are not on the symbol list."""
    return U.unknown_tickers(
        read_table(spark, root, "raw_loads").select("ticker"), read_table(spark, root, "symbol_universe")
    )


def universe_without_data(spark: SparkSession, root: str) -> DataFrame:
    """Active symbols without any clean curated bar, with what their loads said."""
    raw = raw_loads(spark, root)
    symbols = active_symbols(read_table(spark, root, "symbol_universe"))
    return U.universe_without_data(symbols, raw, clean_bars(raw).select("Symbol").distinct())


def bar_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Bars whose values changed between loads."""
    return H.restatements(clean_bars(raw_loads(spark, root)))


def bar_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Every bar's versions across loads with validity intervals."""
    return H.version_history(clean_bars(raw_loads(spark, root)))


def first_vs_latest_values(spark: SparkSession, root: str) -> DataFrame:
    """Keys where the first-written and the latest bar differ."""
    return H.first_vs_latest(clean_bars(raw_loads(spark, root)))


def provider_vs_raw_diff(spark: SparkSession, root: str) -> DataFrame:
    """Provider's latest bars against the bars curated from landed JSON."""
    provider = H.dedup_provider(read_table(spark, root, "provider_bars"))
    complete = provider.where(
        ~F.isnan("Open") & ~F.isnan("High") & ~F.isnan("Low") & ~F.isnan("Close")
        & F.col("Volume").isNotNull()
    ).withColumnRenamed("ticker", "Symbol")
    raw_side = curate_prices(raw_loads(spark, root), RUN_INSERTED_AT)
    return H.compare_bars(complete, raw_side, ("only_provider", "only_raw"), null_keys_match=False)


def reconcile_raw_target(spark: SparkSession, root: str) -> DataFrame:
    """What raw history says each bar should be against what the target holds."""
    expected = curate_prices(raw_loads(spark, root), RUN_INSERTED_AT)
    held = H.repair_duplicates(read_table(spark, root, "price_history"))
    return H.compare_bars(expected, held, ("missing_in_target", "missing_in_raw"), null_keys_match=True)


def approx_distinct_bar_dates(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct dates covered by each symbol's clean bars."""
    return S.approx_distinct_dates(clean_bars(raw_loads(spark, root)))


def approx_volume_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median and 95th percentile of daily volume per symbol."""
    return S.approx_volume_quantiles(curate_prices(raw_loads(spark, root), RUN_INSERTED_AT))


def approx_heavy_tickers(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Tickers that dominate the raw table, with estimated rows and bytes."""
    return S.heavy_tickers(read_table(spark, root, "raw_loads"), share)


def sample_bars_per_symbol(
    spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """A reproducible random sample of curated bars from every symbol."""
    return S.sample_per_symbol(curate_prices(raw_loads(spark, root), RUN_INSERTED_AT), fraction, seed)


# ---------------------------------------------------------------------------
# DuckDB statements of the same reports, for the tests.

PREVIEW_RAW_SQL = """SELECT data, ticker, request_period, request_interval, load_timestamp FROM raw_loads
ORDER BY ticker ASC NULLS FIRST, load_timestamp ASC NULLS FIRST, data ASC NULLS FIRST LIMIT 5"""

TARGET_DUPLICATE_REPORT_SQL = """SELECT "Symbol", "Date", count(*) AS copies,
  count(DISTINCT ("Open", "High", "Low", "Close", "Adj_Close", "Volume")) AS versions,
  min("Inserted_At") AS first_inserted, max("Inserted_At") AS last_inserted, max("Load_Timestamp") AS last_load
FROM price_history GROUP BY 1, 2 HAVING count(*) > 1"""

UNKNOWN_TICKERS_SQL = r"""SELECT ticker, count(*) AS loads,
  upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')) IN
    (SELECT upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) FROM symbol_universe) AS near_match
FROM raw_loads WHERE ticker IS NOT NULL AND ticker NOT IN (SELECT symbol FROM symbol_universe)
GROUP BY ticker"""

BAR_RESTATEMENTS_SQL = "WITH " + EXPLODED_BARS_SQL + """
SELECT "Symbol", "Date",
  count(DISTINCT ("Open", "High", "Low", "Close", "Adj_Close", "Volume")) AS versions,
  count(DISTINCT "Load_Timestamp") AS loads,
  list_filter([
    CASE WHEN count(DISTINCT ROW("Open")) > 1 THEN 'Open' END,
    CASE WHEN count(DISTINCT ROW("High")) > 1 THEN 'High' END,
    CASE WHEN count(DISTINCT ROW("Low")) > 1 THEN 'Low' END,
    CASE WHEN count(DISTINCT ROW("Close")) > 1 THEN 'Close' END,
    CASE WHEN count(DISTINCT ROW("Adj_Close")) > 1 THEN 'Adj_Close' END,
    CASE WHEN count(DISTINCT ROW("Volume")) > 1 THEN 'Volume' END], lambda x: x IS NOT NULL) AS changed,
  min("Load_Timestamp") AS first_load, max("Load_Timestamp") AS last_load
FROM clean_bars GROUP BY 1, 2 HAVING count(DISTINCT ("Open", "High", "Low", "Close", "Adj_Close", "Volume")) > 1"""

_KEYS_EQ = 'a."Symbol" IS NOT DISTINCT FROM b."Symbol" AND a."Date" = b."Date"'


def _DIFF(a: str, b: str) -> str:
    cases = ", ".join(
        f"""CASE WHEN {a}."{c}" IS DISTINCT FROM {b}."{c}" THEN '{c}' END"""
        for c in ["Open", "High", "Low", "Close", "Adj_Close", "Volume"]
    )
    return f"list_filter([{cases}], lambda x: x IS NOT NULL)"


FIRST_VS_LATEST_VALUES_SQL = "WITH " + EXPLODED_BARS_SQL + """,
f AS (SELECT * FROM clean_bars QUALIFY row_number() OVER (PARTITION BY "Symbol", "Date"
      ORDER BY "Load_Timestamp" ASC NULLS FIRST, "Open" DESC NULLS LAST, "High" DESC NULLS LAST,
      "Low" DESC NULLS LAST, "Close" DESC NULLS LAST, "Adj_Close" DESC NULLS LAST, "Volume" DESC NULLS LAST) = 1),
l AS (SELECT * FROM clean_bars QUALIFY row_number() OVER (PARTITION BY "Symbol", "Date"
      ORDER BY "Load_Timestamp" DESC NULLS LAST, "Open" DESC NULLS LAST, "High" DESC NULLS LAST,
      "Low" DESC NULLS LAST, "Close" DESC NULLS LAST, "Adj_Close" DESC NULLS LAST, "Volume" DESC NULLS LAST) = 1)
SELECT a."Symbol", a."Date", a."Close" AS first_close, b."Close" AS latest_close,
  a."Adj_Close" AS first_adj, b."Adj_Close" AS latest_adj, a."Load_Timestamp" AS first_load,
  b."Load_Timestamp" AS latest_load
FROM f a JOIN l b ON """ + _KEYS_EQ + "\nWHERE len(" + _DIFF("a", "b") + ") > 0"

RECONCILE_RAW_TARGET_SQL = "WITH " + CURATED_BARS_SQL + """,
held AS (SELECT * FROM price_history QUALIFY row_number() OVER (PARTITION BY "Symbol", "Date"
      ORDER BY "Load_Timestamp" DESC NULLS LAST, "Inserted_At" DESC NULLS LAST, "Open" DESC NULLS LAST,
      "High" DESC NULLS LAST, "Low" DESC NULLS LAST, "Close" DESC NULLS LAST,
      "Adj_Close" DESC NULLS LAST, "Volume" DESC NULLS LAST) = 1),
j AS (SELECT coalesce(a."Symbol", b."Symbol") AS "Symbol", coalesce(a."Date", b."Date") AS "Date",
        CASE WHEN b."Date" IS NULL THEN 'missing_in_target' WHEN a."Date" IS NULL THEN 'missing_in_raw'
             WHEN len(""" + _DIFF("a", "b") + """) > 0 THEN 'differs' END AS status,
        CASE WHEN a."Date" IS NOT NULL AND b."Date" IS NOT NULL THEN """ + _DIFF("a", "b") + """
             ELSE []::VARCHAR[] END AS diff_columns
      FROM curated a FULL OUTER JOIN held b ON """ + _KEYS_EQ + """)
SELECT * FROM j WHERE status IS NOT NULL"""


def split_events(spark: SparkSession, root: str) -> DataFrame:
    """Stock splits detected from restated prices and volumes across loads."""
    return H.split_events(clean_bars(raw_loads(spark, root)))


def restatement_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol and restating load, how many bars it changed and by how much."""
    return H.restatement_summary(H.version_history(clean_bars(raw_loads(spark, root))))


# DuckDB's isnan() can report false for NaN read straight from a Parquet
# column, so the provider statements below test NaN through its text form.

# Per raw row: validity, kind and envelope facts as DuckDB sees the text.
RAW_FACTS_SQL = r"""raw_facts AS (
  SELECT data, ticker, request_period, request_interval, load_timestamp,
    CASE WHEN json_valid(data) THEN data::JSON END AS j
  FROM raw_loads
),
raw_kinds AS (
  SELECT *,
    CASE json_type(j) WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' WHEN 'VARCHAR' THEN 'string'
      WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' WHEN 'DOUBLE' THEN 'number'
      WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number' END AS kind,
    coalesce(json_type(j) = 'OBJECT' AND json_exists(j, '$.error'), false) AS is_env,
    CASE WHEN json_type(j) = 'OBJECT' AND json_exists(j, '$.error') THEN json_extract_string(j, '$.error') END AS err,
    CASE WHEN json_type(j) = 'ARRAY'
              AND list_bool_and(list_transform(json_extract(j, '$[*]'), lambda x: json_type(x) IN ('OBJECT', 'NULL')))
         THEN json_array_length(j) WHEN json_type(j) = 'OBJECT' THEN 1 ELSE 0 END AS n_bars
  FROM raw_facts
)"""

RAW_JSON_VALIDITY_SQL = f"""WITH {RAW_FACTS_SQL}
SELECT ticker, load_timestamp, kind,
  CASE WHEN kind = 'array' THEN CAST(json_array_length(j) AS INTEGER) END AS n_elements, err AS error
FROM raw_kinds"""

SPLIT_REJECTS_SQL = r"""SELECT data, ticker, request_period, request_interval, load_timestamp,
  data IS NULL OR regexp_full_match(data, '\s*') OR NOT json_valid(data) AS rejected,
  CASE WHEN data IS NULL THEN 'null' WHEN regexp_full_match(data, '\s*') THEN 'empty'
       WHEN NOT json_valid(data) THEN 'invalid_json' END AS reason
FROM raw_loads"""

_LAST_ERROR = """(SELECT err FROM raw_kinds e WHERE e.is_env AND e.ticker IS NOT DISTINCT FROM {t}
   ORDER BY e.load_timestamp DESC NULLS LAST, e.err ASC NULLS FIRST LIMIT 1)"""

PAYLOAD_STATUS_REPORT_SQL = f"""WITH {RAW_FACTS_SQL},
flags AS (SELECT *,
  coalesce((kind = 'array' AND list_bool_or(list_transform(json_extract(j, '$[*]'), lambda x: json_type(x) = 'OBJECT')))
           OR (kind = 'object' AND NOT is_env), false) AS ok,
  coalesce((kind = 'array' AND json_array_length(j) = 0) OR kind = 'null', false) AS empty
  FROM raw_kinds)
SELECT ticker, count(*) AS loads, count(*) FILTER (WHERE ok) AS ok_loads,
  count(*) FILTER (WHERE is_env) AS error_loads, count(*) FILTER (WHERE empty) AS empty_loads,
  count(*) FILTER (WHERE NOT (ok OR is_env OR empty)) AS broken_loads,
  {_LAST_ERROR.format(t="f.ticker")} AS last_error
FROM flags f GROUP BY ticker"""

LOADS_PER_DAY_SQL = f"""WITH {RAW_FACTS_SQL}
SELECT CAST(timezone('UTC', load_timestamp) AS DATE) AS load_date, count(*) AS loads, count(DISTINCT ticker) AS tickers,
  CAST(sum(n_bars) AS BIGINT) AS bars, count(*) FILTER (WHERE is_env) AS envelopes,
  count(*) FILTER (WHERE n_bars = 0) AS unusable
FROM raw_kinds GROUP BY 1"""

LOAD_AUDIT_SQL = "WITH " + CURATED_BARS_SQL + ",\n" + RAW_FACTS_SQL + """,
parts AS (
  SELECT ticker, 1 AS raw_row, 0 AS parsed, 0 AS clean, 0 AS curated, CAST(is_env AS INTEGER) AS env,
         NULL::DATE AS d FROM raw_kinds
  UNION ALL SELECT ticker, 0, 1, 0, 0, 0, NULL FROM exploded
  UNION ALL SELECT "Symbol", 0, 0, 1, 0, 0, NULL FROM clean_bars
  UNION ALL SELECT "Symbol", 0, 0, 0, 1, 0, "Date" FROM curated
)
SELECT ticker, sum(raw_row)::BIGINT AS raw_rows, sum(parsed)::BIGINT AS parsed_bars,
  sum(clean)::BIGINT AS clean_bars, sum(curated)::BIGINT AS curated_rows, sum(env)::BIGINT AS envelopes,
  min(d) AS first_date, max(d) AS last_date
FROM parts GROUP BY ticker"""

VALIDATE_RAW_LOADS_SQL = r"""SELECT data, ticker, request_period, request_interval, load_timestamp, issues FROM (
  SELECT *, list_sort(list_filter([
    CASE WHEN ticker IS NULL THEN 'null_ticker' END,
    CASE WHEN ticker <> upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')) THEN 'unclean_ticker' END,
    CASE WHEN request_interval IS DISTINCT FROM '1d' THEN 'bad_interval' END,
    CASE WHEN coalesce(request_period NOT IN ('10y', '1y', '1mo', '5d', '1d'), true) THEN 'bad_period' END,
    CASE WHEN load_timestamp IS NULL THEN 'null_load_timestamp' END,
    CASE WHEN count(*) OVER (PARTITION BY data, ticker, request_period, request_interval, load_timestamp) > 1
         THEN 'repeated_row' END], lambda x: x IS NOT NULL)) AS issues
  FROM raw_loads
) WHERE len(issues) > 0"""

PROVIDER_BAR_VALIDATION_SQL = r"""SELECT fetch_id, ticker, "Date", issues FROM (
  SELECT *, list_sort(list_filter([
    CASE WHEN CAST("Open" AS VARCHAR) = 'nan' OR CAST("High" AS VARCHAR) = 'nan' OR CAST("Low" AS VARCHAR) = 'nan' OR CAST("Close" AS VARCHAR) = 'nan' THEN 'nan_price' END,
    CASE WHEN CAST("Adj_Close" AS VARCHAR) = 'nan' THEN 'nan_adj' END,
    CASE WHEN "Volume" IS NULL THEN 'null_volume' END,
    CASE WHEN dayofweek("Date") IN (0, 6) THEN 'weekend' END,
    CASE WHEN count(*) OVER (PARTITION BY fetch_id, "Date") > 1 THEN 'repeated_in_fetch' END,
    CASE WHEN ticker <> upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')) THEN 'unclean_ticker' END,
    CASE WHEN "High" < "Low" AND NOT CAST("High" AS VARCHAR) = 'nan' AND NOT CAST("Low" AS VARCHAR) = 'nan' THEN 'high_below_low' END],
    lambda x: x IS NOT NULL)) AS issues
  FROM provider_bars
) WHERE len(issues) > 0"""

UNIVERSE_WITHOUT_DATA_SQL = "WITH " + CURATED_BARS_SQL + ",\n" + RAW_FACTS_SQL + """,
symbols AS (SELECT DISTINCT symbol FROM symbol_universe WHERE is_active)
SELECT s.symbol, (SELECT count(*) FROM raw_loads r WHERE r.ticker = s.symbol) AS loads,
  """ + _LAST_ERROR.format(t="s.symbol") + """ AS last_error
FROM symbols s WHERE s.symbol NOT IN (SELECT "Symbol" FROM curated WHERE "Symbol" IS NOT NULL)"""

BAR_VERSION_HISTORY_SQL = "WITH " + EXPLODED_BARS_SQL + """,
t AS (SELECT * FROM clean_bars WHERE "Load_Timestamp" IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY "Symbol", "Date", "Load_Timestamp" ORDER BY "Open" DESC NULLS LAST,
        "High" DESC NULLS LAST, "Low" DESC NULLS LAST, "Close" DESC NULLS LAST, "Adj_Close" DESC NULLS LAST,
        "Volume" DESC NULLS LAST) = 1),
c AS (SELECT *, lag(ROW("Open", "High", "Low", "Close", "Adj_Close", "Volume"))
        OVER (PARTITION BY "Symbol", "Date" ORDER BY "Load_Timestamp") AS prev FROM t),
s AS (SELECT * FROM c WHERE prev IS NULL
        OR prev IS DISTINCT FROM ROW("Open", "High", "Low", "Close", "Adj_Close", "Volume"))
SELECT "Symbol", "Date", CAST(row_number() OVER w AS INTEGER) AS version, "Load_Timestamp" AS valid_from,
  lead("Load_Timestamp") OVER w AS valid_to, lead("Load_Timestamp") OVER w IS NULL AS is_current,
  "Open", "High", "Low", "Close", "Adj_Close", "Volume"
FROM s WINDOW w AS (PARTITION BY "Symbol", "Date" ORDER BY "Load_Timestamp")"""

PROVIDER_VS_RAW_DIFF_SQL = "WITH " + CURATED_BARS_SQL + """,
p AS (SELECT ticker AS "Symbol", * EXCLUDE (ticker) FROM provider_bars
      QUALIFY row_number() OVER (PARTITION BY ticker, "Date" ORDER BY fetched_at DESC,
        "Open" DESC NULLS LAST, "High" DESC NULLS LAST, "Low" DESC NULLS LAST, "Close" DESC NULLS LAST,
        "Adj_Close" DESC NULLS LAST, "Volume" DESC NULLS LAST, fetch_id DESC) = 1),
a AS (SELECT * FROM p WHERE NOT CAST("Open" AS VARCHAR) = 'nan' AND NOT CAST("High" AS VARCHAR) = 'nan' AND NOT CAST("Low" AS VARCHAR) = 'nan'
      AND NOT CAST("Close" AS VARCHAR) = 'nan' AND "Volume" IS NOT NULL),
j AS (SELECT coalesce(a."Symbol", b."Symbol") AS "Symbol", coalesce(a."Date", b."Date") AS "Date",
        CASE WHEN b."Date" IS NULL THEN 'only_provider' WHEN a."Date" IS NULL THEN 'only_raw'
             WHEN len(""" + _DIFF("a", "b") + """) > 0 THEN 'differs' END AS status,
        CASE WHEN a."Date" IS NOT NULL AND b."Date" IS NOT NULL THEN """ + _DIFF("a", "b") + """
             ELSE []::VARCHAR[] END AS diff_columns
      FROM a FULL OUTER JOIN curated b ON a."Symbol" = b."Symbol" AND a."Date" = b."Date")
SELECT * FROM j WHERE status IS NOT NULL"""


def load_latency_report(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol, the delay in days between a new bar's date and its first delivery."""
    return H.load_latency(clean_bars(raw_loads(spark, root)))


LOAD_LATENCY_REPORT_SQL = "WITH " + EXPLODED_BARS_SQL + """,
first_seen AS (SELECT "Symbol", "Date", min(CAST(timezone('UTC', "Load_Timestamp") AS DATE)) AS first_day
               FROM clean_bars WHERE "Load_Timestamp" IS NOT NULL GROUP BY 1, 2),
start AS (SELECT "Symbol", min(first_day) AS start_day FROM first_seen GROUP BY 1),
fresh AS (SELECT f."Symbol", first_day - f."Date" AS days FROM first_seen f
          JOIN start s ON f."Symbol" IS NOT DISTINCT FROM s."Symbol" WHERE f."Date" >= s.start_day)
SELECT "Symbol", count(*) AS new_bars, CAST(min(days) AS INTEGER) AS min_days,
  CAST(max(days) AS INTEGER) AS max_days, avg(days) AS avg_days,
  count(*) FILTER (WHERE days <= 1) / count(*) AS within_1d
FROM fresh GROUP BY 1"""

RESTATEMENT_SUMMARY_SQL = f"""WITH versions AS ({BAR_VERSION_HISTORY_SQL}),
changes AS (SELECT *, lag("Close") OVER w AS old_close, lag("Adj_Close") OVER w AS old_adj FROM versions
            WINDOW w AS (PARTITION BY "Symbol", "Date" ORDER BY version))
SELECT "Symbol", valid_from AS load_timestamp, count(*) AS changed_bars,
  median(CASE WHEN isfinite("Close") AND isfinite(old_close) AND old_close <> 0
              THEN "Close" / old_close - 1 END) AS close_change,
  median(CASE WHEN isfinite("Adj_Close") AND isfinite(old_adj) AND old_adj <> 0
              THEN "Adj_Close" / old_adj - 1 END) AS adj_change
FROM changes WHERE version > 1 GROUP BY 1, 2"""
