"""Jobs that turn the raw table into curated bars and say what was dropped."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.operators import curate
from barforge.sources import store
from barforge.sources.tables import read_raw_table, spread_rows


def raw_loads(spark: SparkSession, root: str) -> DataFrame:
    """The raw table, spread over the cluster for parsing when it is few files."""
    return spread_rows(read_raw_table(spark, root))


def curate_prices(
    spark: SparkSession, root: str, inserted_at: datetime | None = None
) -> DataFrame:
    """One clean typed daily bar per symbol and date from all raw loads, stamped with the time of the run."""
    return curate.curate_prices(raw_loads(spark, root), inserted_at)


def explode_raw_bars(spark: SparkSession, root: str) -> DataFrame:
    """Every landed bar element as a typed row, before cleaning or one-per-key."""
    return curate.explode_payloads(raw_loads(spark, root)).select(*curate.EXPLODED_COLUMNS)


def quarantine_rejected_bars(
    spark: SparkSession, root: str, quarantine_path: str | None = None
) -> DataFrame:
    """Exploded bars that curation drops, each with the first reason that applies.

    The rows are written to the quarantine table at `quarantine_path` (a new
    folder under the checkpoint root when omitted) and returned from it.
    """
    bars = curate.explode_payloads(raw_loads(spark, root))
    rejected = (
        bars.withColumn("reason", curate.rejection_reason())
        .where(F.col("reason").isNotNull())
        .select(*curate.EXPLODED_COLUMNS, "reason")
    )
    return store.write_new(rejected, quarantine_path, "quarantine-bars")


def point_in_time_bars(
    spark: SparkSession,
    root: str,
    as_of_ts: datetime = datetime.fromisoformat("2026-03-01T00:00:00+00:00"),
    inserted_at: datetime | None = None,
) -> DataFrame:
    """The curated table as it was known at `as_of_ts`, from the loads landed by then.

    The time filter sits on the raw scan, before any payload is parsed, and
    is pushed to the Parquet reader.
    """
    raw = read_raw_table(spark, root).where(
        F.col("load_timestamp") <= F.lit(as_of_ts).cast("timestamp")
    )
    return curate.curate_prices(spread_rows(raw), inserted_at)


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, used by the tests as an independent
# check. They read views named after the tables (raw_loads, ...). DuckDB's
# JSON reader coerces quoted numbers, so each field's JSON type is checked
# explicitly to give the same null-on-mistype rule.


def _sql_double(key: str) -> str:
    path = f"'$.\"{key}\"'"
    return (
        f"CASE json_type(e, {path}) WHEN 'DOUBLE' THEN TRY_CAST(json_extract(e, {path}) AS DOUBLE) "
        f"WHEN 'BIGINT' THEN TRY_CAST(json_extract(e, {path}) AS DOUBLE) "
        f"WHEN 'UBIGINT' THEN TRY_CAST(json_extract(e, {path}) AS DOUBLE) "
        f"WHEN 'VARCHAR' THEN CASE json_extract_string(e, {path}) "
        f"WHEN 'NaN' THEN CAST('NaN' AS DOUBLE) WHEN 'Infinity' THEN CAST('Infinity' AS DOUBLE) "
        f"WHEN '-Infinity' THEN CAST('-Infinity' AS DOUBLE) END END"
    )


def _sql_long(key: str) -> str:
    path = f"'$.\"{key}\"'"
    return (
        f"CASE WHEN json_type(e, {path}) IN ('BIGINT', 'UBIGINT') "
        f"THEN TRY_CAST(json_extract(e, {path}) AS BIGINT) END"
    )


# Every bar element of every raw row, typed as the Spark parser types it.
EXPLODED_BARS_SQL = f"""
raw_parsed AS (
  SELECT ticker, request_interval, load_timestamp, TRY_CAST(data AS JSON) AS j
  FROM raw_loads
),
raw_elems AS (
  SELECT ticker, request_interval, load_timestamp,
    CASE WHEN json_type(j) = 'ARRAY'
              AND list_bool_and(list_transform(json_extract(j, '$[*]'),
                                               lambda x: json_type(x) IN ('OBJECT', 'NULL')))
         THEN json_extract(j, '$[*]')
         WHEN json_type(j) = 'OBJECT' THEN [j] END AS elems
  FROM raw_parsed
),
raw_unnested AS (
  SELECT ticker, request_interval, load_timestamp,
         unnest(elems) AS e, generate_subscripts(elems, 1) - 1 AS position
  FROM raw_elems WHERE len(elems) > 0
),
exploded AS (
  SELECT ticker, request_interval, load_timestamp, CAST(position AS INTEGER) AS position,
    json_extract_string(e, '$.Date') AS date_text,
    CASE WHEN regexp_full_match(json_extract_string(e, '$.Date'), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         THEN CAST(try_strptime(json_extract_string(e, '$.Date'), '%Y-%m-%d') AS DATE) END AS "Date",
    {_sql_double("Open")} AS "Open",
    {_sql_double("High")} AS "High",
    {_sql_double("Low")} AS "Low",
    {_sql_double("Close")} AS "Close",
    {_sql_double("Adj Close")} AS "Adj_Close",
    {_sql_long("Volume")} AS "Volume"
  FROM raw_unnested
),
clean_bars AS (
  SELECT ticker AS "Symbol", "Date", "Open", "High", "Low", "Close", "Adj_Close", "Volume",
         ticker AS "Ticker", load_timestamp AS "Load_Timestamp"
  FROM exploded
  WHERE request_interval = '1d' AND "Date" IS NOT NULL AND "Volume" IS NOT NULL
    AND "Open" IS NOT NULL AND NOT isnan("Open") AND "High" IS NOT NULL AND NOT isnan("High")
    AND "Low" IS NOT NULL AND NOT isnan("Low") AND "Close" IS NOT NULL AND NOT isnan("Close")
)"""

# Curated bars, stamped as by a run on 2026-10-01.
CURATED_BARS_SQL = (
    EXPLODED_BARS_SQL
    + """,
curated AS (
  SELECT *, TIMESTAMPTZ '2026-10-01 00:00:00+00' AS "Inserted_At" FROM clean_bars
  QUALIFY row_number() OVER (PARTITION BY "Symbol", "Date" ORDER BY "Load_Timestamp" DESC NULLS LAST,
      "Open" DESC NULLS LAST, "High" DESC NULLS LAST, "Low" DESC NULLS LAST,
      "Close" DESC NULLS LAST, "Adj_Close" DESC NULLS LAST, "Volume" DESC NULLS LAST) = 1
)"""
)

CURATE_PRICES_SQL = "WITH " + CURATED_BARS_SQL + "\nSELECT * FROM curated"

EXPLODE_RAW_BARS_SQL = "WITH " + EXPLODED_BARS_SQL + "\nSELECT * FROM exploded"

QUARANTINE_REJECTED_BARS_SQL = "WITH " + EXPLODED_BARS_SQL + """
SELECT *, CASE WHEN request_interval IS DISTINCT FROM '1d' THEN 'interval'
               WHEN "Date" IS NULL THEN 'date'
               WHEN "Open" IS NULL OR "High" IS NULL OR "Low" IS NULL OR "Close" IS NULL
                    OR "Volume" IS NULL THEN 'missing'
               ELSE 'nan' END AS reason
FROM exploded
WHERE request_interval IS DISTINCT FROM '1d' OR "Date" IS NULL OR "Volume" IS NULL
   OR "Open" IS NULL OR "High" IS NULL OR "Low" IS NULL OR "Close" IS NULL
   OR isnan("Open") OR isnan("High") OR isnan("Low") OR isnan("Close")"""

POINT_IN_TIME_BARS_SQL = CURATE_PRICES_SQL.replace(
    "FROM raw_loads",
    "FROM raw_loads WHERE load_timestamp <= TIMESTAMPTZ '2026-03-01 00:00:00+00'",
)
