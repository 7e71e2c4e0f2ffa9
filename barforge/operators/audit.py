"""Audits of landed loads and of the target: counts, classifications, checks.

Counts are plain grouped aggregates, so each task combines its rows before
the shuffle and a hot ticker costs one partial row per task. Payloads are
parsed at most once per raw row.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge.functions.compare import issue_codes
from barforge.functions.payload import (
    array_texts,
    error_text,
    has_error_key,
    has_object_element,
    json_kind,
    is_one_value,
    json_value,
    object_fields,
    parse_bars,
)
from barforge.operators.curate import explode_payloads, is_complete
from barforge.operators.extract import normalized_symbol
from barforge.schemas import DAILY_INTERVAL, RAW_COLUMNS, REQUEST_PERIODS, VALUE_COLUMNS


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def _maybe_object(data: Column) -> Column:
    """Cheap pre-check: the text starts like a JSON object."""
    return F.coalesce(data.rlike(r"^\s*\{"), F.lit(False))


def is_envelope(data: Column) -> Column:
    """The payload is a JSON object with key `error` (only objects are parsed)."""
    return F.when(_maybe_object(data), has_error_key(object_fields(data))).otherwise(F.lit(False))


def envelope_text(data: Column) -> Column:
    return F.when(_maybe_object(data), error_text(object_fields(data)))


def bar_count(data: Column) -> Column:
    """Number of bar rows the payload explodes to (0 for no usable array)."""
    return F.coalesce(F.size(parse_bars(data)), F.lit(0))


def classify_payloads(raw: DataFrame) -> DataFrame:
    """Each raw row with its payload's JSON kind, array length and error text.

    Arrays and objects are parsed once, into texts from which all else is told.
    """
    data, fields, elements = F.col("data"), F.col("_fields"), F.col("_elements")
    parsed = raw.withColumns({"_fields": object_fields(), "_elements": array_texts()})
    # A text element may begin with a brace too; only then the elements' types are looked up.
    looks = F.exists(elements, lambda x: F.startswith(x, F.lit("{")))
    sure = F.coalesce(has_object_element(json_value(data)), F.lit(True))
    return parsed.select(
        *raw.columns,
        F.when(elements.isNotNull(), "array").when(fields.isNotNull(), "object")
        .when(~data.rlike(r"^\s*[\[{]"), json_kind(data)).alias("kind"),
        F.size(elements).alias("n_elements"),
        error_text(fields).alias("error"),
        has_error_key(fields).alias("has_error"),
        F.when(looks & F.contains(data, F.lit('"{')), sure).otherwise(looks).alias("has_object"),
    )


def with_variant(raw: DataFrame, name: str = "payload") -> DataFrame:
    """Add the payload as a schemaless `variant` column (null when not one JSON value).

    Fields are then read with `try_variant_get`, e.g. `$[0].Close`; the
    column can be stored in Parquet as it is.
    """
    return raw.withColumn(name, json_value(F.col("data")))


def raw_json_validity(raw: DataFrame) -> DataFrame:
    """Kind of each landed payload as a schemaless JSON value."""
    c = classify_payloads(raw)
    return c.select("ticker", "load_timestamp", "kind", "n_elements", "error")


def _latest_error(ts: Column, text: Column, when: Column) -> Column:
    """Error text of the envelope with the latest timestamp (nulls oldest), ties by smallest text."""
    key = F.struct(ts.isNull().alias("no_ts"), (-F.unix_micros(ts)).alias("age"), text.alias("t"))
    return F.min(F.when(when, key))["t"]


def payload_status(raw: DataFrame) -> DataFrame:
    """Per ticker: loads that were usable, error envelopes, empty and broken."""
    c = classify_payloads(raw)
    ok = ((c.kind == "array") & F.coalesce(c.has_object, F.lit(False))) | (
        (c.kind == "object") & ~c.has_error
    )
    err = (c.kind == "object") & c.has_error
    empty = ((c.kind == "array") & (c.n_elements == 0)) | (c.kind == "null")
    flags = c.select(
        "ticker", "load_timestamp", "error",
        F.coalesce(ok, F.lit(False)).alias("ok"),
        F.coalesce(err, F.lit(False)).alias("err"),
        F.coalesce(empty, F.lit(False)).alias("empty"),
    )
    return flags.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("loads"),
        F.count(F.when(F.col("ok"), 1)).alias("ok_loads"),
        F.count(F.when(F.col("err"), 1)).alias("error_loads"),
        F.count(F.when(F.col("empty"), 1)).alias("empty_loads"),
        F.count(F.when(~(F.col("ok") | F.col("err") | F.col("empty")), 1)).alias("broken_loads"),
        _latest_error(F.col("load_timestamp"), F.col("error"), F.col("err")).alias("last_error"),
    )


def split_rejects(raw: DataFrame) -> DataFrame:
    """Every raw row flagged `rejected` when its data cannot be stored as JSON.

    Null data, blank text and anything that is not exactly one JSON value are
    rejected; JSON null, `[]` and envelopes are valid.
    """
    d = F.col("data")
    blank = d.rlike(r"^\s*\z")
    valid = is_one_value(d)
    reason = F.when(d.isNull(), "null").when(blank, "empty").when(~valid, "invalid_json")
    return raw.select(*RAW_COLUMNS, reason.isNotNull().alias("rejected"), reason.alias("reason"))


def loads_per_day(raw: DataFrame) -> DataFrame:
    """Per UTC landing day: loads, distinct tickers, bars, envelopes, unusable loads."""
    per_row = raw.select(
        utc_date(F.col("load_timestamp")).alias("load_date"),
        "ticker",
        bar_count(F.col("data")).alias("bars"),
        is_envelope(F.col("data")).alias("envelope"),
    )
    return per_row.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("loads"),
        F.count_distinct("ticker").alias("tickers"),
        F.sum("bars").cast("long").alias("bars"),
        F.count(F.when(F.col("envelope"), 1)).alias("envelopes"),
        F.count(F.when(F.col("bars") == 0, 1)).alias("unusable"),
    )


def load_audit(raw: DataFrame) -> DataFrame:
    """Per ticker: raw rows, parsed bars, clean bars, curated rows, envelopes, date span.

    One pass over the payloads: a load is counted at its first bar, or at the
    one row it gives without bars. A ticker's curated rows are its distinct
    dates with a clean bar, so no ranking is needed: rows are first counted
    per (ticker, Date, clean) with map-side partial aggregation, which folds
    any number of copies, and then rolled up per ticker.
    """
    is_bar = F.col("position").isNotNull()
    is_load = F.coalesce(F.col("position") == 0, F.lit(True))
    clean = is_bar & F.coalesce(F.col("request_interval") == DAILY_INTERVAL, F.lit(False)) & is_complete()
    per_key = (
        explode_payloads(raw.withColumn("envelope", is_envelope(F.col("data"))), ["envelope"], outer=True)
        .select("ticker", "Date", clean.alias("clean"), is_bar.alias("bar"), is_load.alias("load"), "envelope")
        .groupBy("ticker", "Date", "clean")
        .agg(
            F.count_if("bar").alias("bars"),
            F.count_if("load").alias("loads"),
            F.count_if(F.col("load") & F.col("envelope")).alias("envelopes"),
        )
    )
    return per_key.groupBy("ticker").agg(
        F.sum("loads").alias("raw_rows"),
        F.sum("bars").alias("parsed_bars"),
        F.sum(F.when(F.col("clean"), F.col("bars")).otherwise(0)).alias("clean_bars"),
        F.count_if("clean").alias("curated_rows"),
        F.sum("envelopes").alias("envelopes"),
        F.min(F.when(F.col("clean"), F.col("Date"))).alias("first_date"),
        F.max(F.when(F.col("clean"), F.col("Date"))).alias("last_date"),
    )


def audit_totals(audit: DataFrame) -> DataFrame:
    """Run totals of a per-ticker audit, and the number of tickers."""
    return audit.agg(
        *[F.sum(c).cast("long").alias(c) for c in ("raw_rows", "parsed_bars", "clean_bars", "curated_rows", "envelopes")],
        F.count(F.lit(1)).alias("tickers"),
    )


def preview(raw: DataFrame, n: int = 5) -> DataFrame:
    """The first n raw rows by ticker, load time and data (nulls first).

    A top-n sort: each task keeps its own first n rows before the merge.
    """
    return raw.orderBy(
        F.col("ticker").asc_nulls_first(),
        F.col("load_timestamp").asc_nulls_first(),
        F.col("data").asc_nulls_first(),
    ).limit(n)


def repeated_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """`df` with `repeated`: another row is equal in all `columns` (null equals null).

    Copies are counted with a grouped aggregate, which folds a hot group of
    copies inside each task before the shuffle, and the counts are joined
    back on the null-safe key; a skewed join key is split by adaptive
    execution.
    """
    dup = (
        df.groupBy(*columns).count().where(F.col("count") > 1)
        .select(*[F.col(c).alias(f"_k_{c}") for c in columns])
        .withColumn("_dup", F.lit(True))
    )
    cond = reduce(and_, [df[c].eqNullSafe(dup[f"_k_{c}"]) for c in columns])
    joined = df.join(dup, cond, "left")
    return joined.select(*df.columns, F.coalesce("_dup", F.lit(False)).alias("repeated"))


def validate_raw(raw: DataFrame) -> DataFrame:
    """Raw rows that break the load contract, with sorted issue codes.

    Copies are found by a digest of the payload, so payloads are no keys.
    """
    keyed = raw.select(*RAW_COLUMNS, F.sha2("data", 256).alias("_digest"))
    flagged = repeated_rows(keyed, ["_digest", *(c for c in RAW_COLUMNS if c != "data")])
    t = F.col("ticker")
    checks = [
        ("null_ticker", t.isNull()),
        ("unclean_ticker", t.isNotNull() & (t != normalized_symbol(t))),
        ("bad_interval", F.coalesce(F.col("request_interval") != DAILY_INTERVAL, F.lit(True))),
        ("bad_period", F.coalesce(~F.col("request_period").isin(*REQUEST_PERIODS), F.lit(True))),
        ("null_load_timestamp", F.col("load_timestamp").isNull()),
        ("repeated_row", F.col("repeated")),
    ]
    return (
        flagged.select(*RAW_COLUMNS, issue_codes(checks).alias("issues"))
        .where(F.size("issues") > 0)
    )


def validate_provider(provider: DataFrame) -> DataFrame:
    """Provider bar rows that are suspect before packing, with sorted issue codes.

    Repeats within a fetch are counted with a grouped aggregate and joined
    back, so a bar repeated many times is folded on the map side and a hot
    join key is split by adaptive execution.
    """
    repeats = (
        provider.groupBy("fetch_id", "Date").count().where(F.col("count") > 1)
        .select(F.col("fetch_id").alias("_f"), F.col("Date").alias("_d"), F.lit(True).alias("_rep"))
    )
    provider = provider.join(
        repeats, (provider["fetch_id"] == repeats["_f"]) & (provider["Date"] == repeats["_d"]), "left"
    )
    t = F.col("ticker")
    prices = ["Open", "High", "Low", "Close"]
    nan_price = reduce(lambda a, b: a | b, [F.coalesce(F.isnan(c), F.lit(False)) for c in prices])
    checks = [
        ("nan_price", nan_price),
        ("nan_adj", F.isnan("Adj_Close")),
        ("null_volume", F.col("Volume").isNull()),
        ("weekend", F.dayofweek("Date").isin(1, 7)),
        ("repeated_in_fetch", F.coalesce(F.col("_rep"), F.lit(False))),
        ("unclean_ticker", t != normalized_symbol(t)),
        ("high_below_low", (F.col("High") < F.col("Low")) & ~F.isnan("High") & ~F.isnan("Low")),
    ]
    return (
        provider.select("fetch_id", "ticker", "Date", issue_codes(checks).alias("issues"))
        .where(F.size("issues") > 0)
    )


def target_duplicates(target: DataFrame) -> DataFrame:
    """Keys of the target held more than once: copies, distinct versions, time span."""
    values = F.struct(*VALUE_COLUMNS)
    return (
        target.groupBy("Symbol", "Date")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(values).alias("versions"),
            F.min("Inserted_At").alias("first_inserted"),
            F.max("Inserted_At").alias("last_inserted"),
            F.max("Load_Timestamp").alias("last_load"),
        )
        .where(F.col("copies") > 1)
    )


def unknown_tickers(raw: DataFrame, universe: DataFrame) -> DataFrame:
    """Loaded tickers on no universe row (exact match), with a near-match hint."""
    listed = universe.select("symbol").distinct()
    counts = raw.where(F.col("ticker").isNotNull()).groupBy("ticker").agg(
        F.count(F.lit(1)).alias("loads")
    )
    unknown = counts.join(listed, counts["ticker"] == listed["symbol"], "left_anti")
    near = universe.select(normalized_symbol(F.col("symbol")).alias("norm")).distinct()
    marked = unknown.join(near, normalized_symbol(unknown["ticker"]) == near["norm"], "left")
    return marked.select("ticker", "loads", F.col("norm").isNotNull().alias("near_match"))


def universe_without_data(symbols: DataFrame, raw: DataFrame, curated: DataFrame) -> DataFrame:
    """Listed symbols with no curated bar, with their load count and latest error."""
    has_bars = curated.select(F.col("Symbol").alias("symbol")).distinct()
    missing = symbols.join(has_bars, "symbol", "left_anti")
    per_ticker = raw.groupBy(F.col("ticker").alias("symbol")).agg(
        F.count(F.lit(1)).alias("loads"),
        _latest_error(
            F.col("load_timestamp"), envelope_text(F.col("data")), is_envelope(F.col("data"))
        ).alias("last_error"),
    )
    return missing.join(per_ticker, "symbol", "left").select(
        "symbol", F.coalesce("loads", F.lit(0)).alias("loads"), "last_error"
    )


def stream_alerts(raw: DataFrame) -> DataFrame:
    """An alert per raw row that is an error envelope or yields no bar at all."""
    env = is_envelope(F.col("data"))
    kind = F.when(env, "error").when(bar_count(F.col("data")) == 0, "unusable")
    return raw.select(
        "ticker", "request_period", "load_timestamp", kind.alias("kind"),
        F.when(env, envelope_text(F.col("data"))).alias("message"),
    ).where(F.col("kind").isNotNull())

