"""How bars change across loads, and how stored tables differ from each other.

Every operator here works on clean bars before one-per-key is kept
(`barforge.operators.curate.clean_bars`): one row per bar per load that
delivered it. Groups are (Symbol, Date) keys, whose size is bounded by the
number of loads covering that date.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barforge.functions.arith import relative_change, safe_divide
from barforge.functions.compare import differing, same
from barforge.operators.curate import first_by, latest_first
from barforge.schemas import CURATED_KEY, PRICE_COLUMNS, VALUE_COLUMNS


def _values() -> Column:
    return F.struct(*VALUE_COLUMNS)


def distinct_versions(clean: DataFrame) -> DataFrame:
    """Clean bars with exact copies removed: one row per key, load time and values.

    None of the history reports depends on how often a load repeated a bar,
    so copies are folded first, with map-side partial aggregation, and the
    per-key windows see at most one row per distinct load and value set.
    """
    return clean.dropDuplicates([*CURATED_KEY, "Load_Timestamp", *VALUE_COLUMNS])


def _changed(c: str) -> Column:
    """The column takes more than one value in the group (null and NaN are values)."""
    n_null = F.count(F.when(F.col(c).isNull(), 1))
    mixed_null = (n_null > 0) & (n_null < F.count(F.lit(1)))
    return mixed_null | (F.min(c) != F.max(c))


def restatements(clean: DataFrame) -> DataFrame:
    """(Symbol, Date) keys whose values differ between loads, with what changed.

    Distinct versions and loads are counted as value changes along two sort
    orders of the same (Symbol, Date) partitioning. So after the shuffle that
    folds copies there is one more, and no row is duplicated for distinct counting.
    """
    clean = distinct_versions(clean)
    by_values = Window.partitionBy(*CURATED_KEY).orderBy(*VALUE_COLUMNS)
    by_load = Window.partitionBy(*CURATED_KEY).orderBy("Load_Timestamp")
    prev_values = F.lag(_values()).over(by_values)
    prev_load = F.lag("Load_Timestamp").over(by_load)
    marked = clean.select(
        *CURATED_KEY, *VALUE_COLUMNS, "Load_Timestamp",
        (prev_values.isNull() | ~same(prev_values, _values())).cast("int").alias("_new_version"),
        (F.col("Load_Timestamp").isNotNull() & ~same(prev_load, F.col("Load_Timestamp"))).cast("int").alias("_new_load"),
    )
    agg = marked.groupBy(*CURATED_KEY).agg(
        F.sum("_new_version").cast("long").alias("versions"),
        F.sum("_new_load").cast("long").alias("loads"),
        F.filter(
            F.array(*[F.when(_changed(c), F.lit(c)) for c in VALUE_COLUMNS]),
            lambda x: x.isNotNull(),
        ).alias("changed"),
        F.min("Load_Timestamp").alias("first_load"),
        F.max("Load_Timestamp").alias("last_load"),
    )
    return agg.where(F.col("versions") > 1)


def version_history(clean: DataFrame) -> DataFrame:
    """Each bar's distinct versions across loads, with validity intervals.

    One shuffle on (Symbol, Date): within a key, bars are ordered by load
    time (the curated tie-break within one load), a version starts where the
    values change, and `valid_to` is the next version's start.
    """
    timed = distinct_versions(clean.where(F.col("Load_Timestamp").isNotNull()))
    order = [F.col("Load_Timestamp").asc()] + [F.col(c).desc_nulls_last() for c in VALUE_COLUMNS]
    w = Window.partitionBy(*CURATED_KEY).orderBy(*order)
    first_of_load = timed.withColumn(
        "_new_load", ~same(F.lag("Load_Timestamp").over(w), F.col("Load_Timestamp"))
    ).where("_new_load")
    w2 = Window.partitionBy(*CURATED_KEY).orderBy("Load_Timestamp")
    prev = F.lag(_values()).over(w2)
    starts = first_of_load.withColumn("_start", prev.isNull() | ~same(prev, _values())).where("_start")
    w3 = Window.partitionBy(*CURATED_KEY).orderBy("Load_Timestamp")
    return starts.select(
        *CURATED_KEY,
        F.row_number().over(w3).cast("int").alias("version"),
        F.col("Load_Timestamp").alias("valid_from"),
        F.lead("Load_Timestamp").over(w3).alias("valid_to"),
        F.lead("Load_Timestamp").over(w3).isNull().alias("is_current"),
        *VALUE_COLUMNS,
    )


def first_vs_latest(clean: DataFrame) -> DataFrame:
    """Keys where the first-written and the latest-loaded bar differ in value.

    Both picks are ranks over the same (Symbol, Date) partitioning, so the
    comparison adds one shuffle in total.
    """
    w_first = Window.partitionBy(*CURATED_KEY).orderBy(
        F.col("Load_Timestamp").asc_nulls_first(), *[F.col(c).desc_nulls_last() for c in VALUE_COLUMNS]
    )
    w_last = Window.partitionBy(*CURATED_KEY).orderBy(*latest_first())
    ranked = distinct_versions(clean).select(
        *CURATED_KEY, *VALUE_COLUMNS, "Load_Timestamp",
        F.row_number().over(w_first).alias("_f"),
        F.row_number().over(w_last).alias("_l"),
    ).where((F.col("_f") == 1) | (F.col("_l") == 1))
    bar = F.struct(*VALUE_COLUMNS, "Load_Timestamp")
    pair = ranked.groupBy(*CURATED_KEY).agg(
        F.max(F.when(F.col("_f") == 1, bar)).alias("f"),
        F.max(F.when(F.col("_l") == 1, bar)).alias("l"),
    )
    differs = reduce(or_, [~same(F.col(f"f.{c}"), F.col(f"l.{c}")) for c in VALUE_COLUMNS])
    return pair.where(differs).select(
        *CURATED_KEY,
        F.col("f.Close").alias("first_close"), F.col("l.Close").alias("latest_close"),
        F.col("f.Adj_Close").alias("first_adj"), F.col("l.Adj_Close").alias("latest_adj"),
        F.col("f.Load_Timestamp").alias("first_load"), F.col("l.Load_Timestamp").alias("latest_load"),
    )


def dedup_provider(provider: DataFrame) -> DataFrame:
    """One provider row per (ticker, Date): latest fetch, then values, then fetch_id."""
    order = (
        [F.col("fetched_at").desc_nulls_last()]
        + [F.col(c).desc_nulls_last() for c in VALUE_COLUMNS]
        + [F.col("fetch_id").desc_nulls_last()]
    )
    return first_by(provider, ["ticker", "Date"], order)


def compare_bars(
    left: DataFrame, right: DataFrame, statuses: tuple[str, str], null_keys_match: bool
) -> DataFrame:
    """Full comparison of two bar tables keyed by (Symbol, Date).

    `statuses` names keys only on the left and only on the right; keys on
    both sides with any differing value are `differs`, with the differing
    column names in order. Equal keys are not returned.
    """
    lv = left.select(*CURATED_KEY, F.struct(*VALUE_COLUMNS).alias("lv"), F.lit(True).alias("_l"))
    rv = right.select(
        *[F.col(k).alias(f"_r{k}") for k in CURATED_KEY],
        F.struct(*VALUE_COLUMNS).alias("rv"), F.lit(True).alias("_r"),
    )
    eq = same if null_keys_match else (lambda a, b: a == b)
    cond = reduce(lambda a, b: a & b, [eq(lv[k], rv[f"_r{k}"]) for k in CURATED_KEY])
    j = lv.join(rv, cond, "full_outer")
    diff = differing([(c, F.col(f"lv.{c}"), F.col(f"rv.{c}")) for c in VALUE_COLUMNS])
    status = (
        F.when(F.col("_r").isNull(), statuses[0])
        .when(F.col("_l").isNull(), statuses[1])
        .when(F.size(diff) > 0, "differs")
    )
    out = j.select(
        F.coalesce(F.col("Symbol"), F.col("_rSymbol")).alias("Symbol"),
        F.when(F.col("_l"), F.col("Date")).otherwise(F.col("_rDate")).alias("Date"),
        status.alias("status"),
        F.when(F.col("_l") & F.col("_r"), diff).otherwise(F.array().cast("array<string>")).alias("diff_columns"),
    )
    return out.where(F.col("status").isNotNull())


def repair_duplicates(target: DataFrame) -> DataFrame:
    """One target row per (Symbol, Date): latest load, then latest insert, then values."""
    return first_by(target, CURATED_KEY, latest_first([F.col("Inserted_At").desc_nulls_last()]))


def split_events(
    clean: DataFrame, min_move: float = 0.1, volume_tolerance: float = 0.05
) -> DataFrame:
    """Stock splits seen as restatements: a later load rescales earlier bars.

    For each bar delivered by two consecutive loads, the price ratio is the
    earlier Close over the later one and the volume ratio the later Volume
    over the earlier one. A split by r divides past prices by r and
    multiplies past volume by r, so both ratios agree and differ from 1.
    Such bars are grouped per symbol and restating load; the event's ratio
    is their median price ratio.
    """
    timed = distinct_versions(clean.where(F.col("Load_Timestamp").isNotNull()))
    w = Window.partitionBy(*CURATED_KEY).orderBy("Load_Timestamp", *[F.col(c).desc_nulls_last() for c in VALUE_COLUMNS])
    steps = timed.select(
        "Symbol", "Date", "Load_Timestamp",
        F.lag("Load_Timestamp").over(w).alias("prev_load"),
        safe_divide(F.lag("Close").over(w), F.col("Close")).alias("price_ratio"),
        safe_divide(F.col("Volume"), F.lag("Volume").over(w)).alias("volume_ratio"),
        F.lag("Volume").over(w).alias("prev_volume"),
    )
    candidates = steps.where(
        F.col("prev_load").isNotNull()
        & (F.col("prev_load") != F.col("Load_Timestamp"))
        & (F.col("prev_volume") > 0)
        & (F.col("price_ratio") > 0)
        & (F.abs(F.log(F.col("price_ratio"))) >= F.log(F.lit(1 + min_move)))
        & (F.abs(F.col("volume_ratio") / F.col("price_ratio") - 1) <= volume_tolerance)
    )
    return candidates.groupBy("Symbol", F.col("Load_Timestamp").alias("detected_load")).agg(
        F.max("prev_load").alias("previous_load"),
        F.round(F.percentile_approx("price_ratio", 0.5, 10_000), 4).alias("split_ratio"),
        F.count(F.lit(1)).alias("restated_bars"),
        F.min("Date").alias("first_restated"),
        F.max("Date").alias("last_restated"),
    )


def split_adjusted(bars: DataFrame, events: DataFrame) -> DataFrame:
    """Bars on today's share basis: prices divided and volumes multiplied by later splits.

    A bar is on the old basis of a split if it was loaded before the load that
    restated prices; one without a load time counts as oldest. Bars that a later
    load restated are not rescaled for that split again. `factor` is the product
    of the ratios. A symbol's few splits are joined as one row.
    """
    splits = events.groupBy("Symbol").agg(
        F.sort_array(F.collect_list(F.struct("previous_load", "split_ratio"))).alias("splits")
    )
    later = F.filter("splits", lambda s: F.coalesce(s["previous_load"] >= F.col("Load_Timestamp"), F.lit(True)))
    product = F.aggregate(later, F.lit(1.0), lambda factor, s: factor * s["split_ratio"])
    factored = bars.join(splits, "Symbol", "left").withColumn("factor", F.coalesce(product, F.lit(1.0)))
    return factored.select(
        *CURATED_KEY,
        *[safe_divide(F.col(c), F.col("factor")).alias(c) for c in (*PRICE_COLUMNS, "Adj_Close")],
        (F.col("Volume") * F.col("factor")).alias("Volume"),
        "factor",
    )


def restatement_summary(versions: DataFrame) -> DataFrame:
    """Per symbol and restating load, how many bars of `version_history` it changed, and by how much.

    A dividend re-adjustment moves the median of Adj_Close and leaves that of Close at 0.
    """
    order = Window.partitionBy(*CURATED_KEY).orderBy("version")
    changes = versions.select(
        "Symbol", "version", F.col("valid_from").alias("load_timestamp"),
        *[relative_change(F.col(c), F.lag(c).over(order)).alias(c) for c in ("Close", "Adj_Close")],
    ).where(F.col("version") > 1)
    return changes.groupBy("Symbol", "load_timestamp").agg(
        F.count(F.lit(1)).alias("changed_bars"),
        F.median("Close").alias("close_change"),
        F.median("Adj_Close").alias("adj_change"),
    )


def load_latency(clean: DataFrame) -> DataFrame:
    """How quickly new trading days reach the raw table, per symbol.

    A bar's latency is the number of days from its Date to the UTC day of the
    first load that delivered it. Only bars dated on or after the symbol's
    first load day count: older bars arrive as backfill, not as news. Copies
    are folded by the first grouped aggregate.
    """
    timed = clean.where(F.col("Load_Timestamp").isNotNull()).select(
        "Symbol", "Date",
        F.date_from_unix_date(
            F.floor(F.unix_micros("Load_Timestamp") / F.lit(86_400_000_000)).cast("int")
        ).alias("load_day"),
    )
    first_seen = timed.groupBy("Symbol", "Date").agg(F.min("load_day").alias("first_day"))
    # One row per (Symbol, Date): the per-symbol window is bounded by the calendar.
    with_start = first_seen.withColumn(
        "start_day", F.min("first_day").over(Window.partitionBy("Symbol"))
    )
    fresh = with_start.where(F.col("Date") >= F.col("start_day")).withColumn(
        "days", F.datediff("first_day", "Date")
    )
    return fresh.groupBy("Symbol").agg(
        F.count(F.lit(1)).alias("new_bars"),
        F.min("days").alias("min_days"),
        F.max("days").alias("max_days"),
        F.avg("days").alias("avg_days"),
        (F.count(F.when(F.col("days") <= 1, 1)) / F.count(F.lit(1))).alias("within_1d"),
    )
