"""Which bars a symbol's next load must bring, given what the target holds already."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge.functions.dates import as_date
from barforge.operators.curate import first_by, latest_first
from barforge.operators.extract import in_lookback, latest_fetch_first, select_symbols
from barforge.schemas import BAR_COLUMNS, DEFAULT_PERIOD

FULL, DELTA = "full", "delta"
DELTA_COLUMNS = ["ticker", "mode", *BAR_COLUMNS[1:]]


def last_held_bars(target: DataFrame, as_of: date | str) -> DataFrame:
    """Each symbol's last bar before `as_of`: ticker, held_on, held_close, held_adj_close.

    Of several copies of that bar the most recently loaded one counts.
    """
    order = [F.col("Date").desc(), *latest_first([F.col("Inserted_At").desc_nulls_last()])]
    last = first_by(target.where((F.col("Date") < as_date(as_of)) & F.col("Symbol").isNotNull()), ["Symbol"], order)
    return last.select(
        F.col("Symbol").alias("ticker"), F.col("Date").alias("held_on"),
        F.col("Close").alias("held_close"), F.col("Adj_Close").alias("held_adj_close"),
    )


def _agrees(new: Column, held: Column) -> Column:
    """Equal values, where null and NaN are the same."""
    return F.nanvl(new, F.lit(None)).eqNullSafe(F.nanvl(held, F.lit(None)))


def delta_bars(
    provider: DataFrame, symbols: DataFrame, held: DataFrame, as_of: date | str, period: str = DEFAULT_PERIOD
) -> DataFrame:
    """The bars to land for each listed symbol, with `mode` full or delta.

    The provider's answer is compared with the target at one date, the symbol's last
    held one (`last_held_bars`). If both agree there, the past was not restated and
    only later bars are needed (delta); otherwise, or if nothing is held, the whole
    answer is (full). Of a delta symbol's history nothing but that one date and what
    follows is ranked or shuffled by date.
    """
    asked = select_symbols(
        provider.where(in_lookback(F.col("Date"), as_of, period, include_as_of=False)), symbols
    )
    offered = asked.join(held, "ticker", "left")
    overlap = first_by(offered.where(F.col("Date") == F.col("held_on")), ["ticker"], latest_fetch_first())
    agree = _agrees(F.col("Close"), F.col("held_close")) & _agrees(F.col("Adj_Close"), F.col("held_adj_close"))
    unchanged = overlap.where(agree).select("ticker", F.col("held_on").alias("since"))
    wanted = asked.join(unchanged, "ticker", "left").where(F.col("since").isNull() | (F.col("Date") > F.col("since")))
    mode = F.when(F.col("since").isNull(), FULL).otherwise(DELTA).alias("mode")
    return first_by(wanted, ["ticker", "Date"], latest_fetch_first()).select("ticker", mode, *BAR_COLUMNS[1:])
