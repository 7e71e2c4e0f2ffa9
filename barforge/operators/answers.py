"""Provider answers as they came back: one row per request, bars still nested.

Every answer is checked and encoded inside its own row, so there is no grouping, no
shuffle, and nothing that one answer can do to another.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge.functions.dates import run_time
from barforge.functions.payload import encode_bars, error_envelope
from barforge.operators.extract import no_data_error
from barforge.schemas import PAYLOAD_BAR_FIELDS

LANDED_COLUMNS = ["answer_id", "data", "ticker", "request_period", "request_interval", "load_timestamp"]


def number_text(x: Column) -> Column:
    """A double as JSON text: whole numbers that fit a long without a decimal point, others as they are."""
    whole = (x == F.floor(x)) & (F.abs(x) < F.lit(float(2**63)))
    return F.when(whole, x.cast("long").cast("string")).otherwise(x.cast("string"))


def encode_answer_bars(bars: Column) -> Column:
    """JSON array of a provider answer's bars, in the given order, null bars left out."""
    objects = F.transform(
        F.filter(bars, lambda bar: bar.isNotNull()),
        lambda bar: F.struct(
            F.date_format(bar["Date"], "yyyy-MM-dd").alias("Date"),
            *[bar[c].alias(c) for c in ("Open", "High", "Low", "Close")],
            bar["Adj_Close"].alias("Adj Close"),
            number_text(bar["Volume"]).alias("Volume"),
        ),
    )
    # The volume is text up to here; a bar has no free text in which the pattern could occur.
    return F.regexp_replace(encode_bars(objects), r'"Volume":"([^"]*)"', '"Volume":$1')


def land_answers(answers: DataFrame, load_ts: datetime | Column | None = None) -> DataFrame:
    """One raw row per answer, with its `answer_id`.

    `data` is an error envelope if the request failed, brought no bar, or lacks one of
    the seven bar fields (they are named in the message), and otherwise the array of
    its bars. `fields` holds the provider's own column names.
    """
    required = F.array(*map(F.lit, PAYLOAD_BAR_FIELDS))
    missing = F.array_except(required, F.coalesce("fields", F.array().cast("array<string>")))
    has_bar = F.coalesce(F.exists("bars", lambda bar: bar.isNotNull()), F.lit(False))
    problem = (
        F.when(F.col("error").isNotNull(), F.col("error"))
        .when(~has_bar, no_data_error(F.col("ticker")))
        .when(F.size(missing) > 0, F.concat(F.lit("Missing fields: "), F.array_join(missing, ", ")))
    )
    data = F.when(problem.isNotNull(), error_envelope(problem)).otherwise(encode_answer_bars(F.col("bars")))
    return answers.withColumns({"data": data, "load_timestamp": run_time(load_ts)}).select(*LANDED_COLUMNS)
