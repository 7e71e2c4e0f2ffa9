"""Table schemas, column names and fixed vocabularies of the price store.

The store has three tables:

* the raw table: one landed provider answer per ticker and load, its bars
  kept as JSON text (`RAW_SCHEMA`);
* the provider table: the provider's flat answer, one row per bar and fetch
  (`PROVIDER_SCHEMA`);
* the curated table: one typed daily bar per symbol and date
  (`CURATED_SCHEMA`).
"""

from __future__ import annotations

from pyspark.sql import types as T

# Fields of one bar object inside a landed JSON payload, in payload order.
# Keys are case-sensitive; "Adj Close" carries a space as the provider writes it.
PAYLOAD_BAR_FIELDS = ["Date", "Open", "High", "Low", "Close", "Adj Close", "Volume"]

PAYLOAD_BAR = T.StructType(
    [
        T.StructField("Date", T.StringType()),
        T.StructField("Open", T.DoubleType()),
        T.StructField("High", T.DoubleType()),
        T.StructField("Low", T.DoubleType()),
        T.StructField("Close", T.DoubleType()),
        T.StructField("Adj Close", T.DoubleType()),
        T.StructField("Volume", T.LongType()),
    ]
)
PAYLOAD_SCHEMA = T.ArrayType(PAYLOAD_BAR)

RAW_COLUMNS = ["data", "ticker", "request_period", "request_interval", "load_timestamp"]
RAW_SCHEMA = T.StructType(
    [
        T.StructField("data", T.StringType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("request_period", T.StringType()),
        T.StructField("request_interval", T.StringType()),
        T.StructField("load_timestamp", T.TimestampType()),
    ]
)

# The six values that make up a bar, in the order used for tie-breaks and diffs.
VALUE_COLUMNS = ["Open", "High", "Low", "Close", "Adj_Close", "Volume"]
PRICE_COLUMNS = ["Open", "High", "Low", "Close"]
# A curated bar must carry all of these; null or NaN in any drops it.
REQUIRED_COLUMNS = ["Date", "Open", "High", "Low", "Close", "Volume"]

CURATED_COLUMNS = [
    "Symbol", "Date", "Open", "High", "Low", "Close", "Adj_Close", "Volume",
    "Ticker", "Load_Timestamp", "Inserted_At",
]
CURATED_SCHEMA = T.StructType(
    [
        T.StructField("Symbol", T.StringType()),
        T.StructField("Date", T.DateType()),
        T.StructField("Open", T.DoubleType()),
        T.StructField("High", T.DoubleType()),
        T.StructField("Low", T.DoubleType()),
        T.StructField("Close", T.DoubleType()),
        T.StructField("Adj_Close", T.DoubleType()),
        T.StructField("Volume", T.LongType()),
        T.StructField("Ticker", T.StringType()),
        T.StructField("Load_Timestamp", T.TimestampType()),
        T.StructField("Inserted_At", T.TimestampType()),
    ]
)
CURATED_KEY = ["Symbol", "Date"]

PROVIDER_COLUMNS = [
    "fetch_id", "ticker", "Date", "Open", "High", "Low", "Close", "Adj_Close",
    "Volume", "fetched_at",
]
PROVIDER_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("Date", T.DateType()),
        T.StructField("Open", T.DoubleType()),
        T.StructField("High", T.DoubleType()),
        T.StructField("Low", T.DoubleType()),
        T.StructField("Close", T.DoubleType()),
        T.StructField("Adj_Close", T.DoubleType()),
        T.StructField("Volume", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)
BAR_COLUMNS = ["ticker", "Date", "Open", "High", "Low", "Close", "Adj_Close", "Volume"]

# The only bar interval the store holds.
DAILY_INTERVAL = "1d"
# Lookback periods a load may ask the provider for.
REQUEST_PERIODS = ["10y", "1y", "1mo", "5d", "1d"]
DEFAULT_PERIOD = "10y"

# Text of the envelope landed when the provider returns nothing for a symbol.
NO_DATA_MESSAGE = "No data returned for "

# Fields of a wide provider download, named `<field>_<symbol>`.
WIDE_FIELDS = ["Adj_Close", "Close", "High", "Low", "Open", "Volume"]
