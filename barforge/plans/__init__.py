"""Whole jobs over a folder of tables.

Each job takes the Spark session and the folder that holds the store's tables
(`raw_loads.parquet`, `provider_bars.parquet`, `price_history.parquet`,
`symbol_universe.parquet`, `wide_frames.parquet`), plus keyword parameters,
and returns the job's result as a lazy DataFrame. Jobs that write do so
under the shared checkpoint folder and return what they wrote, read back.
"""
