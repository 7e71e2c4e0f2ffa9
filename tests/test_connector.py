"""Argument checks of the JDBC connector; they fail before any connection is made."""

import pytest

from barforge.sources import connector

# Made-up connection options: no database is contacted in these tests.
OPTIONS = {"url": "jdbc:example://warehouse.invalid/db", "user": "reader"}


def test_partitioned_read_needs_bounds_and_splits(spark):
    with pytest.raises(ValueError):
        connector.read_table(spark, OPTIONS, "prices", partition_column="Date")
    with pytest.raises(ValueError):
        connector.read_table(spark, OPTIONS, "prices", partition_column="Date", lower_bound="2016-01-01",
                             upper_bound="2026-12-31", num_partitions=0)
