"""Spark jobs that land, curate and analyse daily market price bars.

Subpackages:

* `functions` - column expressions (payload parsing and encoding, calendar,
  comparisons) that stay inside Spark's code generation.
* `sources` - reading and writing tables: Parquet folders, the raw table with
  its fixed schema, JDBC connectors, and scratch space on shared storage.
* `operators` - DataFrame-to-DataFrame building blocks: curation, extraction,
  audits, history and analytics.
* `plans` - whole jobs over a folder of tables, the unit a scheduler runs.
* `streaming` - the same work as Structured Streaming queries.
"""

__version__ = "0.1.0"
