"""strata: a lakehouse analytics toolkit built on Spark DataFrames and Spark SQL.

It takes landed retail sales through Bronze, Silver and Gold layers, generates
reproducible load-test tables, manages Parquet and ORC datasets and catalog
tables with a chosen codec, and measures which format and codec suit a table.

Subpackages:

- ``strata.functions``: column expressions (exact money, hashed randomness,
  text and time helpers).
- ``strata.sources``: table schemas, dataset readers and writers with codec
  checks, file listings and footer audits, table generators.
- ``strata.operators``: transforms from DataFrame to DataFrame (cleaning, marts,
  audits, storage-log analytics, approximate aggregates, models).
- ``strata.plans``: whole jobs that write datasets (the medallion run, catalog
  walk-throughs, codec and format trials).
- ``strata.streaming``: Structured Streaming versions of the ingest jobs.
"""

__version__ = "0.1.0"
