"""Warehouse ingestion and ETL on Spark.

Loads relational tables, delimited and nested text, XML and web-server logs;
lays them out as partitioned and bucketed tables; filters, joins, aggregates,
samples and corrects them; presents wide-column cells as rows; exports results;
and ingests and indexes live log streams. Everything is expressed with
DataFrames, Spark SQL and Structured Streaming.

Subpackages:

- ``functions``: column expressions (trimming, whole-string matching, dates,
  tokenizing, key hashing, nested-text decoding).
- ``sources``: readers for delimited text, XML records, access logs and
  remote databases.
- ``operators``: relational building blocks, sinks, catalog-table layout and
  wide-column cells.
- ``plans``: end-to-end jobs over the warehouse tables.
- ``streaming``: landing, routing and indexing of live feeds.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
