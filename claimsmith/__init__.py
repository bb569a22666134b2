"""claimsmith: health-insurance claims analytics on Apache Spark.

The package turns raw claim, member and provider feeds into a clean
Parquet zone, a merged claim fact, type-2 member and provider history,
daily and dimensional marts, and data-quality reports.  Every step is a
DataFrame transformation so Catalyst plans the whole chain.

Layout:

- ``functions``: Column builders (parsing, measures, flags, keys).
- ``sources``: feed readers, dataset writers, warehouse sinks.
- ``operators``: DataFrame -> DataFrame transforms (cleaning, marts,
  incremental merges, history, checks, reports).
- ``plans``: end-to-end jobs that read the feeds from a folder.
- ``streaming``: Structured Streaming ingestion of landed claim files.
"""

__version__ = "0.1.0"
