"""End-to-end jobs.  Each takes ``(spark, data_dir, ...)`` and reads the feed
tables ``claim_feed``, ``member_feed`` and ``provider_feed`` from ``data_dir``."""
