"""eventloom: event ingestion and identity analytics on Spark.

Activity events arrive as JSON records, from bulk history files and from a
paged HTTP API.  eventloom lands them in a raw table, cleans them into an
event fact, keeps person, account-to-person and device-to-person tables
current in batch or with Structured Streaming, checks data quality, exports
to delimited text, and diffs, patches and merges table snapshots.

Every operation is a DataFrame transformation planned by Catalyst; I/O stays
at the edges (``eventloom.sources``, ``eventloom.storage``).
"""

__version__ = "0.1.0"
