"""feedforge: feed ingestion and stream ETL on Spark DataFrames and Structured Streaming.

Raw topics of delimited or framed binary messages are parsed into records, cleaned and rekeyed,
enriched through stream-table joins, routed, reshaped into target layouts and published again;
word streams are counted and queried; files, relational tables and warehouse tables are moved
between systems. Every job is a DataFrame plan, so Catalyst chooses joins, prunes columns and
pushes filters, and the work runs on the executors.
"""

__version__ = "0.1.0"
