"""feedlake: a Spark-native raw data lake for archived job-feed responses.

The library turns a table of landed HTTP responses (JSON and RSS job feeds)
into auditable bronze records with lineage and content hashes, decides which
snapshots changed, tracks per-source watermarks and state, gates every run on
data-quality checks, writes Parquet idempotently behind commit manifests and
exposes records, state and run metrics to Spark SQL, in batch or streaming.
"""

__version__ = "0.1.0"
