"""lakeloader: keep lake tables in sync with their sources, on Spark.

Full reloads and incremental loads (a lookback window or the job's watermark),
appends and delete-then-insert upserts by key, one load time per load, audits
counted on the write itself, manifest-driven sync jobs with a run ledger,
checkpointed streaming loads of landed files, and file-feed checks and
deliveries run as Spark jobs.
"""

__version__ = "0.1.0"
