"""Current snapshot per repository URL, kept as an idempotent upsert.

Re-crawls give several snapshots of one URL. The key normalises the URL (white space
stripped, lower case, one trailing '.git' dropped); the current snapshot is the newest
crawl, ties to the greatest repo_id.

The store has two tables. The snapshot log holds one row per (repo_key, repo_id); merging a
batch is a union deduplicated on that key, so merging the same rows again, in any order or
in batches, leaves it unchanged. The current table, one row per repo_key, is an aggregate of
the log (``max_by`` and ``count`` combine partially before the shuffle), so a URL crawled
very often never collects its snapshots into one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fimforge.functions.text import strip_ws

LOG_COLUMNS = ["repo_key", "repo_id", "commit", "crawled_at"]


def repo_key(url: Column) -> Column:
    return F.regexp_replace(F.lower(strip_ws(url)), r"\.git\z", "")


def snapshot_rows(batch: DataFrame) -> DataFrame:
    """``repos`` rows in the log's layout."""
    return batch.select(repo_key(F.col("repo_url")).alias("repo_key"), "repo_id",
                        strip_ws(F.col("commit")).alias("commit"), "crawled_at")


def merge_snapshots(log: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Snapshot log after merging a batch of ``repos`` rows."""
    rows = snapshot_rows(batch)
    if log is not None:
        rows = log.select(*LOG_COLUMNS).unionByName(rows)
    return rows.dropDuplicates(["repo_key", "repo_id"])


def current_snapshots(log: DataFrame) -> DataFrame:
    """One row per repo_key: the newest crawl and the number of snapshots."""
    best = F.max_by(F.struct("repo_id", "commit", "crawled_at"), F.struct("crawled_at", "repo_id"))
    cur = log.groupBy("repo_key").agg(best.alias("b"), F.count(F.lit(1)).alias("n_snapshots"))
    return cur.select("repo_key", F.col("b.repo_id").alias("repo_id"), F.col("b.commit").alias("commit"),
                      F.col("b.crawled_at").alias("crawled_at"), "n_snapshots")
