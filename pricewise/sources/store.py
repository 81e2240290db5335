"""Stored results: versioned snapshots replaced atomically, and append-only
history tables whose runs can be re-written idempotently.

A snapshot group (for example the dashboard's product list and summary) is
written to a new version folder; only after every table of the version is
written is a commit record added. Readers take the newest committed
version, so they never see a half-written table, and a job never overwrites
a table it is reading.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


class SnapshotMissing(RuntimeError):
    """No committed version of a snapshot exists yet."""


# Commit records: the version is text (never inferred as a number).
COMMIT_SCHEMA = "version string, committed_at timestamp, tables string"


def new_version() -> str:
    """A version name that sorts after every earlier one."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def version_path(store: str, group: str, version: str) -> str:
    return f"{store.rstrip('/')}/{group}/v={version}"


def commit_version(spark: SparkSession, store: str, group: str, version: str,
                   tables: list[str]) -> None:
    """Make ``version`` of a snapshot group visible to readers.

    Written only after every table of the version is complete; rewriting
    the record of the same version is harmless.
    """
    commit = spark.createDataFrame(
        [(version, _dt.datetime.now(_dt.timezone.utc), ",".join(sorted(tables)))],
        "version string, committed_at timestamp, tables string")
    commit.coalesce(1).write.mode("overwrite").parquet(
        f"{store.rstrip('/')}/{group}/_commits/version={version}")


def is_committed(spark: SparkSession, store: str, group: str, version: str) -> bool:
    try:
        commits = spark.read.schema(COMMIT_SCHEMA).parquet(f"{store.rstrip('/')}/{group}/_commits")
    except AnalysisException:
        return False
    return commits.filter(F.col("version") == version).limit(1).count() > 0


def publish_snapshot(spark: SparkSession, store: str, group: str,
                     tables: dict[str, tuple[DataFrame, list[str]]],
                     version: str | None = None) -> str:
    """Write every table of a snapshot group, then commit the version.

    ``tables`` maps a table name to the frame and its sort key; each table
    is stored range-partitioned and sorted by that key, so readers that
    look up a tenant or SKU skip files by their min/max statistics. With an
    explicit ``version`` the call is restartable: a committed version is
    left as it is, a partly written one is written again.
    """
    version = version or new_version()
    if is_committed(spark, store, group, version):
        return version
    root = version_path(store, group, version)
    for name, (df, keys) in tables.items():
        out = df.orderBy(*keys) if keys else df
        out.write.mode("overwrite").parquet(f"{root}/{name}")
    commit_version(spark, store, group, version, list(tables))
    return version


def latest_version(spark: SparkSession, store: str, group: str) -> str:
    """The version of a snapshot group that was committed last, whatever its name."""
    root = f"{store.rstrip('/')}/{group}"
    try:
        commits = spark.read.schema(COMMIT_SCHEMA).parquet(f"{root}/_commits")
    except AnalysisException as exc:
        raise SnapshotMissing(f"no committed snapshot under {root}") from exc
    row = commits.agg(F.max_by("version", F.struct("committed_at", "version")).alias("v")).first()
    if row is None or row["v"] is None:
        raise SnapshotMissing(f"no committed snapshot under {root}")
    return row["v"]


def read_snapshot(spark: SparkSession, store: str, group: str, table: str,
                  version: str | None = None) -> DataFrame:
    """A table of the newest (or the given) committed snapshot version."""
    version = version or latest_version(spark, store, group)
    return spark.read.parquet(f"{version_path(store, group, version)}/{table}")


def write_run(df: DataFrame, path: str, run_column: str, run: str,
              sort_keys: list[str] | None = None) -> None:
    """Replace one run's rows of an append-only table, leaving other runs.

    The table is partitioned by ``run_column`` and only the partition ``run``
    is written, so a repeated run replaces its own rows and never duplicates
    them. A run without rows leaves an empty partition, which clears what it
    held before and gives a new table its schema.
    """
    out = df.sortWithinPartitions(*sort_keys) if sort_keys else df
    out.write.mode("overwrite").parquet(f"{path}/{run_column}={quote(run, safe='')}")


def read_table_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a shared folder and read it back, cutting lineage.

    Later stages read the stored files, so a lost executor costs a re-read,
    not a recomputation of everything upstream.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
