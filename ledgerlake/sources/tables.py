"""Tables as Parquet folders, written to a new location on every replace.

Plain Parquet has no transaction log, and overwriting a path from a plan that
reads the same path deletes the input before it is read.  So every replacing
write goes to a fresh version folder ``<root>/<name>/v=<n>``; readers take the
newest version whose ``_SUCCESS`` marker exists, and the session's view of
that name is repointed at it.  Old versions are left in place: they are the table's
history and a crash mid-write never damages the version being read.

The root folder is shared storage: by default the session's
``spark.checkpoint.dir``, which a cluster points at HDFS or an object store.
"""

from __future__ import annotations

import re
import uuid
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_VERSION_DIR = re.compile(r"^v=(\d+)(?:\.(\d+))?$")


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder, from ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for tables and checkpoints")
    return root.rstrip("/")


def new_run_root(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/ledgerlake/{label}-{uuid.uuid4().hex[:12]}"


# -- small file-system helpers (driver-side metadata only) --------------------


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Fully qualified paths matching a glob pattern (empty when none match)."""
    fs, p = _fs_path(spark, pattern)
    return [st.getPath().toString() for st in (fs.globStatus(p) or [])]


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is missing)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def create_marker(spark: SparkSession, path: str) -> None:
    """Create a small file holding the current time; fails if it exists."""
    fs, p = _fs_path(spark, path)
    out = fs.create(p, False)
    out.write(bytearray(datetime.now(timezone.utc).isoformat().encode("utf-8")))
    out.close()


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a file or folder that the caller made itself in the same run."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)


@contextmanager
def exclusive_lock(spark: SparkSession, folder: str, stale_after: timedelta = timedelta(hours=24)):
    """Hold a lock in ``folder`` for the duration of a block; a second holder is refused.

    Each holder creates the file with the next number, which only one can do,
    and marks it as released at the end.  A lock that a killed run left behind
    counts no longer once it is older than ``stale_after``, so that has to be
    longer than any run.
    """
    files = set(list_children(spark, folder))
    held = [int(f) for f in files if f.isdigit()]
    last = max(held, default=0)
    if last and f"{last}.released" not in files:
        fs, p = _fs_path(spark, f"{folder}/{last}")
        age = timedelta(milliseconds=datetime.now(timezone.utc).timestamp() * 1000 - fs.getFileStatus(p).getModificationTime())
        if age < stale_after:
            raise RuntimeError(f"another run holds {folder}/{last}, since {age}")
    create_marker(spark, f"{folder}/{last + 1}")
    try:
        yield
    finally:
        create_marker(spark, f"{folder}/{last + 1}.released")


# -- versioned tables ----------------------------------------------------------


@dataclass
class TableStore:
    """A set of named Parquet tables under one root folder."""

    spark: SparkSession
    root: str
    register_in_catalog: bool = True

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _versions(self, name: str) -> list[tuple[int, int, bool, str]]:
        """(version, attempt, committed, folder) of every version folder, oldest first."""
        base = self.table_dir(name)
        done = set()
        fs, p = _fs_path(self.spark, f"{base}/v=*/_SUCCESS")
        for st in fs.globStatus(p) or []:
            done.add(st.getPath().getParent().getName())
        out = []
        for child in list_children(self.spark, base):
            m = _VERSION_DIR.match(child)
            if m:
                out.append((int(m.group(1)), int(m.group(2) or 0), child in done, child))
        return sorted(out)

    def committed_paths(self, name: str, below: int | None = None) -> list[str]:
        """Folders of every committed version (newest attempt per version), optionally below a number."""
        best: dict[int, str] = {}
        for v, _, ok, folder in self._versions(name):
            if ok and (below is None or v < below):
                best[v] = folder
        return [f"{self.table_dir(name)}/{best[v]}" for v in sorted(best)]

    def location(self, name: str) -> str | None:
        """Folder of the newest committed version, or None for a missing table."""
        committed = [folder for _, _, ok, folder in self._versions(name) if ok]
        if not committed:
            return None
        return f"{self.table_dir(name)}/{committed[-1]}"

    def committed_version(self, name: str) -> int | None:
        """Number of the newest committed version."""
        committed = [v for v, _, ok, _ in self._versions(name) if ok]
        return committed[-1] if committed else None

    def has_version(self, name: str, version: int) -> bool:
        return any(v == version and ok for v, _, ok, _ in self._versions(name))

    def exists(self, name: str) -> bool:
        return self.location(name) is not None

    def read(self, name: str) -> DataFrame:
        loc = self.location(name)
        if loc is None:
            raise FileNotFoundError(f"table {name!r} does not exist under {self.root}")
        # one version folder is written by one job, so its files share one schema
        return self.spark.read.parquet(loc)

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: list[str] | None = None,
        files: int | None = None,
        version: int | None = None,
        rebalance: bool = False,
        publish: bool = True,
        compression: str | None = None,
    ) -> str:
        """Write ``df`` as the next version of ``name`` (or as ``version``) and repoint the name to it.

        A folder left by a failed attempt at the same version is never
        reused or removed; the retry writes a new attempt folder beside it.
        ``files`` fixes the file count; ``rebalance`` lets adaptive execution
        size the files (one extra shuffle, worth it for small marts).
        ``compression`` names a codec other than the session's.
        """
        existing = self._versions(name)
        if version is None:
            version = max((v for v, _, _, _ in existing), default=-1) + 1
        attempts = [a for v, a, _, _ in existing if v == version]
        suffix = f".{max(attempts) + 1}" if attempts else ""
        path = f"{self.table_dir(name)}/v={version:06d}{suffix}"
        if files:
            writer_df = df.repartition(files)
        elif rebalance:
            # adaptive execution sizes the output partitions, so files come out evenly sized
            writer_df = df.hint("rebalance")
        else:
            writer_df = df
        writer = writer_df.write.mode("errorifexists")
        if compression:
            writer = writer.option("compression", compression)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        if publish:
            self._publish(name, path, df.schema)
        return path

    def append(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Append ``df`` to the newest version (creating the table if needed)."""
        loc = self.location(name)
        if loc is None:
            return self.replace(name, df, partition_by)
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(loc)
        self._publish(name, loc, df.schema)
        return loc

    def _publish(self, name: str, path: str, schema) -> None:
        """Point the session name ``name`` at ``path``.

        A temporary view is repointed without touching any catalog table, so
        a table of the same name elsewhere is never dropped or rewritten.
        """
        if not self.register_in_catalog:
            return
        self.spark.read.schema(schema).parquet(path).createOrReplaceTempView(name)


def file_stats(spark: SparkSession, path: str) -> DataFrame:
    """Storage figures of a Parquet table from file metadata.

    One row: ``num_files`` and ``size_in_bytes`` of the data files that hold
    rows (files without rows are not seen), first and last modification time
    and the row count.  Only file metadata and row-group counts are read.
    """
    files = (
        spark.read.parquet(path)
        .select(
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_size").alias("file_size"),
            F.col("_metadata.file_modification_time").alias("mtime"),
        )
        .groupBy("file_path")
        .agg(F.first("file_size").alias("file_size"), F.first("mtime").alias("mtime"), F.count(F.lit(1)).alias("rows"))
    )
    return files.agg(
        F.count(F.lit(1)).alias("num_files"),
        F.coalesce(F.sum("file_size"), F.lit(0)).cast("bigint").alias("size_in_bytes"),
        F.min("mtime").cast("timestamp_ntz").alias("created_at"),
        F.max("mtime").cast("timestamp_ntz").alias("last_modified"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"),
    )
