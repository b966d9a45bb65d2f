"""A type-2 table laid out so that merges never rewrite closed history.

Each merge writes one version folder partitioned by ``_is_current``: the
versions that the merge closed (``_is_current=false``) and the whole new set
of open versions (``_is_current=true``).  Version ``n`` of the table is every
closed partition of versions ``0..n`` plus the open partition of version
``n``.  A merge therefore reads only the open versions and writes only what
changed plus the open set; closed history is written once, when it closes.
Marts read only the open partition of the newest version.

One folder per version keeps each merge atomic: the folder counts only once
its ``_SUCCESS`` marker exists, and a failed attempt is left untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.sources.tables import TableStore, glob_paths

SCD2 = ["_valid_from", "_valid_to", "_is_current", "_checksum"]


class HistoryTable:
    def __init__(self, store: TableStore, name: str):
        self.store = store
        self.spark = store.spark
        self.name = name

    def version(self) -> int | None:
        return self.store.committed_version(self.name)

    def exists(self) -> bool:
        return self.version() is not None

    def has_version(self, version: int) -> bool:
        return self.store.has_version(self.name, version)

    def _ordered(self, df: DataFrame) -> DataFrame:
        business = [c for c in df.columns if c not in SCD2]
        return df.select(*business, *[c for c in SCD2 if c in df.columns])

    def current(self) -> DataFrame:
        """The open versions of the newest table version (reads one partition)."""
        latest = self.store.committed_paths(self.name)[-1]
        df = self.spark.read.parquet(latest)
        # partition values come back as text; the filter still prunes to one folder
        flag = F.col("_is_current").cast("boolean")
        return self._ordered(df.filter(flag).withColumn("_is_current", flag))

    @property
    def _base(self) -> str:
        return f"{self.name}__base"

    def read(self) -> DataFrame:
        """The whole history at the newest version: all closed versions and the open set.

        Closed rows come from the newest compacted base (if any) plus the
        closed partitions of the versions written after it.
        """
        paths = self.store.committed_paths(self.name)
        newest = int(paths[-1].rstrip("/").split("/")[-1].split("=")[1].split(".")[0])
        base_version = self.store.committed_version(self._base)
        if base_version is not None and base_version > newest:
            base_version = None
        start = -1 if base_version is None else base_version
        committed = {
            p.rstrip("/").split("/")[-1] for p in paths
            if int(p.rstrip("/").split("/")[-1].split("=")[1].split(".")[0]) > start
        }
        closed_dirs = [
            d for d in glob_paths(self.spark, f"{self.store.table_dir(self.name)}/v=*/_is_current=false")
            if d.rstrip("/").split("/")[-2] in committed
        ]
        if base_version is not None:
            base_dir = [p for p in self.store.committed_paths(self._base) if p.rstrip("/").endswith(f"v={base_version:06d}") or f"/v={base_version:06d}." in p][-1]
            closed_dirs = glob_paths(self.spark, f"{base_dir}/_is_current=false") + closed_dirs
        open_rows = self.current()
        if not closed_dirs:
            return open_rows
        closed = self.spark.read.option("mergeSchema", "true").parquet(*closed_dirs).withColumn("_is_current", F.lit(False))
        return open_rows.unionByName(self._ordered(closed), allowMissingColumns=True)

    def commit(self, merged: DataFrame, version: int | None = None) -> int:
        """Write a merge result (open versions plus the versions it closed) as ``version``."""
        if version is None:
            current = self.version()
            version = 0 if current is None else current + 1
        if not self.has_version(version):
            self.store.replace(self.name, merged, partition_by=["_is_current"], version=version, publish=False, compression="zstd")
        return version

    def compact(self) -> int | None:
        """Write every closed version up to the newest version as one base copy.

        Later reads start from the base instead of listing and reading one
        closed partition per version.  Nothing is removed; the base is an
        extra copy, written to a new folder and counted once committed.
        """
        version = self.version()
        if version is None:
            return None
        if self.store.committed_version(self._base) != version:
            closed = self.read().filter(~F.col("_is_current"))
            self.store.replace(self._base, closed, partition_by=["_is_current"], version=version, publish=False)
        return version

    def publish(self) -> None:
        """Point the session view ``name`` at the whole history of the newest version."""
        self.read().createOrReplaceTempView(self.name)
