"""A type-2 table that lasts from run to run, as plain Parquet partitioned by key.

The partition columns are ``_state``, which is ``current`` for open versions
and else names the merge that closed them, and ``_bucket``, a hash of the key.
A merge reads the open versions in the buckets of its own keys and overwrites
just those partitions, so a small batch leaves all other files untouched and
closed history is written once.

The new partitions are first written beside the table.  If a merge dies while
they are moved in, the next merge moves them in again before it reads
anything; until then readers may see some of the old partitions.  One merge
may run at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlake.operators.history import SCD2_COLUMNS, apply_changes
from ledgerlake.sources.tables import create_marker, list_children, path_exists, remove_own

CURRENT = "current"
PLACE = ["_state", "_bucket"]
#: Half of a history's bytes are hashes written as hex digits, which the default codec leaves as long as they are.
COMPRESSION = "zstd"


@dataclass
class KeyedHistory:
    """The table under ``path``; ``keys`` and ``buckets`` have to stay the same over its life."""

    spark: SparkSession
    path: str
    keys: Sequence[str]
    buckets: int = 16
    _schema: StructType | None = field(default=None, repr=False)

    def exists(self) -> bool:
        return path_exists(self.spark, f"{self.path}/table")

    def _read(self, path: str) -> DataFrame:
        # without types, partition values would be guessed from the folder names
        if self._schema is None:
            self._schema = self.spark.read.parquet(path).drop(*PLACE).schema.add("_state", "string").add("_bucket", "long")
        return self.spark.read.schema(self._schema).parquet(path)

    def read(self) -> DataFrame:
        """Every version."""
        return self._read(f"{self.path}/table").drop(*PLACE)

    def current(self) -> DataFrame:
        """The open versions."""
        return self._read(f"{self.path}/table").where(F.col("_state") == CURRENT).drop(*PLACE)

    def current_beside(self, batch: DataFrame) -> DataFrame | None:
        """The open versions in the buckets of the batch's keys; None before the first merge."""
        if not self.exists():
            return None
        found = [r[0] for r in batch.select(self._bucket()).distinct().collect()]  # at most ``buckets``
        return self._read(f"{self.path}/table").where((F.col("_state") == CURRENT) & F.col("_bucket").isin(found)).drop(*PLACE)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).alias("_bucket")

    def merge(self, batch: DataFrame, tracked: Sequence[str], time_col: str) -> None:
        """Merge one row per key, each at its own change time; merging the same batch again changes nothing."""
        self.recover()
        columns = [c for c in batch.columns if c not in SCD2_COLUMNS]
        dated = batch.withColumns({"_batch": F.lit(0), "_change_time": F.col(time_col)})
        merged = apply_changes(self.current_beside(batch), dated, self.keys, tracked, "_batch", "_change_time", columns)
        name = f"merge-{uuid.uuid4().hex[:12]}"
        placed = merged.select("*", F.when(F.col("_is_current"), F.lit(CURRENT)).otherwise(F.lit(name)).alias("_state"), self._bucket())
        placed.repartition(*PLACE).write.partitionBy(*PLACE).option("compression", COMPRESSION).parquet(f"{self.path}/staged/{name}")
        self._move_in(name)
        remove_own(self.spark, f"{self.path}/staged/{name}")

    def recover(self) -> None:
        """Finish a merge that died after it had written all its partitions."""
        for name in list_children(self.spark, f"{self.path}/staged"):
            staged = f"{self.path}/staged/{name}"
            if path_exists(self.spark, f"{staged}/_SUCCESS") and not path_exists(self.spark, f"{staged}/_MOVED"):
                self._move_in(name)

    def _move_in(self, name: str) -> None:
        # each partition has one file already, so the rows needn't be dealt again
        rows = self._read(f"{self.path}/staged/{name}")
        writer = rows.write.mode("overwrite").options(partitionOverwriteMode="dynamic", compression=COMPRESSION)
        writer.partitionBy(*PLACE).parquet(f"{self.path}/table")
        create_marker(self.spark, f"{self.path}/staged/{name}/_MOVED")
