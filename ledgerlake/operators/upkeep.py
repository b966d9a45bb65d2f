"""Table upkeep as Spark jobs over rows and files.

Compaction and clustering rewrite a table into a new version folder and
repoint its name (see ``sources.tables``); the folder being read is never
touched, so a streaming sink's folder is never compacted in place.  History
purge, change listings, as-of reads and rollback work on the type-2 columns.
"""

from __future__ import annotations

import datetime as dt
import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.operators.ranking import global_rank, running_total
from ledgerlake.sources.tables import TableStore, file_stats

TARGET_FILE_BYTES = 128 * 1024 * 1024
GIB = float(2**30)


# -- file statistics ----------------------------------------------------------------


def partition_columns(spark: SparkSession, location: str) -> list[str]:
    """Partition columns of a Parquet table, from the ``k=v`` folders of one data file."""
    row = spark.read.parquet(location).select(F.col("_metadata.file_path").alias("p")).limit(1).first()
    if row is None:
        return []
    base = location.rstrip("/").split("://")[-1].lstrip("/")
    path = row["p"].split("://")[-1].lstrip("/")
    rest = path[len(base):] if path.startswith(base) else path
    parts = [seg for seg in rest.strip("/").split("/")[:-1]]
    return [seg.split("=", 1)[0] for seg in parts if re.match(r"^[^=/]+=.*$", seg)]


def table_stats(spark: SparkSession, table_name: str, location: str) -> DataFrame:
    """One row of storage figures: format, location, files, bytes, GiB, partition columns, times, rows."""
    stats = file_stats(spark, location)
    n_parts = len(partition_columns(spark, location))
    return stats.select(
        F.lit(table_name).alias("table_name"),
        F.lit("parquet").alias("format"),
        F.lit(location).alias("location"),
        F.col("num_files").cast("bigint"),
        F.col("size_in_bytes").cast("bigint"),
        F.round(F.col("size_in_bytes") / F.lit(GIB), 2).alias("size_gb"),
        F.lit(n_parts).cast("int").alias("num_partitions"),
        "created_at",
        "last_modified",
        F.col("rows").cast("bigint"),
    )


def target_files(size_in_bytes: int, target_bytes: int = TARGET_FILE_BYTES) -> int:
    """Files needed so that each holds about ``target_bytes``."""
    return max(1, math.ceil(size_in_bytes / target_bytes))


# -- compaction and clustering ----------------------------------------------------


def scan_bytes(df: DataFrame) -> int:
    """Bytes of the data files a table scan reads, from file metadata only."""
    row = (
        df.select(F.col("_metadata.file_path").alias("p"), F.col("_metadata.file_size").alias("s"))
        .groupBy("p")
        .agg(F.first("s").alias("s"))
        .agg(F.sum("s").alias("bytes"))
        .first()
    )
    return int(row["bytes"] or 0) if row is not None else 0


def compact_table(
    store: TableStore,
    name: str,
    source_location: str | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
    force: bool = True,
) -> DataFrame:
    """Rewrite a table into about ``size / target_bytes`` files as the next version of ``name``.

    The source is the table's current version, or ``source_location``; it is
    only read.  With ``force=False`` a table that already has no more files
    than the target is left as it is.  Returns one report row with rows,
    files and bytes before and after.
    """
    spark = store.spark
    before_loc = source_location or store.location(name)
    before = file_stats(spark, before_loc).first()
    n = target_files(before["size_in_bytes"], target_bytes)
    if not force and before["num_files"] <= n and source_location is None:
        after = before
        return spark.createDataFrame(
            [(name, before["rows"], after["rows"], before["num_files"], after["num_files"], before["size_in_bytes"], after["size_in_bytes"])],
            "table_name string, rows_before bigint, rows_after bigint, files_before bigint, files_after bigint, "
            "bytes_before bigint, bytes_after bigint",
        )
    after_loc = store.replace(name, spark.read.parquet(before_loc).repartition(n))
    after = file_stats(spark, after_loc).first()
    return spark.createDataFrame(
        [(name, before["rows"], after["rows"], before["num_files"], after["num_files"], before["size_in_bytes"], after["size_in_bytes"])],
        "table_name string, rows_before bigint, rows_after bigint, files_before bigint, files_after bigint, "
        "bytes_before bigint, bytes_after bigint",
    )


def quantile_bucket(df: DataFrame, col: str, out: str, buckets: int = 256) -> DataFrame:
    """Add ``out`` = quantile bucket of ``col``: ``1 + floor((buckets-2) * k / m)``, NULL in 0.

    ``k`` counts non-NULL rows with a smaller value and ``m`` all non-NULL
    rows, so equal values share a bucket and skew does not waste buckets.
    Distinct values are ranked by a distributed running total of their
    counts; then only each bucket's smallest value - at most ``buckets - 1``
    boundaries, a bounded list - goes to the driver, and every row finds its
    bucket by a binary search compiled into the projection, with no join.
    """
    dtype = df.schema[col].dataType
    values = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_vn"))
    cum = running_total(values, [F.col(col).asc()], F.col("_vn"), "_vcum")
    total = cum.agg(F.max("_vcum").alias("m")).first()["m"]
    if not total:
        return df.withColumn(out, F.lit(0))
    bucket = (F.lit(1) + F.floor(F.lit(buckets - 2) * (F.col("_vcum") - F.col("_vn")) / F.lit(total))).cast("int")
    starts = sorted(
        (r["_b"], r["_start"]) for r in cum.groupBy(bucket.alias("_b")).agg(F.min(col).alias("_start")).collect()
    )
    return df.withColumn(out, F.when(F.col(col).isNull(), F.lit(0)).otherwise(_search(col, starts, dtype)).cast("int"))


def _sql_literal(v, dtype: T.DataType) -> str:
    """A SQL literal of ``v`` typed as ``dtype`` (the boundary values of quantile buckets)."""
    if isinstance(dtype, T.IntegralType):
        return f"CAST({int(v)} AS {dtype.simpleString()})"
    if isinstance(dtype, T.TimestampNTZType):
        return f"TIMESTAMP_NTZ '{v.isoformat(sep=' ')}'"
    if isinstance(dtype, T.TimestampType):
        return f"CAST(TIMESTAMP '{v.isoformat(sep=' ')}' AS TIMESTAMP)"
    if isinstance(dtype, T.DateType):
        return f"DATE '{v.isoformat()}'"
    if isinstance(dtype, T.StringType):
        return "'" + str(v).replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"CAST('{v!r}' AS {dtype.simpleString()})" if isinstance(dtype, (T.FloatType, T.DoubleType)) else f"CAST('{v}' AS {dtype.simpleString()})"


def _search(col: str, starts: list[tuple[int, object]], dtype: T.DataType) -> Column:
    """Bucket of ``col`` from sorted ``(bucket, smallest value)`` pairs, as a balanced tree
    of comparisons: about log2(len(starts)) compiled comparisons per row, parsed once."""
    name = f"`{col}`"
    lits = [_sql_literal(v, dtype) for _, v in starts]

    def node(lo: int, hi: int) -> str:
        if hi - lo == 1:
            return str(starts[lo][0])
        mid = (lo + hi) // 2
        return f"CASE WHEN {name} < {lits[mid]} THEN {node(lo, mid)} ELSE {node(mid, hi)} END"

    return F.expr(node(0, len(starts)))


def interleave_bits(a: Column, b: Column, bits: int = 8) -> Column:
    """Z-order key of two buckets: bit ``2i`` is bit ``i`` of ``a``, bit ``2i+1`` bit ``i`` of ``b``."""
    z = F.lit(0)
    for i in range(bits):
        z = z.bitwiseOR(F.shiftleft(F.shiftright(a, i).bitwiseAND(1), 2 * i))
        z = z.bitwiseOR(F.shiftleft(F.shiftright(b, i).bitwiseAND(1), 2 * i + 1))
    return z.cast("int")


def zorder_key(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Add ``bucket_a``, ``bucket_b`` and ``z_key`` for the two clustering columns."""
    a, b = cols
    keyed = quantile_bucket(df, a, "bucket_a")
    keyed = quantile_bucket(keyed, b, "bucket_b")
    return keyed.withColumn("z_key", interleave_bits(F.col("bucket_a"), F.col("bucket_b")))


def zorder_rewrite(
    store: TableStore,
    name: str,
    df: DataFrame,
    cols: Sequence[str],
    files: int | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> str:
    """Write ``df`` as the next version of ``name``, clustered on ``cols``.

    Rows are range-partitioned on the z-order key and sorted inside each
    file, so every file covers one narrow, non-overlapping key range.
    """
    if files is None:
        files = target_files(scan_bytes(df), target_bytes)
    columns = df.columns
    keyed = zorder_key(df, cols)
    clustered = keyed.repartitionByRange(files, "z_key").sortWithinPartitions("z_key").select(*columns)
    return store.replace(name, clustered)


# -- row history ----------------------------------------------------------------------


def change_instants(history: DataFrame) -> DataFrame:
    """Every instant a version opened or closed, with how many rows did each."""
    opened = history.groupBy(F.col("_valid_from").alias("change_time")).agg(F.count(F.lit(1)).alias("opened"))
    closed = (
        history.filter(F.col("_valid_to").isNotNull())
        .groupBy(F.col("_valid_to").alias("change_time"))
        .agg(F.count(F.lit(1)).alias("closed"))
    )
    return opened.join(closed, "change_time", "full_outer").select(
        "change_time",
        F.coalesce("opened", F.lit(0)).cast("bigint").alias("opened"),
        F.coalesce("closed", F.lit(0)).cast("bigint").alias("closed"),
    )


def change_history(history: DataFrame, limit: int = 10) -> DataFrame:
    """The ``limit`` latest change instants as versions numbered from 0 in time order."""
    instants = change_instants(history)
    total = instants.count()
    latest = instants.orderBy(F.col("change_time").desc()).limit(limit)
    from pyspark.sql import Window

    pos = F.row_number().over(Window.orderBy(F.col("change_time").desc()))  # at most ``limit`` rows
    return latest.withColumn("version", (F.lit(total) - pos).cast("bigint")).select(
        "version", "change_time", "opened", "closed"
    )


def version_time(history: DataFrame, version: int) -> dt.datetime:
    """The change instant numbered ``version`` (0 = earliest)."""
    ranked = global_rank(change_instants(history).select("change_time"), [F.col("change_time").asc()], "_v")
    row = ranked.filter(F.col("_v") == F.lit(version + 1)).first()
    if row is None:
        raise ValueError(f"version {version} does not exist")
    return row["change_time"]


def resolve_instant(history: DataFrame, version: int | None = None, timestamp: dt.datetime | None = None) -> dt.datetime:
    """A version wins over a timestamp; giving neither is an error."""
    if version is not None:
        return version_time(history, version)
    if timestamp is not None:
        return timestamp
    raise ValueError("give a version or a timestamp")


# -- copies ------------------------------------------------------------------------


def content_fingerprint(df: DataFrame) -> DataFrame:
    """Row count and two summed 64-bit row hashes: equal for equal multisets of rows."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        cols.append(F.to_json(c) if isinstance(f.dataType, T.MapType) else c)
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.xxhash64(*cols).cast("decimal(38,0)")).alias("h1"),
        F.sum(F.hash(*cols).cast("decimal(38,0)")).alias("h2"),
    )


def deep_copy(store: TableStore, name: str, source: DataFrame) -> DataFrame:
    """Write a full copy of ``source`` as table ``name`` and verify it holds the same rows."""
    store.replace(name, source)
    a = content_fingerprint(source).first()
    b = content_fingerprint(store.read(name).select(*source.columns)).first()
    return store.spark.createDataFrame(
        [(a["rows"], b["rows"], a["rows"] == b["rows"], a["rows"] == b["rows"] and a["h1"] == b["h1"] and a["h2"] == b["h2"])],
        "source_rows bigint, target_rows bigint, counts_match boolean, content_match boolean",
    )
