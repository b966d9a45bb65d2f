"""Landing files to bronze: lineage, validation rules and a quarantine.

``bronze_flow`` starts two checkpointed streaming queries over the landing
folder, one appending valid lines to ``<name>_bronze`` (partitioned by
ingestion date) and one appending rejected lines to ``<name>_quarantine``.
Each file sink commits through its own log, so each is exactly-once and a
restart reads only files it has not read.  The default trigger processes
what is available and stops, which suits a scheduled job; a processing-time
trigger keeps it running.

Keys that the declared schema lacks are kept as JSON text.  After each run their
types are merged into a stored schema, which only gains columns and widens
types; readers take those columns out of the text.  So older rows read NULL
for newer keys, and a key that turns from whole numbers to fractions, or to
text, costs no line and rewrites no file.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.functions.columns import lineage_columns, row_hash
from ledgerlake.operators.cleanse import EVENT_RULES, Rule, flag_quarantine
from ledgerlake.sources.landing import (
    CORRUPT,
    EVENT_SCHEMA,
    OTHER_FIELDS,
    evolve_schema,
    infer_line_schema,
    parse_lines,
    read_landing_stream,
    repaired_line,
    schema_from_inference,
)
from ledgerlake.sources.tables import TableStore, path_exists

# What tells landing lines apart.
LINE = ["_source_file", "_source_line"]

BRONZE_OUTPUT = [
    "_corrupt_record", "_source_file", "_source_name", "_ingestion_timestamp", "_ingestion_date", "_record_hash",
]


def bronze_frame(
    lines: DataFrame,
    schema: T.StructType = EVENT_SCHEMA,
    rules: list[Rule] = EVENT_RULES,
    source_name: str = "events",
    ingestion_time=None,
) -> DataFrame:
    """Parse landing lines and tag them: fields, lineage, record hash and quarantine flags.

    Keeps ``_source_modified_at`` and ``_source_line`` so that later layers
    can order lines exactly as they were delivered.
    """
    ts = ingestion_time if ingestion_time is not None else F.current_timestamp().cast("timestamp_ntz")
    parsed = parse_lines(lines, schema)
    business = [f.name for f in schema.fields]
    tagged = parsed.withColumns(lineage_columns(source_name, ts, F.col("file_path"))).withColumns(
        {
            "_record_hash": row_hash(business + [OTHER_FIELDS, CORRUPT]),
            "_source_modified_at": F.col("file_modified_at"),
            "_source_line": F.col("line_no"),
        }
    )
    flagged = flag_quarantine(tagged, rules, corrupt_col=CORRUPT)
    return flagged.select(
        *business, OTHER_FIELDS, *BRONZE_OUTPUT, "_quarantined", "_quarantine_reason", "_source_modified_at", "_source_line"
    )


@dataclass
class BronzeQueries:
    spark: SparkSession
    bronze: StreamingQuery
    quarantine: StreamingQuery
    out_root: str
    name: str

    def await_all(self) -> None:
        """Wait for both streams to end, then learn the keys that the new rows brought."""
        self.bronze.awaitTermination()
        self.quarantine.awaitTermination()
        learn_other_fields(self.spark, self.out_root, self.name)


def _schemas(spark: SparkSession, out_root: str) -> TableStore:
    return TableStore(spark, f"{out_root}/_schemas", register_in_catalog=False)


def other_fields(spark: SparkSession, out_root: str, name: str) -> tuple[T.StructType, dt.datetime | None]:
    """The types of the undeclared keys so far, and the ingestion time up to which rows were seen."""
    store, key = _schemas(spark, out_root), f"{name}_schema"
    if not store.exists(key):
        return T.StructType(), None
    row = store.read(key).first()
    return T.StructType.fromJson(json.loads(row["schema_json"])), row["rows_until"]


def learn_other_fields(spark: SparkSession, out_root: str, name: str) -> T.StructType:
    """Merge the keys of rows ingested since the last call into the stored schema.

    It follows the rows, not the files' times, so late files count like any other.
    """
    stored, seen_until = other_fields(spark, out_root, name)
    rows = spark.read.parquet(f"{out_root}/{name}_bronze").where(F.col(OTHER_FIELDS).isNotNull())
    if seen_until is not None:
        rows = rows.where((F.col("_ingestion_date") >= F.lit(seen_until.date())) & (F.col("_ingestion_timestamp") > F.lit(seen_until).cast("timestamp_ntz")))
    until = rows.agg(F.max("_ingestion_timestamp").alias("t")).first()["t"]
    if until is None:
        return stored
    inferred = infer_line_schema(rows, OTHER_FIELDS, "_ingestion_timestamp").orderBy("first_seen_at", "column_name").collect()
    evolved = evolve_schema(stored, schema_from_inference([(r["column_name"], r["data_type"]) for r in inferred]))
    _schemas(spark, out_root).replace(
        f"{name}_schema", spark.createDataFrame([(evolved.json(), until)], "schema_json string, rows_until timestamp_ntz"), files=1
    )
    return evolved


def bronze_flow(
    spark: SparkSession,
    landing_root: str,
    out_root: str,
    name: str = "events",
    schema: T.StructType = EVENT_SCHEMA,
    rules: list[Rule] = EVENT_RULES,
    max_files_per_trigger: int | None = 10_000,
    processing_time: str | None = None,
) -> BronzeQueries:
    """Start the bronze and quarantine streams over ``landing_root``; returns both queries."""
    lines = read_landing_stream(spark, landing_root, max_files_per_trigger)
    frame = bronze_frame(lines, schema, rules, name)
    valid = frame.filter(~F.col("_quarantined")).drop("_quarantined", "_quarantine_reason")
    rejected = frame.filter(F.col("_quarantined")).drop("_quarantined").withColumn(
        "_quarantine_timestamp", F.current_timestamp().cast("timestamp_ntz")
    )

    def sink(df: DataFrame, table: str, partition: list[str] | None) -> StreamingQuery:
        w = df.writeStream.format("parquet").outputMode("append").option(
            "checkpointLocation", f"{out_root}/_checkpoints/{table}"
        )
        if partition:
            w = w.partitionBy(*partition)
        w = w.trigger(processingTime=processing_time) if processing_time else w.trigger(availableNow=True)
        return w.start(f"{out_root}/{table}")

    return BronzeQueries(
        spark=spark,
        bronze=sink(valid, f"{name}_bronze", ["_ingestion_date"]),
        quarantine=sink(rejected, f"{name}_quarantine", None),
        out_root=out_root,
        name=name,
    )


def read_bronze(spark: SparkSession, out_root: str, name: str = "events") -> tuple[DataFrame, DataFrame]:
    """The bronze and quarantine tables written by ``bronze_flow``, with a column for each undeclared key.

    A key whose name equals another column's but for case stays in ``_other_fields`` only.
    Lines that ``replay_quarantine`` repaired belong to bronze.
    """
    tables = [spark.read.parquet(f"{out_root}/{name}_{part}") for part in ("bronze", "quarantine")]
    if path_exists(spark, f"{out_root}/{name}_replayed"):
        replayed = spark.read.parquet(f"{out_root}/{name}_replayed")
        tables = [tables[0].unionByName(replayed), tables[1].join(replayed.select(*LINE), LINE, "left_anti")]
    taken, columns = {c.lower() for t in tables for c in t.columns}, {}
    for field in other_fields(spark, out_root, name)[0].fields:
        if field.name.lower() not in taken:
            taken.add(field.name.lower())
            value = F.try_element_at(F.from_json(OTHER_FIELDS, "map<string,variant>"), F.lit(field.name))
            columns[field.name] = F.try_variant_get(value, "$", field.dataType.simpleString())
    return tables[0].withColumns(columns), tables[1].withColumns(columns)


def replay_quarantine(
    spark: SparkSession, out_root: str, name: str = "events", schema: T.StructType = EVENT_SCHEMA, rules: list[Rule] = EVENT_RULES
) -> DataFrame:
    """Repair quarantined lines that are wrong only in form, judge them again and move those that pass into bronze.

    Returns every quarantined line with its fields as now read,
    ``old_reason``, ``new_reason`` and ``repaired``.  The streams' own files stay
    as they are: repaired lines are kept in a table beside them, and one that
    is there no longer counts as quarantined.  So a replay that is repeated,
    or died before that table was written, adds no line twice.
    """
    _, bad = read_bronze(spark, out_root, name)
    fields = [f.name for f in schema.fields]
    corrupt = F.col(CORRUPT).isNotNull()
    lines = bad.where(corrupt).select(
        F.col("_source_file").alias("file_path"), F.col("_source_modified_at").alias("file_modified_at"),
        F.col("_source_line").alias("line_no"), repaired_line(F.col(CORRUPT)).alias("payload"),
    )
    again = bronze_frame(lines, schema, rules, name).withColumnRenamed("_quarantine_reason", "new_reason")
    again = again.join(bad.select(*LINE, F.col("_quarantine_reason").alias("old_reason")), LINE)
    same = bad.where(~corrupt).withColumns({"_quarantined": F.lit(True), "new_reason": F.col("_quarantine_reason"), "old_reason": F.col("_quarantine_reason")})
    judged = f"{out_root}/_replays/{uuid.uuid4().hex[:12]}"
    again.unionByName(same.select(*again.columns)).write.parquet(judged)

    rows = spark.read.parquet(judged)
    passed = rows.where(~F.col("_quarantined")).drop("_quarantined", "new_reason", "old_reason")
    passed.write.mode("append").parquet(f"{out_root}/{name}_replayed")
    return rows.select(
        F.col("_source_file").alias("file_path"), F.col("_source_line").alias("line_no"), (~F.col("_quarantined")).alias("repaired"), "old_reason", "new_reason", *fields
    )


def ingest_events(spark: SparkSession, landing_root: str, out_root: str, schema: T.StructType = EVENT_SCHEMA) -> DataFrame:
    """Run the bronze flow over the landing folder and return every line, valid or not.

    Columns: the declared fields, ``_corrupt_record``, lineage, record hash,
    ``_quarantined`` and ``_quarantine_reason``.
    """
    bronze_flow(spark, landing_root, out_root, schema=schema).await_all()
    bronze, quarantine = read_bronze(spark, out_root)
    cols = [f.name for f in schema.fields] + BRONZE_OUTPUT
    good = bronze.select(*cols, F.lit(False).alias("_quarantined"), F.lit(None).cast("string").alias("_quarantine_reason"))
    bad = quarantine.select(*cols, F.lit(True).alias("_quarantined"), "_quarantine_reason")
    return good.unionByName(bad)


def quarantine_by_file(lines: DataFrame, schema: T.StructType = EVENT_SCHEMA, rules: list[Rule] = EVENT_RULES) -> DataFrame:
    """Per landing file: lines, valid and quarantined lines, lines failing each rule, corrupt lines.

    A corrupt line counts as quarantined and corrupt but fails no rule.
    """
    parsed = parse_lines(lines, schema)
    corrupt = F.col(CORRUPT).isNotNull()
    aggs = [
        F.count(F.lit(1)).alias("lines"),
    ]
    fails = []
    for rule_name, pred in rules:
        fails.append((rule_name, ~F.coalesce(F.expr(pred), F.lit(False))))
    any_fail = F.lit(False)
    for _, f in fails:
        any_fail = any_fail | f
    quarantined = corrupt | any_fail
    aggs += [F.count_if(~quarantined).alias("valid_lines"), F.count_if(quarantined).alias("quarantined_lines")]
    aggs += [F.count_if(~corrupt & f).alias(f"failed_{n}") for n, f in fails]
    aggs.append(F.count_if(corrupt).alias("corrupt_lines"))
    return parsed.groupBy("file_path").agg(*aggs)


def landing_schema(lines: DataFrame, store: TableStore | None = None) -> DataFrame:
    """Inferred type, first appearance and line count of every top-level landing key.

    With a store, the merged schema is saved (only ever adding columns) for the next run.
    """
    inferred = infer_line_schema(lines)
    if store is not None:
        rows = [(r["column_name"], r["data_type"]) for r in inferred.orderBy("first_seen_at", "column_name").collect()]
        stored = None
        if store.exists("landing_schema"):
            stored = T.StructType.fromJson(json.loads(store.read("landing_schema").first()["schema_json"]))
        merged = evolve_schema(stored, schema_from_inference(rows))
        store.replace("landing_schema", store.spark.createDataFrame([(merged.json(),)], "schema_json string"), files=1)
    return inferred
