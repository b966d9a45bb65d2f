"""Landing files: raw JSON lines as delivered, read as a stream or in batch.

Files are read whole (``wholetext``) and split into lines here, so every
line keeps its 1-based line number and empty lines are kept as lines, which
the JSON reader would silently drop.  Each line is parsed against a declared
schema with strict JSON options; a line that is not a strict JSON object, or
holds a value of the wrong type, keeps its text in ``_corrupt_record`` with
NULL fields, so no line is ever lost.

Schema inference reads each strict JSON object line as ``map<string,
variant>`` and derives, per top-level key, the narrowest type holding every
value - all in Spark aggregates, without a Python UDF.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The declared schema of landing event lines.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("event_time", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("updated_at", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField(
            "device",
            T.StructType([T.StructField("os", T.StringType()), T.StructField("app_version", T.StringType())]),
        ),
        T.StructField("note", T.StringType()),
    ]
)

CORRUPT = "_corrupt_record"
OTHER_FIELDS = "_other_fields"

# Jackson options for strict JSON: double quotes only, no NaN or Infinity literals.
STRICT_JSON = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}

# One JSON object and nothing else on the line (JSON whitespace around it).
_OBJECT_LINE = r"^[ \t\r\n]*\{[\s\S]*\}[ \t\r\n]*$"


def is_json_object_text(c: Column) -> Column:
    """Text that is one JSON object: text behind it, such as a second object or a brace, doesn't count."""
    # inside brackets, anything behind the object breaks the array or adds an element
    alone = F.json_array_length(F.concat(F.lit("["), c, F.lit("]"))) == 1
    return F.coalesce(F.when(c.rlike(_OBJECT_LINE), alone), F.lit(False))


def parse_lines(lines: DataFrame, schema: T.StructType = EVENT_SCHEMA, value_col: str = "payload") -> DataFrame:
    """Add the declared fields, ``_other_fields`` and ``_corrupt_record`` to each line.

    Corrupt lines (not a strict JSON object, or a wrong JSON type such as
    text where a number is due or a number where text is due) get NULL fields
    and their text in ``_corrupt_record``; good lines get NULL there.  Keys
    that aren't declared stay together as JSON text in ``_other_fields``, NULL
    if there are none, so their types can change without touching a row.
    """
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType())])
    read = lines.withColumns({
        "_parsed": F.from_json(F.col(value_col), with_corrupt, STRICT_JSON),
        "_values": F.from_json(F.col(value_col), "map<string,variant>", STRICT_JSON),
    })
    parsed = F.col("_parsed")
    texts = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    # the JSON reader would turn any value into text
    not_text = F.exists(F.array(*[F.schema_of_variant(F.try_element_at("_values", F.lit(name))) for name in texts]), lambda k: ~k.isin("STRING", "VOID"))
    bad = (~is_json_object_text(F.col(value_col))) | parsed.isNull() | parsed[CORRUPT].isNotNull() | F.coalesce(not_text, F.lit(False))
    others = F.map_filter("_values", lambda k, _: ~k.isin([f.name for f in schema.fields]))
    fields = {f.name: F.when(~F.col("_bad"), parsed[f.name]) for f in schema.fields}
    fields[OTHER_FIELDS] = F.when(~F.col("_bad") & (F.size(others) > 0), F.to_json(others))
    fields[CORRUPT] = F.when(F.col("_bad"), F.col(value_col))
    # Spark moves filters below computed columns, where they would parse each line again for every mention of a field, but not below a generator
    row = F.inline(F.array(F.struct(*[value.alias(name) for name, value in fields.items()])))
    return read.withColumn("_bad", bad).select(*[c for c in lines.columns if c not in fields], row)


def repaired_line(line: Column) -> Column:
    """A corrupt line with what is wrong only in form put right: single quotes, and numbers sent as text.

    Single quotes become double quotes where the line isn't a JSON object as it
    is.  A text ``amount`` or ``customer_id`` that is all number becomes one.
    """

    def read(text: Column) -> Column:
        return F.when(is_json_object_text(text), F.from_json(text, "map<string,variant>", STRICT_JSON))

    values = F.coalesce(read(line), read(F.replace(line, F.lit("'"), F.lit('"'))))

    def number(key: Column, value: Column) -> Column:
        text = F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
        whole = F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("bigint"))
        amount = F.when(text.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"), text.try_cast("double"))
        found = F.when(key == "customer_id", whole.cast("variant")).when(key == "amount", amount.cast("variant"))
        return F.coalesce(found, value)

    return F.coalesce(F.to_json(F.transform_values(values, number), {"ignoreNullFields": "false"}), line)


def split_lines(files: DataFrame, text_col: str = "value") -> DataFrame:
    """One row per line of whole-file text: ``line_no`` (1-based) and ``payload``.

    A single trailing newline ends the last line rather than starting an
    empty one; every other empty line is kept.
    """
    body = F.when(F.col(text_col).endswith("\n"), F.expr(f"substr({text_col}, 1, length({text_col}) - 1)")).otherwise(
        F.col(text_col)
    )
    return (
        files.withColumn("_body", body)
        .filter(F.col("_body").isNotNull() & ~((F.col(text_col) == F.lit(""))))
        .select("*", F.posexplode(F.split(F.col("_body"), "\n", -1)).alias("_pos", "payload"))
        .withColumn("line_no", (F.col("_pos") + 1).cast("int"))
        .drop("_pos", "_body", text_col)
    )


def _file_columns(root: str) -> dict[str, Column]:
    base = root.rstrip("/").split(":", 1)[-1].lstrip("/") if ":" in root.split("/", 1)[0] else root.strip("/")
    path = F.col("_metadata.file_path")
    return {
        "file_path": F.regexp_replace(path, "^.*?" + re.escape(base) + "/", ""),
        "file_modified_at": F.col("_metadata.file_modification_time").cast("timestamp_ntz"),
    }


def read_landing_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the landing folder (recursively), one row per line.

    Columns: ``file_path`` (relative to ``root``), ``file_modified_at``,
    ``line_no`` and ``payload``.  Files are taken oldest first; each file is
    read once, and a restart with the same checkpoint reads only new files.
    A file may be up to a year older than the newest one, and is read all the same.
    """
    reader = spark.readStream.format("text").option("wholetext", "true").option("recursiveFileLookup", "true").option("maxFileAge", "365d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.load(root).withColumns(_file_columns(root))
    return split_lines(files).select("file_path", "file_modified_at", "line_no", "payload")


def file_stream(
    spark: SparkSession,
    path: str,
    fmt: str = "json",
    schema: T.StructType | None = None,
    max_files_per_trigger: int | None = 10_000,
    recursive: bool = True,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Stream newly arrived files of any Spark file format (JSON, CSV, Parquet, ORC, XML, text).

    A stream needs its schema up front: pass it, or it is inferred once from
    the files already present.  Each row carries ``_source_file``.  At most
    ``max_files_per_trigger`` files enter a micro-batch; every trigger lists
    the folder again, so late files are picked up without a backfill.
    """
    opts = dict(options or {})
    if recursive:
        opts["recursiveFileLookup"] = "true"
    if schema is None:
        schema = spark.read.format(fmt).options(**opts).load(path).schema
    reader = spark.readStream.format(fmt).schema(schema).options(**opts)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path).withColumn("_source_file", F.col("_metadata.file_path"))


def read_landing_batch(spark: SparkSession, root: str, modified_after=None) -> DataFrame:
    """The same rows as ``read_landing_stream``, read once in batch.

    ``modified_after`` keeps only files modified at or after that instant; the
    condition is on file metadata, so older files are skipped unread.
    """
    files = spark.read.format("text").option("wholetext", "true").option("recursiveFileLookup", "true").load(root)
    if modified_after is not None:
        files = files.filter(F.col("_metadata.file_modification_time") >= F.lit(modified_after))
    files = files.withColumns(_file_columns(root))
    return split_lines(files).select("file_path", "file_modified_at", "line_no", "payload")


# -- schema inference ---------------------------------------------------------------

def spark_type_name(variant_schema: Column) -> Column:
    """Turn a variant schema string (``OBJECT<a: BIGINT>``) into a Spark type name (``struct<a:bigint>``).

    Decimals become ``double`` (JSON numbers with a fraction) and mixed or
    NULL-only values become ``string``.
    """
    s = F.regexp_replace(variant_schema, r"DECIMAL\(\d+,\d+\)", "DOUBLE")
    s = F.regexp_replace(s, r"\b(VARIANT|VOID)\b(?!:)", "STRING")
    s = F.regexp_replace(s, r"\bOBJECT<", "struct<")
    s = F.regexp_replace(s, r"\bARRAY<", "array<")
    s = F.regexp_replace(s, ": ", ":")
    s = F.regexp_replace(s, ", ", ",")
    for word in ("BIGINT", "STRING", "BOOLEAN", "DOUBLE"):
        s = F.regexp_replace(s, rf"\b{word}\b(?!:)", word.lower())
    return s


def infer_line_schema(lines: DataFrame, value_col: str = "payload", time_col: str = "file_modified_at") -> DataFrame:
    """Per top-level key of the strict JSON object lines: merged type, first appearance, lines.

    ``data_type`` is ``bigint`` when every non-NULL value is an integer,
    ``double`` when numbers include a fraction or exponent, ``boolean``,
    ``struct<...>`` (fields sorted) or ``array<...>`` by the same rule, and
    ``string`` when any value is text, kinds mix, or only NULL was seen.
    """
    maps = lines.filter(is_json_object_text(F.col(value_col))).select(
        F.col(time_col).alias("_t"), F.from_json(F.col(value_col), "map<string,variant>", STRICT_JSON).alias("_m")
    )
    kv = maps.filter(F.col("_m").isNotNull()).select("_t", F.explode("_m").alias("column_name", "_v"))
    kind = F.expr("schema_of_variant(_v)")
    typed = kv.withColumn("_k", F.when(F.col("_v").isNull(), F.lit("VOID")).otherwise(kind))
    is_int = F.col("_k") == "BIGINT"
    is_frac = F.col("_k").startswith("DECIMAL") | (F.col("_k") == "DOUBLE")
    is_bool = F.col("_k") == "BOOLEAN"
    is_str = F.col("_k") == "STRING"
    is_obj = F.col("_k").startswith("OBJECT")
    is_arr = F.col("_k").startswith("ARRAY")
    nested = F.expr("schema_of_variant_agg(CASE WHEN startswith(_k, 'OBJECT') OR startswith(_k, 'ARRAY') THEN _v END)")
    per_key = typed.groupBy("column_name").agg(
        F.min("_t").alias("first_seen_at"),
        F.count(F.lit(1)).alias("lines_with_key"),
        F.max(is_int).alias("_int"),
        F.max(is_frac).alias("_frac"),
        F.max(is_bool).alias("_bool"),
        F.max(is_str).alias("_str"),
        F.max(is_obj).alias("_obj"),
        F.max(is_arr).alias("_arr"),
        nested.alias("_nested"),
    )
    kinds = (
        (F.col("_int") | F.col("_frac")).cast("int") + F.col("_bool").cast("int") + F.col("_obj").cast("int")
        + F.col("_arr").cast("int")
    )
    data_type = (
        F.when(F.col("_str") | (kinds > 1) | (kinds == 0), F.lit("string"))
        .when(F.col("_frac"), F.lit("double"))
        .when(F.col("_int"), F.lit("bigint"))
        .when(F.col("_bool"), F.lit("boolean"))
        .otherwise(spark_type_name(F.col("_nested")))
    )
    return per_key.select(
        "column_name", data_type.alias("data_type"), F.col("first_seen_at").cast("timestamp_ntz"),
        F.col("lines_with_key").cast("bigint"),
    )


def schema_changes(lines: DataFrame, value_col: str = "payload") -> DataFrame:
    """Which delivered file added a key or widened its type, in order of modification time and path.

    A type can only change where a key appears with a new kind of value, so
    one value of each kind, from the first file that holds it, is all that the
    running merge has to see.  Keys and inner fields that were only NULL so far
    have no type yet.
    """
    file = F.struct(F.col("file_modified_at").alias("changed_at"), F.col("file_path").alias("source_file"))
    maps = lines.filter(is_json_object_text(F.col(value_col))).select(
        file.alias("file"), F.explode(F.from_json(value_col, "map<string,variant>", STRICT_JSON)).alias("column_name", "value")
    )
    kind = F.regexp_replace(F.schema_of_variant("value"), r"DECIMAL\(\d+,\d+\)", "DOUBLE")
    typed = maps.withColumn("kind", kind).where("value is not null and kind != 'VOID'")
    first = typed.groupBy("column_name", "kind").agg(F.min("file").alias("file"), F.min_by("value", "file").alias("value"))
    per_key = Window.partitionBy("column_name").orderBy("file")
    merged = F.regexp_replace(F.schema_of_variant_agg("value").over(per_key), r"[^<>, ]+: VOID(, )?", "")
    types = first.select("column_name", "file", spark_type_name(F.regexp_replace(merged, ", >", ">")).alias("new_type")).distinct()
    changes = types.withColumn("old_type", F.lag("new_type").over(per_key)).where("old_type is null or old_type != new_type")
    return changes.select("column_name", "file.source_file", F.col("file.changed_at").cast("timestamp_ntz").alias("changed_at"), "old_type", "new_type")


def widened(old: T.DataType, new: T.DataType) -> T.DataType:
    """The narrowest type that holds the values of both."""
    if old == new:
        return old
    if {type(old), type(new)} == {T.LongType, T.DoubleType}:
        return T.DoubleType()
    if isinstance(old, T.StructType) and isinstance(new, T.StructType):
        return T.StructType(sorted(evolve_schema(old, new).fields, key=lambda f: f.name))
    if isinstance(old, T.ArrayType) and isinstance(new, T.ArrayType):
        return T.ArrayType(widened(old.elementType, new.elementType))
    return T.StringType()


def evolve_schema(stored: T.StructType | None, inferred: T.StructType) -> T.StructType:
    """Add the inferred columns that ``stored`` lacks and widen those it has; never drop or narrow one."""
    if stored is None:
        return inferred
    found = {f.name: f.dataType for f in inferred.fields}
    kept = [T.StructField(f.name, widened(f.dataType, found.pop(f.name, f.dataType))) for f in stored.fields]
    return T.StructType(kept + [T.StructField(name, kind) for name, kind in found.items()])


def schema_from_inference(rows: list[tuple[str, str]]) -> T.StructType:
    """A StructType from ``(column_name, data_type)`` pairs, in the given order."""
    return T.StructType([T.StructField(n, T.DataType.fromDDL(t)) for n, t in rows])
