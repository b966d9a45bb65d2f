"""Exact deduplication by content-defined chunk recipes.

Texts are equal when they are identical without blanks.  Each text is read
once and cut into chunks whose borders depend on the content alone, so equal
stretches of text give equal chunks wherever they stand.  A chunk is addressed
by a 64-bit hash and verified by its SHA-256: where two different chunks share
an address, they get different numbers.  A document's recipe is the ordered
list of its chunks' identifiers.  Only recipes are shuffled and compared; the
long texts never move.

Null texts are empty, and all empty texts are equal.  Of equal texts the row
with the most code points in its original text stays, then the one with the
smallest id (a null id comes last), then the first row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.common import BLANK, numbered, saved, without_rows

#: A chunk ends behind the first of these marks after 512 characters, and after 8,192 characters at the latest.
CHUNK = r"(?s).{512,8191}?[.!?,;:|。、！？]|.{1,8192}"


def chunk_recipes(texts: DataFrame) -> DataFrame:
    """``row, doc_id, n_chars, text_sha256, recipe``; a recipe lists (address, digest) of each chunk in order."""
    flat = texts.select(
        "row", "doc_id", F.length("text").alias("n_chars"), F.regexp_replace("text", BLANK + "+", "").alias("flat")
    )
    chunks = F.when(F.col("flat") == "", F.array(F.lit(""))).otherwise(
        F.regexp_extract_all("flat", F.lit(CHUNK), F.lit(0))
    )
    return flat.select(
        "row",
        "doc_id",
        "n_chars",
        F.sha2("flat", 256).alias("text_sha256"),
        F.transform(chunks, lambda c: F.struct(F.xxhash64(c).alias("address"), F.unhex(F.sha2(c, 256)).alias("digest"))).alias("recipe"),
    )


def verified_recipes(recipes: DataFrame) -> DataFrame:
    """Replace each (address, digest) by the identifier (address, number).

    The number is 0 unless different chunks share the address.
    """
    pieces = recipes.select("row", F.posexplode("recipe").alias("place", "chunk")).select("row", "place", "chunk.*")
    known = pieces.select("address", "digest").distinct()
    shared = known.groupBy("address").count().where("count > 1").select("address")
    numbers = known.join(shared, "address").select(
        "address", "digest", (F.row_number().over(Window.partitionBy("address").orderBy("digest")) - 1).alias("number")
    )
    identified = pieces.join(numbers, ["address", "digest"], "left").select(
        "row", F.struct("place", "address", F.coalesce("number", F.lit(0)).alias("number")).alias("chunk")
    )
    ordered = F.transform(F.array_sort(F.collect_list("chunk")), lambda c: F.struct(c.address.alias("address"), c.number.alias("number")))
    return identified.groupBy("row").agg(ordered.alias("identifiers"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``row, doc_id, keep_id, group_size, kept, text_sha256``.

    ``keep_id`` is the id of the row that stays of the group of equal texts.
    """
    return equal_texts(numbered(docs, id_col, text_col))


def equal_texts(texts: DataFrame) -> DataFrame:
    """The same for texts that are already numbered."""
    recipes = saved(chunk_recipes(texts))
    listed = saved(
        verified_recipes(recipes).join(recipes.drop("recipe"), "row")
    )
    best = F.min(F.struct((-F.col("n_chars")).alias("shorter"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "row"))
    # saved, so that the join below is free to split a large group over several tasks
    groups = saved(listed.groupBy("identifiers").agg(F.count(F.lit(1)).alias("group_size"), best.alias("best")))
    return listed.join(groups, "identifiers").select(
        "row",
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, columns unchanged."""
    return without_rows(docs, lambda texts: equal_texts(texts).where(~F.col("kept")))
