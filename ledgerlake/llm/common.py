"""What the text operators share: numbered texts and saved intermediate results."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sources import new_run_root
from ledgerlake.sources.tables import remove_own

#: The six characters that count as blank in every operator: space, tab, line feed, vertical tab, form feed, return.
BLANK = r"[ \t\n\x0B\f\r]"


def numbered(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``row``, ``doc_id`` and ``text`` of every document; a null text is empty.

    ``row`` tells rows apart where ids repeat or are null.  It follows from how
    the input is split, which changes with the executors at hand: whatever
    reads the rows more than once has to save them first.
    """
    return docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).cast("bigint").alias("doc_id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )


_folder: ContextVar[str | None] = ContextVar("folder", default=None)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Tables ``saved`` within the block are removed at its end; results that read them have to be written by then."""
    folder = new_run_root(spark, "passing")
    token = _folder.set(folder)
    try:
        yield
    finally:
        _folder.reset(token)
        remove_own(spark, folder)


def saved(df: DataFrame) -> DataFrame:
    """``df`` written as a table to the shared folder of ``spark.checkpoint.dir``, and read again.

    Later steps read that copy: nothing before it runs again, also when
    executors are lost, and each task sees the same rows.  Plans start anew
    from the table and know its size.  The tables lie under ``ledgerlake/`` in
    that folder and may be cleared once the result has been written, which
    ``passing_tables`` does.
    """
    path = new_run_root(df.sparkSession, "text")
    if _folder.get():
        path = f"{_folder.get()}/{path.rsplit('/', 1)[1]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without_rows(docs: DataFrame, dropped: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` without some rows; columns stay as they are.

    ``dropped`` takes the numbered texts and returns the ``row`` of each one to
    leave out.  The documents are saved with their numbers first, so both sides
    mean the same rows.
    """
    table = saved(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")))
    texts = table.select("row", F.col("doc.doc_id").cast("bigint").alias("doc_id"), F.coalesce("doc.text", F.lit("")).alias("text"))
    return table.join(dropped(texts).select("row"), "row", "left_anti").select("doc.*")
