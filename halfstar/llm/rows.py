"""Helpers for joining per-row decisions back to documents without shuffling the text twice."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.operators.joins import lookup
from halfstar.storage.scratch import materialize

ROW_KEY = ("id_key", "content_key")


def row_key(*extra_columns: str) -> list[Column]:
    """Return a non-null, two-column join key that distinguishes rows with null or duplicate ids."""
    text = F.coalesce("text", F.lit(""))
    return [
        F.coalesce("doc_id", F.lit(0)).cast("long").alias("id_key"),
        F.xxhash64("doc_id", text, *extra_columns).alias("content_key"),
    ]


def wrap_rows(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the row key and all columns as a `row` struct, to avoid name collisions in joins."""
    return docs.select(*row_key(*extra_columns), F.struct("*").alias("row"))


def select_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents marked `kept`, given one decision per row, keyed by `ROW_KEY`.

    Kept rows with the same id and text are deduplicated, keeping the one that sorts first by the
    JSON of its other columns.
    """
    by_key = decisions.groupBy(*ROW_KEY).agg(
        F.max("kept").alias("kept"), F.count("*").alias("n")
    )
    dropped_or_duplicated = materialize(
        by_key.where("NOT kept OR n > 1").drop("n"),
        *ROW_KEY,
        n_repeated=F.count_if("kept")
    )
    joined = lookup(wrap_rows(docs), dropped_or_duplicated)
    kept_rows = joined.where(F.isnull("kept")).select("row")
    if dropped_or_duplicated.stats["n_repeated"]:
        first_row = F.min_by("row", F.to_json("row")).alias("row")
        kept_rows = kept_rows.union(
            joined.where("kept").groupBy(*ROW_KEY).agg(first_row).select("row")
        )
    return kept_rows.select("row.*")
