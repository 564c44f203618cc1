"""Schemas and readers for the corpus tables in a data folder, each stored as `<name>.parquet`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.storage.folders import Folder

CORPUS_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality long, toxic long",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<double>",
}


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table, widening narrower numeric types to match its schema."""
    return (Folder(spark, data_dir) / f"{name}.parquet").read(CORPUS_SCHEMAS[name])


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return (Folder(spark, data_dir) / f"{name}.parquet").exists()


def is_held_out() -> Column:
    """Flag a deterministic third of the ids, held out from training to measure accuracy."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def read_training_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Return `doc_id` and the given label column as `label`, excluding held-out ids."""
    labels = read_corpus(spark, data_dir, "labels").where(~is_held_out())
    return labels.select("doc_id", F.col(column).alias("label"))
