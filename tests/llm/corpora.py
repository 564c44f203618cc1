"""Small synthetic corpora for tests."""

import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from halfstar.storage.scratch import create_local_df

SCHEMA = "doc_id long, text string, source string"

LONG_TEXT = " ".join(f"w{i % 9973} and{i % 31}" for i in range(120_000))

EDGE_CASE_TEXTS = [
    "",
    " ",
    " \t\r\n\v\f ",
    "one",
    "Two Words",
    "it's   they'll\n\n'd 12,345.6 x-y  ",
    "É é K İ ß 漢字かな。 🙂    　x \u0085 \x00 \x1c",
    "<|endoftext|> is no special token here",
    "a" * 20_000,
]

# Nulls in every column, empty and very long texts, a tie, a duplicate row and a duplicate id.
EDGE_CASE_ROWS = [
    (1, "the same few words stand in several rows", "a"),
    (2, "the same few words stand in several rows", "b"),
    (2, "the same few words stand in several rows", "b"),
    (3, None, "a"),
    (4, "", None),
    (5, LONG_TEXT, "b"),
    (6, "one id has two texts", "a"),
    (6, "and here is that other one", None),
    (None, "a text without any id at all", "a"),
    (None, None, None),
]

# Column names that the operators use internally.
CLASHING_NAMES = """
    row id_key content_key kept n size score copies digest rank label words rate lot weight target
    fingerprint set_id shard start ids host path draw col _salt
""".split()


def make_documents_df(spark, texts):
    return create_local_df(
        spark, [(doc_id, text, "a") for doc_id, text in enumerate(texts)], SCHEMA
    )


def with_clashing_columns(df):
    return df.withColumns({name: F.lit(name) for name in [*CLASHING_NAMES, "a.b"]})


def random_words(seed, n_words, n_different=5000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(n_different)}" for _ in range(n_words)]


def read_texts(data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    return dict(zip(table["doc_id"], table["text"], strict=True))


def join_held_out_labels(scores_df, data_dir):
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pandas()
    return scores_df.toPandas().merge(labels).query("held_out")
