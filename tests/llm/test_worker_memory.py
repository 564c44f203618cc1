import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from halfstar.llm.batches import (
    BATCH_BYTES,
    BATCH_BYTES_CONFIG_KEY,
    limit_arrow_batch_size,
)
from halfstar.llm.toxicity import DISCOUNT, fit_smoothed_models


def test_bigrams_are_stored_compactly_and_preserve_probabilities():
    ids = np.arange(1, 501)
    prev_ids = np.repeat(ids, len(ids))
    next_ids = np.tile(ids, len(ids))
    counts = 2 + (prev_ids + next_ids) % 7
    totals = 2 * counts.reshape(len(ids), -1).sum(axis=1)
    class_cols = ("n_0", "n_1", "docs_0", "docs_1")
    words = {"word": ids, "spelling": ids.astype(str), "n_after": totals}
    words |= dict.fromkeys(("shared", *class_cols), np.full(len(ids), len(ids)))
    bigrams = {"pair": prev_ids << 32 | next_ids} | dict.fromkeys(class_cols, counts)
    models = fit_smoothed_models(pa.table(words), pa.table(bigrams), min_evidence=8.0)
    assert len(pickle.dumps(models)) < 12 * len(counts)

    backoff_mass = DISCOUNT * len(ids) * models.word_probability[:, next_ids - 1]
    expected = (2 * counts - DISCOUNT + backoff_mass) / totals[prev_ids - 1]
    np.testing.assert_allclose(
        models.probabilities(prev_ids, next_ids), expected, 1e-12
    )


def test_pipeline_stage_limits_arrow_batch_size_for_long_texts(spark, set_conf):
    @F.arrow_udf("long")
    def batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.array(np.full(len(texts), texts.nbytes))

    set_conf(BATCH_BYTES_CONFIG_KEY, "1g")
    spark.conf.unset(BATCH_BYTES_CONFIG_KEY)
    text_expr = "concat(id, repeat(' word', 20000)) AS text"
    docs = spark.range(0, 200, numPartitions=1).selectExpr("id AS doc_id", text_expr)
    corpus_pipeline.encode(spark, docs, "")
    assert docs.agg(F.max(batch_bytes("text"))).first()[0] < 1.1 * BATCH_BYTES


def test_explicit_session_batch_limit_is_not_overridden(spark, set_conf):
    set_conf(BATCH_BYTES_CONFIG_KEY, "1g")
    limit_arrow_batch_size(spark)
    assert spark.conf.get(BATCH_BYTES_CONFIG_KEY) == "1g"
