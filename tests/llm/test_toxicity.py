"""All insults in these tests are synthetic."""

import math
import shutil
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from halfstar.llm import toxicity
from halfstar.llm.queries import toxicity_scores
from halfstar.llm.tables import is_held_out, read_corpus
from halfstar.llm.toxicity import (
    THRESHOLD,
    ToxicitySettings,
    fit_toxicity,
    gather_counts,
    fit_smoothed_models,
)
from halfstar.llm.toxicity_tuning import select_best_settings, cross_validate_toxicity
from halfstar.llm.training import Logistic, join_all_labelled, sample_labelled
from halfstar.storage.scratch import create_local_df
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    join_held_out_labels,
    random_words,
)

LABELS_SCHEMA = "doc_id long, label int"
COPIED_PASSAGE = "quartz lantern meadow violin harbour thistle"
SUFFIXES = [first + second for first in "aeiouyäö" for second in "klmnprst"]


def make_text(seed, *phrases):
    words = random_words(seed, 60, n_different=300)
    for i, phrase in enumerate(phrases):
        words.insert(10 + 20 * i, phrase)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on three insults: a word, a bigram of harmless words, a stem with rare forms."""
    toxic = [
        *(make_text(seed, "blorp", "blorp") for seed in range(40)),
        *(make_text(seed, "soggy turnip", "soggy turnip") for seed in range(40, 80)),
        *[f"{COPIED_PASSAGE} blorp"] * 40,
        *(
            make_text(500 + n, f"snörf{SUFFIXES[n]}", f"snörf{SUFFIXES[n - 1]}")
            for n in range(64)
        ),
    ]
    non_toxic = [
        make_text(seed, "soggy", "turnip", "soggy", "turnip")
        for seed in range(100, 400)
    ]
    non_toxic += [
        make_text(600 + n, f"snörb{SUFFIXES[n]}", f"snörb{SUFFIXES[n - 1]}")
        for n in range(64)
    ]
    labels = [
        (doc_id, int(doc_id < len(toxic))) for doc_id in range(len(toxic + non_toxic))
    ]
    return fit_toxicity(
        make_documents_df(spark, toxic + non_toxic),
        create_local_df(spark, labels, LABELS_SCHEMA),
    )


def collect_verdicts(spark, model, texts):
    predictions_df = make_documents_df(spark, texts).select(
        "doc_id", model.score("text") >= THRESHOLD
    )
    return [is_toxic for _, is_toxic in collect_sorted_rows(predictions_df)]


def test_detects_toxic_words_and_bigrams_in_unseen_texts(spark, model):
    texts = [
        make_text(1000, "“Blorp”", "BLORP!!"),
        make_text(1001, "soggy turnip", "soggy turnip"),
        make_text(1002, "soggy", "turnip", "soggy", "turnip"),
        "words that were never seen",
    ]
    assert collect_verdicts(spark, model, texts) == [True, True, False, False]


def test_detects_rare_and_unseen_word_forms_by_stem(spark, model):
    texts = [
        make_text(1003, "snörfak", "snörfet"),
        make_text(1004, "Snörfissimo", "snörfling"),
        make_text(1005, "snörbissimo", "snörbak", "snör", "unsnörfak"),
    ]
    assert model.models.get().stems.to_pylist() == ["snörf"]
    assert collect_verdicts(spark, model, texts) == [True, True, False]


def test_harmless_words_from_duplicated_toxic_text_are_not_flagged(spark, model):
    assert collect_verdicts(spark, model, [COPIED_PASSAGE]) == [False]


def test_shorter_text_scores_lower_at_same_toxic_word_density(spark, model):
    docs = make_documents_df(spark, ["w1 blorp", "w1 blorp " * 3])
    (_, short_score), (_, long_score) = collect_sorted_rows(
        docs.select("doc_id", model.score("text"))
    )
    assert short_score < long_score


def test_repetition_neither_masks_insults_nor_inflates_single_word(spark, model):
    padded = make_text(1006, "blorp", "blorp") + " w1 w2 w3" * 2000
    repeated = make_text(1007, "soggy", "turnip", "soggy", "turnip") + " w1 blorp" * 50
    assert collect_verdicts(spark, model, [padded, repeated]) == [True, False]


def test_both_models_are_probability_distributions(model):
    models = model.models.get()
    words = models.words.to_numpy()
    unseen = np.array([12345])
    for previous in [*words[:40], 54321]:
        vocab_mass = models.probabilities(np.full(len(words), previous), words).sum(
            axis=1
        )
        unseen_mass = models.probabilities(np.array([previous]), unseen)[:, 0] * (
            2**32 - len(words)
        )
        np.testing.assert_allclose(vocab_mass + unseen_mass, 1)


def reference_kneser_ney(labelled, min_evidence):
    """Return a Kneser-Ney probability function of (label, previous word, word).

    The empty string marks the start and end of a text.
    """
    left_contexts, bigram_first_contexts, word_first_contexts = (
        defaultdict(set) for _ in range(3)
    )
    for text, label in labelled:
        words, seen = ["", "", *text.split(), ""], set()
        for left_word, *bigram in zip(words, words[1:], words[2:], strict=False):
            bigram, word = tuple(bigram), bigram[1]
            left_contexts[label, bigram].add(left_word)
            for ngram, first_contexts in (
                (bigram, bigram_first_contexts),
                (word, word_first_contexts),
            ):
                if ngram not in seen:
                    first_contexts[label, ngram].add((left_word, bigram))
            seen |= {bigram, word}
    bigrams = {bigram for _, bigram in left_contexts}
    class_counts = [
        Counter(
            bigram[1] for bigram_label, bigram in left_contexts if bigram_label == label
        )
        for label in (0, 1)
    ]
    shared_counts = Counter(word for _, word in bigrams)
    class_sizes = [
        1 + sum(len(word_first_contexts[label, word]) for word in shared_counts)
        for label in (0, 1)
    ]
    class_priors = [size / sum(class_sizes) for size in class_sizes]

    def is_discriminative(ngram, first_contexts):
        counts = [len(first_contexts[label, ngram]) for label in (0, 1)]
        terms = (
            n * math.log(n / sum(counts) / class_priors[label])
            for label, n in enumerate(counts)
            if n
        )
        return sum(terms) >= min_evidence

    def discounted_prob(counts, word, backoff_prob, is_retained=lambda word: True):
        probs = {
            w: max(n - 0.75, 0) / counts.total()
            for w, n in (+counts).items()
            if is_retained(w)
        }
        return probs.get(word, 0) + (1 - sum(probs.values())) * backoff_prob

    def shared_prob(word):
        return discounted_prob(shared_counts, word, 2**-32)

    discriminative_words = {
        word for word in shared_counts if is_discriminative(word, word_first_contexts)
    }
    class_probs = [
        {
            w: discounted_prob(class_counts[label], w, shared_prob(w))
            for w in discriminative_words
        }
        for label in (0, 1)
    ]
    backoff_weights = [
        (1 - sum(probs.values())) / (1 - sum(map(shared_prob, discriminative_words)))
        for probs in class_probs
    ]

    def probability(label, previous, word):
        next_counts, total_counts = Counter(), {}
        for bigram in (bigram for bigram in bigrams if bigram[0] == previous):
            total_counts[bigram[1]] = next_counts[bigram[1]] = len(
                left_contexts[0, bigram]
            ) + len(left_contexts[1, bigram])
            if bigram[1] in discriminative_words or is_discriminative(
                bigram, bigram_first_contexts
            ):
                next_counts[bigram[1]] = (
                    len(left_contexts[label, bigram]) / class_priors[label]
                )
            if total_counts[bigram[1]] < 3:
                next_counts[bigram[1]] = total_counts[bigram[1]]
        unigram_prob = class_probs[label].get(
            word, backoff_weights[label] * shared_prob(word)
        )
        return discounted_prob(
            next_counts, word, unigram_prob, lambda w: total_counts[w] >= 3
        )

    return probability


def test_evidence_matches_kneser_ney_reference(spark):
    """Use two-letter words, which are too short to have stems."""

    def make_short_word_text(seed, phrase):
        words = [
            f"{a}{b}"
            for a, b in np.random.default_rng(seed).choice(list("abcde"), (25, 2))
        ]
        return " ".join([*words[:9], phrase, *words[9:]])

    insertions = [("xx", 1), ("yy zz", 1), ("yy aa zz", 0), ("zz", 0), ("yy", 0)] * 30
    labelled = [
        (make_short_word_text(seed, phrase), label)
        for seed, (phrase, label) in enumerate(insertions)
    ]
    models = fit_smoothed_models(
        *gather_counts(create_local_df(spark, labelled, "text string, label int")), 8.0
    )
    probability = reference_kneser_ney(labelled, 8.0)

    def log_ratio(*bigram):
        return math.log(probability(1, *bigram) / probability(0, *bigram))

    unseen_texts = [
        "",
        "qq",
        "xx ab " * 4,
        *(make_short_word_text(900 + n, insertions[n][0]) for n in range(5)),
    ]
    expected = []
    for words in (["", *text.split(), ""] for text in unseen_texts):
        weights = {bigram: 2 - 1 / n for bigram, n in Counter(pairwise(words)).items()}
        total = sum(
            w * (log_ratio(*bigram) - log_ratio("qq", "qq"))
            for bigram, w in weights.items()
        )
        expected.append((total, sum(weights.values())))
    np.testing.assert_allclose(
        models.evidence(pa.array(unseen_texts)), expected, atol=1e-9
    )
    assert min(expected[3][0], expected[4][0]) > 2 + max(
        total for total, _ in expected[5:]
    )


def test_cross_validation_rejects_settings_that_overfit_or_underfit(spark):
    texts = [make_text(seed, *["blorp"] * (seed % 3 == 0)) for seed in range(240)]
    docs = make_documents_df(spark, texts)
    labels = docs.selectExpr("doc_id", "int(doc_id % 3 = 0) AS label")
    trials = cross_validate_toxicity(docs, labels, (0.0, 12.0, 999.0), (64,), n_folds=2)
    assert select_best_settings(trials) == ToxicitySettings(12.0, 64)
    errors = dict(
        collect_sorted_rows(trials, "min_evidence", F.expr("n_missed + n_false_alarms"))
    )
    assert errors[12.0] == 0 < min(errors[0.0], errors[999.0])


def test_held_out_labels_do_not_leak_into_scores(spark, small_dir, tmp_path):
    shutil.copy(f"{small_dir}/documents.parquet", tmp_path)
    flipped_label = F.when(is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels = read_corpus(spark, small_dir, "labels").withColumn("toxic", flipped_label)
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    scores, scores_after_flip = (
        collect_sorted_rows(toxicity_scores(spark, str(d)))
        for d in (small_dir, tmp_path)
    )
    assert scores == scores_after_flip


def test_drop_toxic_preserves_edge_case_rows_and_columns(model, odd_docs, no_docs):
    filtered_df = model.drop_toxic(odd_docs)
    assert (filtered_df.columns, filtered_df.count()) == (
        odd_docs.columns,
        len(EDGE_CASE_ROWS),
    )
    assert model.drop_toxic(no_docs).count() == 0


@pytest.mark.parametrize(
    "label, low, high", [(None, 0.5, 0.5), (0, 0, 0.2), (1, 0.8, 1)]
)
def test_fits_with_no_labels_or_single_class(odd_docs, label, low, high):
    labels = odd_docs.select("doc_id", F.lit(label).cast("int").alias("label"))
    model = fit_toxicity(odd_docs, labels)
    assert all(
        low <= score <= high
        for (score,) in collect_sorted_rows(odd_docs.select(model.score("text")))
    )


def test_counts_all_labelled_texts_without_sampling(spark):
    docs = make_documents_df(spark, [f"word{i}" for i in range(12_000)])
    model = fit_toxicity(docs, docs.selectExpr("doc_id", "int(doc_id < 500) AS label"))
    assert len(model.models.get().words) == 12_000 + 1


def test_counts_do_not_depend_on_the_number_of_shards(spark, monkeypatch):
    rows = [
        (" ".join(random_words(seed % 50, 60, 20)), seed % 3 % 2) for seed in range(90)
    ]
    labelled_df = create_local_df(spark, rows, "text string, label int")
    single_shard_counts = gather_counts(labelled_df)
    monkeypatch.setattr(toxicity, "TEXT_BYTES_PER_SHARD", 2_000)
    assert (
        gather_counts(labelled_df) == single_shard_counts
        and single_shard_counts[1].num_rows > 100
    )


def test_deduplicates_doc_ids_keeping_max_text_and_label(spark):
    docs = create_local_df(
        spark, [(1, "a"), (1, "b"), (2, None), (3, "c")], "doc_id long, text string"
    )
    labels = create_local_df(spark, [(1, 0), (1, 1), (2, 0), (3, 7)], LABELS_SCHEMA)
    actual = collect_sorted_rows(
        join_all_labelled(docs, labels).rows, "doc_id", "text", "label"
    )
    assert actual == [(1, "b", 1), (2, "", 0)]


def test_logistic_fit_on_dataframe_matches_fit_on_arrays(spark):
    x, noise, weights = np.random.default_rng(1).random((3, 500))
    labels = (x > noise).astype(int)
    df = spark.createDataFrame(pa.table({"x": x, "label": labels, "weight": weights}))
    actual = Logistic.fit_table(df, 0.1)
    expected = Logistic.fit(x[:, None], labels, weights, 0.1)
    np.testing.assert_allclose(
        actual.log_odds(x[:, None]), expected.log_odds(x[:, None]), atol=1e-7
    )


def test_labelled_sample_respects_row_and_byte_limits(spark):
    docs = make_documents_df(spark, ["ten bytes."] * 300)
    labels = docs.select("doc_id", (F.col("doc_id") < 4).cast("int").alias("label"))
    for max_bytes, expected in ((None, [(0, 20), (1, 4)]), (75, [(0, 7), (1, 4)])):
        sample = sample_labelled(docs.union(docs), labels.union(labels), 20, max_bytes)
        assert collect_sorted_rows(sample.rows.groupBy("label").count()) == expected
        assert sample.n_labelled == (296, 4)


@pytest.mark.parametrize("n_long_bytes, n_kept", [(510, 50), (995, 49), (5000, 49)])
def test_long_text_does_not_evict_other_texts_from_sample(spark, n_long_bytes, n_kept):
    first_sampled_id = spark.range(50).orderBy(F.xxhash64("id")).first().id
    texts = [
        "x" * (n_long_bytes if doc_id == first_sampled_id else 10)
        for doc_id in range(50)
    ]
    docs = make_documents_df(spark, texts)
    sample = sample_labelled(docs, docs.withColumn("label", F.lit(1)), 100, 1000)
    assert sample.rows.count() == n_kept


def test_held_out_accuracy(spark, large_dir):
    rows = join_held_out_labels(toxicity_scores(spark, large_dir), large_dir)
    assert rows.score.between(0, 1).all()
    assert rows.predicted[rows.toxic == 1].mean() > 0.92
    assert rows.predicted[rows.toxic == 0].mean() < 0.005
