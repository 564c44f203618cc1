"""All hosts and pages in these tests are synthetic."""

import random
import re
import shutil
import string

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from halfstar.llm.quality import (
    estimate_priors,
    fit_quality,
    extract_host,
    score_quality,
    extract_section,
    apply_site_priors,
    extract_visible_text,
)
from halfstar.llm.queries import document_quality, page_quality
from halfstar.llm.tables import is_held_out, read_corpus, read_training_labels
from halfstar.storage.scratch import create_local_df
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, join_held_out_labels

EVIDENCE_SCHEMA = "doc_id long, host string, path string, log_odds double"


@pytest.mark.usefixtures("as_if_large")
def test_neutral_text_falls_back_to_path_then_host_then_corpus_prior(spark):
    rng = np.random.default_rng(0)
    good_rates = {("good", p): 0.95 for p in "abc"} | {("bad", p): 0.1 for p in "abc"}
    good_rates |= {("good", "spam"): 0.3, ("fair", "a"): 0.6, ("fair", "b"): 0.7}
    confident_rows = [
        (0, host, path, 6.0 if rng.random() < rate else -6.0)
        for (host, path), rate in good_rates.items()
        for _ in range(200)
    ]
    sites = [
        ("good", "a"),
        ("good", "new"),
        (None, ""),
        ("tiny", "new"),
        ("good", "spam"),
    ]
    neutral_rows = [
        (doc_id, *site, 0.0) for doc_id, site in enumerate([*sites, ("bad", "a")], 1)
    ]
    evidence_df = create_local_df(
        spark, [*confident_rows, (0, "tiny", "a", -6.0), *neutral_rows], EVIDENCE_SCHEMA
    )
    scores = (
        apply_site_priors(evidence_df, 0.5)
        .where("doc_id > 0")
        .orderBy("doc_id")
        .toPandas()
    )
    good_path, good_host, no_host, tiny_host, spam_path, bad_path = scores.score
    assert good_path > good_host > no_host > spam_path > bad_path
    assert no_host > tiny_host > bad_path
    assert (scores.text_score == 0.5).all()
    assert good_path == pytest.approx(0.95, abs=0.04)
    assert scores.host_quality[5] < scores.host_quality[3] < scores.host_quality[2]


def test_posteriors_match_pandas_reference(spark):
    rng = np.random.default_rng(2)
    rows = pd.DataFrame(
        {"host": rng.zipf(1.5, 400) % 25, "path": rng.integers(4, size=400)}
    )
    site_effects = rng.normal(size=(25, 1)) * 2 + rng.normal(size=(25, 4))
    rows["log_odds"] = site_effects[rows.host, rows.path] + rng.normal(size=400)
    rows = rows.astype({"host": str, "path": str}).assign(
        good=1 / (1 + np.exp(-rows.log_odds))
    )
    path_stats = (
        rows.assign(n=1.0, squares=rows.good**2)
        .groupby(["host", "path"], as_index=False)
        .sum()
    )
    priors = estimate_priors(spark.createDataFrame(path_stats), 0.5)

    def compute_host_posterior(host_rows):
        """Return the host's posterior mean and precision under a normal model.

        Each path's mean is the host mean plus path-level and text-level noise.
        """
        means = host_rows.groupby("path").good.agg(["mean", "size"])
        precisions = 1 / (1 / priors.path_strength + 1 / means["size"])
        precision = precisions.sum() + priors.host_strength
        weighted_sum = precisions @ means["mean"] + priors.host_strength * priors.mean
        return weighted_sum / precision, precision

    expected = []
    for row in rows.itertuples():
        host_rows = rows[rows.host == row.host]
        mean, precision = compute_host_posterior(host_rows[host_rows.path != row.path])
        prior_strength = 1 / (1 / priors.path_strength + 1 / precision)
        path_scores = host_rows.good[host_rows.path == row.path]
        with_and_without_row = path_scores, path_scores.drop(row.Index)
        path_quality, prior = (
            (x.sum() + prior_strength * mean) / (len(x) + prior_strength)
            for x in with_and_without_row
        )
        odds = np.exp(row.log_odds) * prior / (1 - prior) / (0.6 / 0.4)
        expected.append(
            (
                row.Index,
                odds / (1 + odds),
                row.good,
                compute_host_posterior(host_rows)[0],
                path_quality,
            )
        )
    evidence_df = create_local_df(
        spark, list(rows.drop(columns="good").itertuples()), EVIDENCE_SCHEMA
    )
    np.testing.assert_allclose(
        collect_sorted_rows(apply_site_priors(evidence_df, 0.6)), expected
    )
    assert (
        sum(
            (score > 0.5) != (text_score > 0.5) for _, score, text_score, *_ in expected
        )
        > 10
    )


def test_estimate_priors_recovers_prior_strengths(spark):
    rng, path_stats = np.random.default_rng(1), []
    for host in range(1500):
        host_rate = rng.beta(0.7 * 10, 0.3 * 10)
        for path in range(rng.integers(1, 8)):
            n = int(rng.integers(1, 80))
            n_good = rng.binomial(n, rng.beta(host_rate * 30, (1 - host_rate) * 30))
            path_stats.append(
                (str(host), str(path), float(n), float(n_good), float(n_good))
            )
    schema = "host string, path string, n double, good double, squares double"
    priors = estimate_priors(create_local_df(spark, path_stats, schema), 0.5)
    assert priors.mean == pytest.approx(0.7, abs=0.02)
    assert priors.host_strength == pytest.approx(10, rel=0.15)
    assert priors.path_strength == pytest.approx(30, rel=0.15)


def test_handles_edge_case_rows_and_empty_tables(odd_docs, no_docs):
    labels = odd_docs.select("doc_id", (F.col("doc_id") % 2).alias("label"))
    site_cols = F.col("source"), F.lit(None)
    scores = score_quality(
        odd_docs, fit_quality(odd_docs, labels), *site_cols
    ).toPandas()
    assert len(scores) == len(EDGE_CASE_ROWS)
    assert scores.drop(columns="doc_id").stack(future_stack=True).between(0, 1).all()

    untrained_model = fit_quality(no_docs, labels.limit(0))
    assert {
        log_odds
        for (log_odds,) in collect_sorted_rows(
            odd_docs.select(untrained_model.log_odds("text"))
        )
    } == {0}
    assert score_quality(no_docs, untrained_model, *site_cols).count() == 0


def test_extracts_host_section_and_visible_text(spark):
    html = '<title>T</title><script>"</p>"</script><nav>Home</nav><p>One <b>two</b></p><!-- x -->'
    pages = [("https://WWW.Example.org/en/7?a=b", html), ("http://example.net/7", "<p")]
    pages.append((None, None))
    extracted_df = create_local_df(
        spark, [*pages, ("not a url", "")], "url string, html string"
    ).select(extract_host("url"), extract_section("url"), extract_visible_text("html"))
    assert collect_sorted_rows(extracted_df) == [
        (None, None, None),
        (None, None, ""),
        ("example.net", "", "<p"),
        ("example.org", "en", "One two\n"),
    ]


def test_held_out_accuracy(spark, medium_dir):
    rows = join_held_out_labels(document_quality(spark, medium_dir), medium_dir)
    assert rows.predicted[rows.quality == 1].mean() > 0.97
    assert rows.predicted[rows.quality == 0].mean() < 0.1


def with_random_letters(text):
    rng = random.Random(text)
    return re.sub("[a-z]", lambda _: rng.choice(string.ascii_lowercase), text)


def test_rejects_good_texts_with_randomised_letters(spark, medium_dir):
    docs = read_corpus(spark, medium_dir)
    labels = read_corpus(spark, medium_dir, "labels")
    classifier = fit_quality(docs, read_training_labels(spark, medium_dir, "quality"))
    good_rows = collect_sorted_rows(
        docs.join(labels, "doc_id").where("quality = 1"), "text"
    )
    garbled_df = make_documents_df(
        spark, [with_random_letters(text) for (text,) in good_rows]
    )
    assert garbled_df.where(classifier.log_odds("text") < 0).count() > 0.97 * len(
        good_rows
    )


def test_distinguishes_texts_with_same_structure_by_vocabulary(spark):
    def make_text(seed):
        keywords = "winner casino jackpot" if seed % 2 else "winter garden harvest"
        return " ".join(["the", "and", "of"] * (5 + seed % 7) + keywords.split())

    docs = make_documents_df(spark, list(map(make_text, range(120))))
    labels = docs.where("doc_id < 100").selectExpr("doc_id", "1 - doc_id % 2 AS label")
    accepted_df = docs.where("doc_id >= 100").where(
        fit_quality(docs, labels).log_odds("text") > 0
    )
    assert collect_sorted_rows(accepted_df, "doc_id") == [
        (doc_id,) for doc_id in range(100, 120, 2)
    ]


def test_page_quality_is_based_on_article_text(spark, medium_dir, tmp_path):
    for name in ("documents", "labels"):
        shutil.copy(f"{medium_dir}/{name}.parquet", tmp_path)
    docs = read_corpus(spark, medium_dir).withColumn("held_out", is_held_out())
    rows = join_held_out_labels(docs, medium_dir)
    articles = [*rows.text, *map(with_random_letters, rows.text[:20])]
    html = [
        f"<nav>Home</nav><p>{text}</p><footer>Imprint</footer>" for text in articles
    ]
    urls = [f"https://site{i % 9}.example.org/a/1" for i in range(len(html))]
    pages = pd.DataFrame({"url": urls, "html": html}).reset_index(names="page_id")
    pages.to_parquet(tmp_path / "pages.parquet")
    predictions = (
        page_quality(spark, str(tmp_path)).toPandas().sort_values("page_id").predicted
    )
    assert np.mean(predictions == [*rows.quality, *[0] * 20]) > 0.96


def test_every_page_is_scored_and_most_are_good(spark, small_dir):
    pages = page_quality(spark, small_dir).toPandas()
    assert sorted(pages.page_id) == list(range(50))
    assert 0.7 < pages.predicted.mean() < 1
