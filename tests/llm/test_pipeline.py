import shutil
from pathlib import Path

import pytest

import corpus_pipeline
from corpus_pipeline import Settings
from halfstar.llm.jaccard.space import ShingleSpace
from halfstar.llm.queries import BPE_RANKS
from halfstar.llm.tables import read_corpus
from halfstar.storage.versions import read_published
from tests.helpers import SimulatedStop, collect_sorted_rows, inject_write_failure
from tests.llm.corpora import make_documents_df
from tests.llm.test_jaccard import brute_force_groups

STAGES = dict(corpus_pipeline.STAGES)


def test_pipeline_resumes_after_failure_and_applies_every_stage(
    spark, medium_dir, output, monkeypatch
):
    inject_write_failure(monkeypatch, "output/jaccard_join/")
    with pytest.raises(SimulatedStop):
        corpus_pipeline.run(spark, medium_dir, output.path)
    encoded = corpus_pipeline.run(spark, medium_dir, output.path).toPandas()
    assert len(list(Path(output.path).glob("*/*/_COMPLETE"))) == len(STAGES)

    docs = read_corpus(spark, medium_dir).toPandas()
    non_toxic, exact_deduped, near_deduped, mixed = (
        read_published(spark, f"{output.path}/{name}", "rows")
        .toPandas()
        .sort_values("doc_id")
        for name in list(STAGES)[:-1]
    )
    assert all(
        list(pdf) == list(docs)
        for pdf in (non_toxic, exact_deduped, near_deduped, mixed)
    )

    labels = read_corpus(spark, medium_dir, "labels").toPandas()
    is_retained = labels.doc_id.isin(non_toxic.doc_id)
    assert (
        is_retained[labels.toxic == 0].mean() > 0.99
        and is_retained[labels.toxic == 1].mean() < 0.5
    )
    assert exact_deduped.doc_id.tolist() == sorted(
        non_toxic.groupby("text").doc_id.max()
    )
    expected_indices = sorted(
        {row[2] for row in brute_force_groups(exact_deduped.text, ShingleSpace(5, 0.8))}
    )
    assert (
        near_deduped.doc_id.tolist()
        == exact_deduped.doc_id.iloc[expected_indices].tolist()
    )

    def count_words(pdf):
        return sum(len(text.encode().split()) for text in pdf.text)

    assert (
        set(mixed.doc_id) < set(near_deduped.doc_id)
        and mixed.doc_id.value_counts().max() == 3
    )
    assert count_words(mixed) == pytest.approx(count_words(near_deduped), rel=0.005)
    assert sorted(encoded.doc_id) == mixed.doc_id.tolist()
    assert encoded.ids.map(len).tolist() == encoded.n_tokens.tolist()


def test_setting_change_reruns_affected_and_downstream_stages(
    spark, small_dir, output, tmp_path, monkeypatch
):
    def run_and_list_stages(**overrides):
        executed_stages.clear()
        corpus_pipeline.run(spark, small_dir, output.path, Settings(**overrides))
        return executed_stages

    def make_stage_spy(name):
        return lambda spark, docs_df, *_: executed_stages.append(name) or docs_df.limit(
            1
        )

    executed_stages = []
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, make_stage_spy(name)) for name in STAGES]
    )
    assert run_and_list_stages() == list(STAGES) and run_and_list_stages() == []
    for content in (b"one vocabulary", b"another in its place"):
        (tmp_path / BPE_RANKS).write_bytes(content)
        assert run_and_list_stages(tokenizer_dir=str(tmp_path)) == ["bpe"]
    assert run_and_list_stages(source_weights=(1,)) == ["mixing", "bpe"]
    assert run_and_list_stages(source_weights=(1,), max_toxicity=0.5) == list(STAGES)


def test_second_crawl_is_deduplicated_against_first(
    spark, small_dir, tmp_path, monkeypatch
):
    def run(crawl, output_name):
        settings = Settings(index_dir=str(tmp_path / "index"))
        paths = f"{tmp_path}/{crawl}", f"{tmp_path}/{output_name}"
        deduplicated_df = corpus_pipeline.run(spark, *paths, settings)
        return [text for (text,) in collect_sorted_rows(deduplicated_df, "text")]

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("exact_dedup", STAGES["exact_dedup"])]
    )
    for crawl, texts in {"may": "abb", "june": "bcc"}.items():
        make_documents_df(spark, texts).write.parquet(
            f"{tmp_path}/{crawl}/documents.parquet"
        )
        shutil.copy(f"{small_dir}/labels.parquet", tmp_path / crawl)
    assert [run("may", "x"), run("june", "y"), run("may", "z")] == [
        ["a", "b"],
        ["c"],
        ["a", "b"],
    ]


@pytest.mark.parametrize(
    "name, expected_ids",
    [
        ("toxicity", [None, None, 1, 2, 2, 3, 4, 5, 6, 6]),
        ("exact_dedup", [None, 2, 4, 5, 6, 6]),
        ("jaccard_join", [None, None, 1, 3, 4, 5, 6, 6]),
        ("mixing", [None] * 4 + [1] * 3 + [3, 4, 5] + [6] * 6),
        ("bpe", [None, None, 1, 2, 2, 3, 4, 5, 6, 6]),
    ],
)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, small_dir, odd_docs, no_docs, output, name, expected_ids
):
    result_df = output.write(STAGES[name](spark, odd_docs, small_dir))
    assert [
        doc_id for (doc_id,) in collect_sorted_rows(result_df, "doc_id")
    ] == expected_ids
    assert name == "bpe" or result_df.columns == odd_docs.columns
    assert STAGES[name](spark, no_docs, small_dir).collect() == []
