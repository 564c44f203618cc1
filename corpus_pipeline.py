"""Turn raw documents into a tokenized training mix.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR [--index-dir INDEX_DIR]

Each stage reads the previous stage's output and publishes its own as Parquet. If the job is
interrupted, the same command resumes after the last completed stage. Changing a setting reruns its
stage and all downstream stages.

All stages treat null text as empty and operate on whole documents. All but the last preserve their
input's columns, and empty input produces empty output. Stages that pass text to Python workers
limit the session's Arrow batches to 4 MiB, unless a limit is already configured.
"""

import argparse
import hashlib
from dataclasses import dataclass, replace
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.batches import limit_arrow_batch_size
from halfstar.llm.chunks import resolve_tokenizer_path
from halfstar.llm.digest_index import DigestIndex
from halfstar.llm.jaccard.join import drop_near_duplicates
from halfstar.llm.jaccard.space import ShingleSpace
from halfstar.llm.mixing import cyclic_weights, mix
from halfstar.llm.queries import BPE_RANKS, SOURCE_WEIGHTS, encode_with_digests
from halfstar.llm.tables import read_corpus, read_training_labels
from halfstar.llm.toxicity import THRESHOLD, ToxicitySettings, fit_toxicity
from halfstar.session import get_session
from halfstar.storage.folders import Folder
from halfstar.storage.scratch import resolve_output_folder
from halfstar.storage.versions import Versions, make_settings_tag


@dataclass(frozen=True)
class Settings:
    """Configuration for the pipeline stages.

    Runs that share an `index_dir` deduplicate across crawls; without one, a run only deduplicates
    its own input. `crawl` identifies the crawl and defaults to a fingerprint of its files.
    """

    toxicity: ToxicitySettings = ToxicitySettings()
    max_toxicity: float = THRESHOLD
    index_dir: str | None = None
    crawl: str = ""
    near_copies: ShingleSpace = ShingleSpace(width=5, similarity=0.8)
    source_weights: tuple[float, ...] = SOURCE_WEIGHTS
    tokenizer_dir: str | None = None

    def by_stage(self) -> dict[str, object]:
        """Return the settings that affect each stage's output, keyed by stage name."""
        ranks = Path(resolve_tokenizer_path(BPE_RANKS, self.tokenizer_dir)).read_bytes()
        return {
            "toxicity": (self.toxicity, self.max_toxicity),
            "exact_dedup": (self.index_dir, self.crawl),
            "jaccard_join": self.near_copies,
            "mixing": self.source_weights,
            "bpe": hashlib.sha256(ranks).hexdigest(),
        }


def remove_toxic(
    spark: SparkSession, docs: DataFrame, sf_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Drop rows whose toxicity score is at least `max_toxicity` (0.7 by default).

    The models are trained on the labelled documents in `sf_dir`. Scores depend only on the text,
    so duplicates are either all kept or all dropped.
    """
    limit_arrow_batch_size(spark)
    corpus = read_corpus(spark, sf_dir)
    labels = read_training_labels(spark, sf_dir, "toxic")
    return fit_toxicity(corpus, labels, settings.toxicity).drop_toxic(
        docs, settings.max_toxicity
    )


def remove_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Deduplicate by exact text, keeping the largest id for each new text (nulls sort lowest)."""
    index = DigestIndex(resolve_output_folder(spark, settings.index_dir, "digests"))
    return index.drop_copies(docs, settings.crawl)


def remove_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each cluster.

    The default threshold is a Jaccard similarity of 0.8 over five-word shingles. Texts without
    words are not clustered and are kept. Duplicate rows are reduced to one.
    """
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs, settings.near_copies)


def mix_sources(
    spark: SparkSession, docs: DataFrame, sf_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Resample each row zero to three times so that each source gets its target share of words.

    Upsampled rows keep their id. Null counts as a separate source, and texts without words are
    kept once.
    """
    return mix(docs, cyclic_weights(*settings.source_weights))


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Tokenize each row, returning its token ids and digests of the ids and the decoded text."""
    limit_arrow_batch_size(spark)
    return encode_with_digests(docs, settings.tokenizer_dir)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("mixing", mix_sources),
    ("bpe", encode),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the last stage's output.

    Only the five standard document columns are read. A stage is skipped if its output is already
    published for the same input files and the same settings for it and all upstream stages.
    """
    output = resolve_output_folder(spark, output_dir, "corpus")
    tag = _fingerprint_table_files(spark, sf_dir, "documents")
    settings = replace(settings, crawl=settings.crawl or tag)
    tag = tag + _fingerprint_table_files(spark, sf_dir, "labels")
    stage_settings = settings.by_stage()

    def write_stage(stage, docs: DataFrame, version: Folder) -> None:
        (version / "rows").write(stage(spark, docs, sf_dir, settings))

    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        tag = make_settings_tag((tag, stage_settings[name]))
        version = Versions(output / name).publish_once(
            tag, partial(write_stage, stage, docs)
        )
        docs = (version / "rows").read()
    return docs


def _fingerprint_table_files(spark: SparkSession, sf_dir: str, table: str) -> str:
    """Hash the paths, sizes and modification times of a table's files."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.load(f"{sf_dir}/{table}.parquet")
    digest = files.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]
    return f"{(digest or 0) % 2**64:016x}"


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output_dir", help="folder in which each stage publishes its rows"
    )
    parser.add_argument(
        "--index-dir", help="folder that remembers the texts of all crawls"
    )
    parser.add_argument("--crawl", default="", help="this crawl's name in that index")
    parser.add_argument(
        "--max-toxicity", type=float, default=THRESHOLD, help="score to drop from"
    )
    parser.add_argument(
        "--tokenizer-dir", help="folder of the vocabulary; default: TOKENIZER_DIR"
    )
    arguments = vars(parser.parse_args())
    folders = arguments.pop("data_dir"), arguments.pop("output_dir")
    encoded = run(get_session("corpus-pipeline"), *folders, Settings(**arguments))
    encoded.agg(
        F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    ).show()


if __name__ == "__main__":
    main()
