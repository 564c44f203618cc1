"""Queries that run each corpus operator on a full table in a data folder, with production settings.

For large outputs such as token ids, a query returns hashes that can be used to compare two runs.
Queries that write files accept an `output_dir` and default to a new shared folder.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.bpe import BytePairCodec
from halfstar.llm.chunks import resolve_tokenizer_path
from halfstar.llm.collocations.mining import get_top_collocations
from halfstar.llm.digest_index import DigestIndex
from halfstar.llm.jaccard.join import find_near_duplicate_groups
from halfstar.llm.jaccard.space import ShingleSpace
from halfstar.llm.licences import scan_licences
from halfstar.llm.mixing import cyclic_weights, plan_mix
from halfstar.llm.neighbours.index import build_permutation_index
from halfstar.llm.personal_data import BASE_PII_TYPES, find_personal_data
from halfstar.llm.quality import (
    fit_quality,
    extract_host,
    score_quality,
    extract_section,
    extract_visible_text,
)
from halfstar.llm.quality_rules import (
    examples_from_documents,
    examples_from_pages,
    fit_line_labeller,
)
from halfstar.llm.tables import (
    has_table,
    is_held_out,
    read_corpus,
    read_training_labels,
)
from halfstar.llm.token_files import write_token_files
from halfstar.llm.toxicity import THRESHOLD, fit_toxicity
from halfstar.llm.toxicity_tuning import cross_validate_toxicity
from halfstar.storage.scratch import resolve_output_folder, scratch_scope

STREAM_TOKENIZER = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2
BPE_RANKS = "byte_bpe_multi_50k.tiktoken"
SOURCE_WEIGHTS = (5, 2, 1)
SEARCH_SCALE_FACTORS = (1 / 8, 1 / 4, 1 / 2, 1, 2)
COLLOCATIONS_PER_LANGUAGE = 2000


def token_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents as compressed token files, then read back and checksum each document."""
    output = resolve_output_folder(spark, output_dir, "tokens")
    tokenizer_path = resolve_tokenizer_path(STREAM_TOKENIZER, tokenizer_dir)
    token_files = write_token_files(
        read_corpus(spark, data_dir), output, tokenizer_path, EOS_TOKEN_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return token_files.documents(packed=True).select(
        "doc_id", "start", "n_tokens", checksum
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, using `source` as the host and `lang` as the path."""
    docs = read_corpus(spark, data_dir)
    classifier = fit_quality(docs, read_training_labels(spark, data_dir, "quality"))
    scored = score_quality(docs, classifier, F.col("source"), F.col("lang"))
    detail_columns = ["text_score", "host_quality", "path_quality"]
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        *_prediction_columns(0.5),
        *detail_columns,
    )


def page_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each web page's quality from its text and the host and path of its URL."""
    labels = read_training_labels(spark, data_dir, "quality")
    classifier = fit_quality(read_corpus(spark, data_dir), labels)
    pages = read_corpus(spark, data_dir, "pages").select(
        F.col("page_id").alias("doc_id"),
        "url",
        extract_visible_text("html").alias("text"),
    )
    scored = score_quality(
        pages, classifier, extract_host("url"), extract_section("url")
    )
    detail_columns = ["text_score", "host_quality", "path_quality"]
    return scored.select(
        F.col("doc_id").alias("page_id"), *_prediction_columns(0.5), *detail_columns
    )


def licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licences, base phrase positions and best notice coverage."""
    scanned = scan_licences(read_corpus(spark, data_dir))
    scanned = scanned.withColumn(
        "base", F.filter("matches", lambda match: match["is_base"])
    )

    def format_labels(column: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(column)), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        format_labels("base.label").alias("base_labels"),
        format_labels("matches.label").alias("labels"),
        F.zeroifnull(F.array_max("matches.coverage")).alias("score"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded bytes."""
    return encode_with_digests(read_corpus(spark, data_dir), tokenizer_dir).drop("ids")


def encode_with_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `ids_sha256`, `decoded_sha256` and `ids` for each row."""
    codec = BytePairCodec(
        docs.sparkSession, resolve_tokenizer_path(BPE_RANKS, tokenizer_dir)
    )
    encoded = docs.select("doc_id", codec.round_trip("text").alias("coded"))
    ids = F.col("coded.ids")
    return encoded.select(
        "doc_id",
        F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(ids.cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
        ids,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    docs = read_corpus(spark, data_dir)
    model = fit_toxicity(docs, read_training_labels(spark, data_dir, "toxic"))
    scored = docs.select("doc_id", model.score("text").alias("score"))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), *_prediction_columns(THRESHOLD)
    )


def search_toxicity_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the toxicity model's two hyperparameters on the training set, best first."""
    labels = read_training_labels(spark, data_dir, "toxic")
    return cross_validate_toxicity(read_corpus(spark, data_dir), labels)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest for the four base PII types."""
    detected = read_corpus(spark, data_dir).select(
        "doc_id", find_personal_data("text").alias("found")
    )

    def filter_spans(*pii_types: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*pii_types))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return detected.select(
        "doc_id",
        *(
            F.size(filter_spans(pii_type)).cast("long").alias(f"n_{pii_type}")
            for pii_type in BASE_PII_TYPES
        ),
        F.sha2(format_spans(filter_spans(*BASE_PII_TYPES)), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
        F.size("found").cast("long").alias("n_spans"),
    )


def exact_duplicates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add the documents to a digest index and report which row is kept for each document's text."""
    index = DigestIndex(resolve_output_folder(spark, output_dir, "digests"))
    return index.add(read_corpus(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    return find_near_duplicate_groups(
        read_corpus(spark, data_dir), ShingleSpace(3, 0.9)
    )


def nearest_neighbours(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index all embeddings and find the 10 nearest neighbours of each id divisible by 100."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    index = build_permutation_index(
        vectors, resolve_output_folder(spark, output_dir, "vectors")
    )
    return index.search(vectors.where(F.col("vec_id") % 100 == 0), k=10)


def measure_neighbour_search_costs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index all embeddings and measure recall against cost as the number of files read varies."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    index = build_permutation_index(
        vectors, resolve_output_folder(spark, output_dir, "vectors")
    )
    file_counts = {
        math.ceil(index.reach.n_files * factor) for factor in SEARCH_SCALE_FACTORS
    }
    search_params = [index.reach._replace(n_files=n) for n in sorted(file_counts)]
    return index.costs(vectors, search_params)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words to sample from each document for a mix the size of the corpus."""
    plan = plan_mix(read_corpus(spark, data_dir), cyclic_weights(*SOURCE_WEIGHTS))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "rate"
    )


def content_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word and repetition counts, content ratio and whether it is kept.

    The line labeller is trained on the folder's `labels` and `pages` tables, where available.
    """
    docs, examples = read_corpus(spark, data_dir), []
    with scratch_scope():
        if has_table(spark, data_dir, "labels"):
            labels = read_training_labels(spark, data_dir, "quality")
            examples.append(examples_from_documents(docs, labels))
        if has_table(spark, data_dir, "pages"):
            examples.append(examples_from_pages(read_corpus(spark, data_dir, "pages")))
        labeller = fit_line_labeller(*examples)
    return labeller.report(docs)


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 bigram and trigram collocations per language by association score."""
    return get_top_collocations(read_corpus(spark, data_dir), COLLOCATIONS_PER_LANGUAGE)


def _prediction_columns(threshold: float) -> list[Column]:
    return [
        F.col("score"),
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    ]


EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(w[i:i + 2], ' ')
                   FOR i IN range(1, greatest(len(w) - 1, 2))]) AS s
    FROM words WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(s) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM shingles x JOIN shingles y ON x.s = y.s AND x.doc_id <> y.doc_id GROUP BY a, b
), links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 90 * (x.n + y.n - shared.n)
), reach AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, b FROM reach JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles,
       (SELECT min(other) FROM reach WHERE reach.doc_id = sizes.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE a = sizes.doc_id) AS n_links
FROM sizes
"""

PHRASE_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), words AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS w FROM pieces
), places AS (
    SELECT lang, unnest(w) AS one, unnest(w[2:]) AS two, unnest(w[3:]) AS three FROM words
), uses AS (
    SELECT lang, unnest([[one], [one, two], [one, two, three]]) AS p FROM places
), counts AS (
    SELECT lang, p, count(*) AS f FROM uses WHERE p[-1] IS NOT NULL GROUP BY ALL
), totals AS (
    SELECT lang, CAST(sum(f) AS BIGINT) AS n FROM counts WHERE len(p) = 1 GROUP BY lang
), cuts AS (
    SELECT whole.lang, whole.p, whole.f AS a, k, head.p AS head, tail.p AS tail,
           head.f AS l, tail.f AS r,
           CAST(CAST(a AS HUGEINT) * a * 1000000 // (CAST(l AS HUGEINT) * r) AS BIGINT) AS score
    FROM (SELECT *, unnest(range(1, len(p))) AS k FROM counts WHERE f >= 10) AS whole
    JOIN counts AS head ON head.lang = whole.lang AND head.p = whole.p[:k]
    JOIN counts AS tail ON tail.lang = whole.lang AND tail.p = whole.p[k + 1:]
), parts AS (
    SELECT lang, unnest([head, tail]) AS p, a AS longer FROM cuts
), standing AS (
    SELECT lang, array_to_string(p, ' ') AS phrase, a, l, r, score FROM cuts
    WHERE NOT EXISTS (
        FROM parts WHERE parts.lang = cuts.lang AND parts.p = cuts.p AND 2 * longer >= cuts.a)
    QUALIFY row_number() OVER (PARTITION BY lang, p ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM standing JOIN totals USING (lang) QUALIFY rank <= 2000
"""
