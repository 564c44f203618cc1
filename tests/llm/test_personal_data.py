"""All addresses, numbers and credentials in this module are synthetic test data."""

import hashlib
import random
import re

from halfstar.llm.personal_data import BASE_PII_TYPES, find_personal_data, redact
from halfstar.llm.queries import personal_data_report
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    read_texts,
)


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    luhn_terms = [
        d * 2 if pos % 2 else d for pos, d in enumerate(reversed(extract_digits(text)))
    ]
    return (
        14 <= len(luhn_terms) <= 19
        and sum(d - 9 if d > 9 else d for d in luhn_terms) % 10 == 0
    )


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def searched_spans(text):
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_spans(spark, texts):
    spans_df = make_documents_df(spark, texts).select(
        "doc_id", find_personal_data("text")
    )
    return [list(map(tuple, spans)) for _, spans in collect_sorted_rows(spans_df)]


def test_base_spans_match_regex_reference(spark):
    rng = random.Random(0)
    parts = [*"0125..  -+()@@aZ_é🙂", "255", "256", "007", "4111 1111", "1.2.", "x.y"]
    parts += ["+1 (", "55501"]
    texts = ["".join(rng.choices(parts, k=60)) for _ in range(5000)]
    texts += ["a@b.c_d@e.f", "a@b.c@d.e", "999.1.1.1.1.2.3.4", "İ 4111-1111-1111-1111"]
    expected = list(map(searched_spans, texts))
    assert {pii_type for spans in expected for pii_type, *_ in spans} == set(
        BASE_PII_TYPES
    )
    actual = [
        [span for span in spans if span[0] in BASE_PII_TYPES]
        for spans in collect_spans(spark, texts)
    ]
    assert actual == expected


def test_detects_additional_pii_types_from_context_and_format(spark):
    cases = [
        ("write to ", "ann [at] example [dot] org", " soon", "masked_email"),
        ("host ", "2001:db8::8a2e:7334", " is down", "ipv6"),
        ("Tel: ", "(030) 555 0100", ".", "local_phone"),
        ("IBAN ", "GB82 WEST 1234 5698 7654 32", " and so on", "iban"),
        ("SSN: ", "078-05-1120", "", "account"),
        ("see ftp://", "ann:made-up", "@localhost/x", "login"),
        ('db_password = "', "n0t-real", '"', "secret"),
        ("key ", "AKIA" + "EXAMPLE0" * 2, " here", "secret"),
    ]
    actual = collect_spans(spark, ["".join(case[:3]) for case in cases])
    assert actual == [
        [(pii_type, len(prefix), len(prefix + value))]
        for prefix, value, _, pii_type in cases
    ]


def test_no_false_positives_on_texts_without_pii(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "The hotel 5550100 has a secret: nothing. Take into account 12 things at 10:30:15.",
        "IBAN GB83 WEST 1234 5698 7654 32 fails its check, std::bad is code, see https://a.org/b",
        "9" * 50_000 + "@" * 50_000 + ":" * 50_000 + "1." * 2 + "+" * 50_000,
    ]
    assert collect_spans(spark, texts) == [[]] * len(texts)


def test_redaction_handles_long_texts_and_merges_overlapping_spans(spark):
    texts = [
        f"{LONG_TEXT} Ann@example.org.",
        "é 10.0.0.1@example.org or +1 (202) 555-0100",
        None,
    ]
    redacted_df = make_documents_df(spark, texts).select("doc_id", redact("text"))
    assert collect_sorted_rows(redacted_df) == [
        (0, f"{LONG_TEXT} <EMAIL>."),
        (1, "é <EMAIL> or <PHONE>"),
        (2, ""),
    ]


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    assert collect_sorted_rows(odd_docs.select(find_personal_data("text"))) == [
        ([],)
    ] * len(EDGE_CASE_ROWS)
    assert collect_sorted_rows(no_docs.select(find_personal_data("text"))) == []


def test_query_counts_and_hashes_base_spans(spark, small_dir):
    expected = []
    for doc_id, text in read_texts(small_dir).items():
        spans = searched_spans(text)
        counts = [
            sum(span[0] == pii_type for span in spans) for pii_type in BASE_PII_TYPES
        ]
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest())
        )
    report_df = personal_data_report(spark, small_dir)
    n_spans = {row.doc_id: row.spans.count(":") // 2 for row in report_df.collect()}
    assert collect_sorted_rows(report_df.drop("spans")) == [
        (*row, n_spans[row[0]]) for row in expected
    ]
