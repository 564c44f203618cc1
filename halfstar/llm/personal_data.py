"""Detect and redact personally identifiable information (PII) by anchor expansion.

A single Aho-Corasick pass finds every anchor in a text: at signs, plus signs, digits, URL schemes
and cue words such as "password". The parsers registered for an anchor then expand it to the
boundaries of the candidate and validate it. Parsers never rescan consumed text, valid or not, so
the scan runs in linear time and spans of the same PII type do not overlap.
"""

import ipaddress
import re
import string
from collections.abc import Callable, Iterable
from functools import partial
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from halfstar.llm.batches import map_texts

# PII types detected by format alone, followed by those that need a cue word or a checksum.
BASE_PII_TYPES = ("email", "ip", "card", "phone")
PII_TYPES = (
    *BASE_PII_TYPES,
    "masked_email",
    "ipv6",
    "local_phone",
    "iban",
    "account",
    "login",
    "secret",
)

_SPAN_ARROW_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
)
_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"


class Span(NamedTuple):
    kind: str
    start: int
    end: int


class ParseResult(NamedTuple):
    """The range a parser consumed, and whether it is a valid match for the parser's PII type."""

    start: int
    end: int
    valid: bool


# Arguments: ASCII-lowercased text, anchor start, anchor end, and the earliest allowed match start.
Parser = Callable[[str, int, int, int], ParseResult]


def find_personal_data(text: Column | str) -> Column:
    """Return all PII spans as (`kind`, `start`, `end`), sorted by start, then `PII_TYPES` order.

    Offsets are zero-based code points and the end is exclusive. Spans of different types may
    overlap. Null or empty text has no spans.
    """
    return map_texts(
        text,
        lambda texts: pa.array(_scan_texts(texts), pa.list_(_SPAN_ARROW_TYPE)),
        _SPANS_SCHEMA,
    )


def redact(text: Column | str, kinds: Iterable[str] = PII_TYPES) -> Column:
    """Replace each span with `<KIND>`, merging overlapping spans. Null text is treated as empty."""
    kinds = frozenset(kinds)

    def redact_batch(texts: pa.Array) -> pa.Array:
        redacted = map(partial(_replace, kinds), texts.to_pylist(), _scan_texts(texts))
        return pa.array(redacted, pa.string())

    return map_texts(text, redact_batch, "string")


def _replace(kinds: frozenset[str], text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if kind in kinds:
            if start >= cursor:
                parts += [text[cursor:start], f"<{kind.upper()}>"]
            cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def _scan_texts(texts: pa.Array) -> list[list[Span]]:
    automaton = ahocorasick.Automaton()
    for kind, parser, anchors in _RULES:
        for anchor in anchors:
            automaton.add_word(
                anchor, [*automaton.get(anchor, []), (kind, parser, len(anchor))]
            )
    automaton.make_automaton()
    return [_scan(automaton, text) for text in pc.ascii_lower(texts).to_pylist()]


def _scan(automaton: ahocorasick.Automaton, text: str) -> list[Span]:
    spans, cursors = [], dict.fromkeys(PII_TYPES, 0)
    for last_index, rules in automaton.iter(text):
        for kind, parser, length in rules:
            if (anchor_start := last_index + 1 - length) >= cursors[kind]:
                start, cursors[kind], valid = parser(
                    text, anchor_start, last_index + 1, cursors[kind]
                )
                if valid:
                    spans.append(Span(kind, start, cursors[kind]))
    return sorted(spans, key=lambda span: (span.start, PII_TYPES.index(span.kind)))


# Characters allowed to the left of an anchor.
_EMAIL_LOCAL_CHARS = frozenset(string.ascii_lowercase + string.digits + "._%+-")
_IPV6_CHARS = frozenset(string.digits + "abcdef:")

# Patterns for the text to the right. Each is matched at a known offset, never searched for.
_DOMAIN = re.compile(r"[a-z0-9-]++(?:\.[a-z0-9-]++)++")
_MASKED_DOMAIN = re.compile(r" ?[a-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[a-z0-9-]++)++")
_IPV4_CANDIDATE = re.compile(r"[0-9]++(?:(?:\.[0-9]++){3})?")
_CARD_CANDIDATE = re.compile(r"[0-9](?:[ -]?[0-9])*+")
_PHONE_CANDIDATE = re.compile(r"[0-9][ ().0-9-]+[0-9]")
_IPV6_TAIL = re.compile(r"[0-9a-f:]*+")
_USER_INFO = re.compile(r"[^\s/:@]++:[^\s/@]++(?=@)")
_NUMBER_LABEL_SUFFIX = r"(?: (?:number|no))?[.:#= ]{1,4}"
_LOCAL_PHONE = re.compile(
    _NUMBER_LABEL_SUFFIX + r"(\(?[0-9][ ().0-9-]{5,18}[0-9])(?!\w)"
)
_ACCOUNT = re.compile(
    _NUMBER_LABEL_SUFFIX + r"([a-z]{0,2}[0-9](?:[ -]?[0-9]){5,19})(?!\w)"
)
_IBAN = re.compile(_NUMBER_LABEL_SUFFIX + r"([a-z]{2}[0-9]{2}(?: ?[a-z0-9]){11,30})")
_SECRET_ASSIGNMENT = re.compile(
    r"""["']? ?[:=] ?["']?([a-z0-9_+/=-](?:[.!@#$%^&*]?[a-z0-9_+/=-]){5,}+)"""
)
_BEARER = re.compile(r" ([a-z0-9_+/=-](?:\.?[a-z0-9_+/=-]){19,}+)")
_KEY_TAIL = re.compile(r"[a-z0-9_-]{16,}+")


def _scan_left(text: str, start: int, limit: int, allowed_chars: frozenset[str]) -> int:
    while start > limit and text[start - 1] in allowed_chars:
        start -= 1
    return start


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char in string.digits]


def _is_word_start(text: str, start: int) -> bool:
    return start == 0 or not text[start - 1].isalnum()


def _parse_email(text: str, at: int, after: int, limit: int) -> ParseResult:
    start = _scan_left(text, at, limit, _EMAIL_LOCAL_CHARS)
    domain = _DOMAIN.match(text, after)
    return (
        ParseResult(start, domain.end(), True)
        if domain and start < at
        else ParseResult(at, at, False)
    )


def _parse_masked_email(text: str, at: int, after: int, limit: int) -> ParseResult:
    local_end = at - 1 if at > limit and text[at - 1] == " " else at
    start = _scan_left(text, local_end, limit, _EMAIL_LOCAL_CHARS)
    domain = _MASKED_DOMAIN.match(text, after)
    if domain and start < local_end:
        return ParseResult(start, domain.end(), True)
    return ParseResult(at, at, False)


def _parse_ipv4(text: str, start: int, _after: int, _limit: int) -> ParseResult:
    match = _IPV4_CANDIDATE.match(text, start)
    octets = [octet.lstrip("0") for octet in match[0].split(".")]
    in_range = all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)
    return ParseResult(start, match.end(), len(octets) == 4 and in_range)


def _parse_ipv6(text: str, colon: int, after: int, limit: int) -> ParseResult:
    start = _scan_left(text, colon, limit, _IPV6_CHARS)
    end = _IPV6_TAIL.match(text, after).end()
    has_word_boundaries = (
        _is_word_start(text, start) and not text[end : end + 1].isalnum()
    )
    if not has_word_boundaries or sum(map(bool, text[start:end].split(":"))) < 3:
        return ParseResult(start, end, False)
    try:
        ipaddress.IPv6Address(text[start:end])
    except ValueError:
        return ParseResult(start, end, False)
    return ParseResult(start, end, True)


def _parse_card(text: str, start: int, _after: int, _limit: int) -> ParseResult:
    match = _CARD_CANDIDATE.match(text, start)
    digits = _extract_digits(match[0])
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return ParseResult(
        start, match.end(), 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    )


def _parse_phone(text: str, plus: int, after: int, _limit: int) -> ParseResult:
    if match := _PHONE_CANDIDATE.match(text, after):
        return ParseResult(
            plus, match.end(), 10 <= len(_extract_digits(match[0])) <= 15
        )
    return ParseResult(plus, after, False)


def _parse_login(text: str, _scheme: int, after: int, _limit: int) -> ParseResult:
    match = _USER_INFO.match(text, after)
    return ParseResult(after, match.end() if match else after, bool(match))


def _parse_prefixed_key(text: str, start: int, after: int, _limit: int) -> ParseResult:
    if _is_word_start(text, start) and (match := _KEY_TAIL.match(text, after)):
        return ParseResult(
            start, match.end(), len(match[0]) == 16 or bool(_extract_digits(match[0]))
        )
    return ParseResult(start, start, False)


def _parse_iban(text: str, cue: int, after: int, _limit: int) -> ParseResult:
    """Take the longest prefix of groups with a valid mod-97 checksum, as words may follow an IBAN."""
    match = _IBAN.match(text, after)
    groups = match[1].split(" ") if match else []
    while len(iban := "".join(groups)) >= 15:
        if int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1:
            return ParseResult(
                match.start(1), match.start(1) + len(" ".join(groups)), True
            )
        groups.pop()
    return ParseResult(cue, cue, False)


def _make_value_parser(pattern: re.Pattern, is_valid: Callable[[str], bool]) -> Parser:
    def parse(text: str, cue: int, after: int, _limit: int) -> ParseResult:
        if _is_word_start(text, cue) and (match := pattern.match(text, after)):
            return ParseResult(*match.span(1), is_valid(match[1]))
        return ParseResult(cue, cue, False)

    return parse


_parse_local_phone = _make_value_parser(
    _LOCAL_PHONE, lambda value: 7 <= len(_extract_digits(value)) <= 15
)
_parse_account = _make_value_parser(
    _ACCOUNT, lambda value: len(set(_extract_digits(value))) > 1
)
_parse_assigned_secret = _make_value_parser(
    _SECRET_ASSIGNMENT, lambda value: len(value) >= 16 or not value.isalpha()
)
_parse_bearer_token = _make_value_parser(_BEARER, lambda value: not value.isalpha())

# Each rule is (PII type, parser, anchors that trigger the parser).
_RULES: tuple[tuple[str, Parser, Iterable[str]], ...] = (
    ("email", _parse_email, ["@"]),
    ("ip", _parse_ipv4, string.digits),
    ("card", _parse_card, string.digits),
    ("phone", _parse_phone, ["+"]),
    ("masked_email", _parse_masked_email, ["[at]", "(at)"]),
    ("ipv6", _parse_ipv6, [":"]),
    (
        "local_phone",
        _parse_local_phone,
        ["tel", "telephone", "phone", "mobile", "fax", "sms"],
    ),
    ("iban", _parse_iban, ["iban", "account"]),
    (
        "account",
        _parse_account,
        ["account", "acct", "routing", "ssn", "social security", "passport"],
    ),
    ("login", _parse_login, ["://"]),
    (
        "secret",
        _parse_assigned_secret,
        ["password", "passwd", "pwd", "secret", "token"],
    ),
    (
        "secret",
        _parse_assigned_secret,
        ["api_key", "api-key", "apikey", "access_key", "secret_key"],
    ),
    ("secret", _parse_bearer_token, ["bearer"]),
    (
        "secret",
        _parse_prefixed_key,
        ["akia", "ghp_", "github_pat_", "xoxb-", "sk_live_"],
    ),
)
