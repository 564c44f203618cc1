"""Line-level statistics for a batch of texts: exact counts and features for line classification."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from halfstar.llm.batches import Ragged, isin_bytes
from halfstar.llm.words import first_occurrence_mask, factorize, word_spans

SYMBOLS = b"#*$%&|<>"

# A word counts as repeated if it is in an n-gram of this size that occurs more than once in its text.
WINDOW_WORDS = 3

# Character classes, by leading UTF-8 byte. Non-ASCII characters count as lowercase letters.
_CHAR_CLASSES = {
    "small": string.ascii_lowercase.encode() + bytes(range(0xC0, 0x100)),
    "capital": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "pause": b".,;:'\"()-?",
    "shout": b"!",
    "symbol": SYMBOLS,
}
_OTHER = len(_CHAR_CLASSES)
_CONTINUATION = len(_CHAR_CLASSES) + 1
_CHAR_CLASS_BY_BYTE = {
    byte: class_id
    for class_id, members in enumerate(_CHAR_CLASSES.values())
    for byte in members
}
_CHAR_CLASS_TABLE = bytes(
    _CHAR_CLASS_BY_BYTE.get(b, _OTHER if b < 0x80 else _CONTINUATION)
    for b in range(256)
)

# Symbols and phrases typical of web page boilerplate.
_BOILERPLATE_PATTERN = r"©|·|»|(?i:copyright|all rights reserved|cookies?\b|privacy policy|log ?in\b|sign up\b)"

N_FEATURES = 2 * (len(_CHAR_CLASSES) + 1) + 12


@dataclass(frozen=True)
class Lines:
    """The non-blank lines of a batch. Text `i` spans lines `offsets[i]:offsets[i + 1]`.

    Lines are split on LF and words on ASCII whitespace, and both are compared exactly. `kinds`
    counts the code points in each line's words by character class.
    """

    offsets: np.ndarray
    texts: pa.Array
    letters: Ragged
    kinds: np.ndarray
    n_words: np.ndarray
    n_distinct_words: np.ndarray
    n_repeat_words: np.ndarray
    is_duplicate: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Lines":
        text_bytes = Ragged.of_bytes(texts)
        (word_starts, word_bytes), (line_starts, lines) = word_spans(
            text_bytes
        ), word_spans(text_bytes, b"\n")
        line_word_offsets = np.append(
            np.searchsorted(word_starts, line_starts), len(word_starts)
        )
        has_word = np.diff(line_word_offsets) > 0
        lines = lines.to_binary().filter(has_word)
        line_word_offsets = np.unique(line_word_offsets)
        line_ids = Ragged(
            factorize(lines), np.searchsorted(line_starts[has_word], text_bytes.offsets)
        )

        word_ids = Ragged(factorize(word_bytes.to_binary()), line_word_offsets)
        line_bytes = Ragged(word_bytes.values, word_bytes.offsets[line_word_offsets])
        is_repeated = _flag_repeated_ngrams(
            Ragged(word_ids.values, line_word_offsets[line_ids.offsets])
        )
        return cls(
            offsets=line_ids.offsets,
            texts=lines.cast(pa.string()),
            letters=line_bytes,
            kinds=_count_char_classes(line_bytes),
            n_words=word_ids.lengths,
            n_distinct_words=Ragged(
                _is_first_occurrence_in_row(word_ids), line_word_offsets
            ).sums(),
            n_repeat_words=Ragged(is_repeated, line_word_offsets).sums(),
            is_duplicate=~_is_first_occurrence_in_row(line_ids),
        )

    @property
    def n_chars(self) -> np.ndarray:
        return self.kinds.sum(axis=1)

    @property
    def n_symbols(self) -> np.ndarray:
        return self.kinds[:, list(_CHAR_CLASSES).index("symbol")]

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return Ragged(values, self.offsets).sums()

    def features(self) -> np.ndarray:
        """Return the feature matrix, with one row per line and `N_FEATURES` columns."""
        class_ratios = self.kinds / self.n_chars[:, None]
        line_bytes, offsets = self.letters
        return np.column_stack(
            [
                class_ratios,
                np.sqrt(class_ratios),
                np.ones(len(class_ratios)),
                np.log(np.minimum(self.n_words, 200)),
                1 / self.n_words,
                np.log(np.minimum(self.n_chars / self.n_words, 40)),
                self.n_distinct_words / self.n_words,
                self.n_repeat_words / self.n_words,
                self.is_duplicate,
                isin_bytes(line_bytes[offsets[:-1]], _CHAR_CLASSES["capital"]),
                isin_bytes(line_bytes[offsets[:-1]], string.punctuation.encode()),
                isin_bytes(line_bytes[offsets[1:] - 1], b".?\"'"),
                isin_bytes(line_bytes[offsets[1:] - 1], b"!"),
                pc.match_substring_regex(self.texts, _BOILERPLATE_PATTERN).to_numpy(
                    zero_copy_only=False
                ),
            ]
        )


def _count_char_classes(line_bytes: Ragged) -> np.ndarray:
    n_classes = _CONTINUATION + 1
    n_lines = len(line_bytes.lengths)
    bin_indices = np.repeat(np.arange(n_lines) * n_classes, line_bytes.lengths)
    bin_indices += np.frombuffer(
        line_bytes.values.tobytes().translate(_CHAR_CLASS_TABLE), np.uint8
    )
    return np.bincount(bin_indices, minlength=n_lines * n_classes).reshape(
        -1, n_classes
    )[:, :_CONTINUATION]


def _is_first_occurrence_in_row(rows: Ragged) -> np.ndarray:
    return first_occurrence_mask(factorize(rows.row_numbers << 32 | rows.values))


def _flag_repeated_ngrams(word_ids: Ragged) -> np.ndarray:
    """Flag words in repeated n-grams. Ids grow word by word, pruning prefixes unique in their text."""
    prefix_ids = word_ids.row_numbers
    starts = np.flatnonzero(
        np.arange(len(prefix_ids)) + WINDOW_WORDS <= word_ids.offsets[prefix_ids + 1]
    )
    prefix_ids = prefix_ids[starts]
    for offset in range(WINDOW_WORDS):
        prefix_ids = factorize(prefix_ids << 32 | word_ids.values[starts + offset])
        is_repeated = np.bincount(prefix_ids)[prefix_ids] > 1
        starts = starts[is_repeated]
        prefix_ids = prefix_ids[is_repeated]
    mask = np.zeros(len(word_ids.values), np.bool_)
    mask[starts[:, None] + np.arange(WINDOW_WORDS)] = True
    return mask
