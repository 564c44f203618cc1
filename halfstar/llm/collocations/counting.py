"""Exact counts of all frequent phrases in a corpus, and of the subphrases each splits into.

1. Each shard of texts is converted to a count automaton and partitioned by prefix range.
2. If ranges have several slots, each range's automata are spread over that many tasks, partially
   merged, and repartitioned by slot. No automaton is split more than a few thousand ways.
3. Each slot's automata are merged by summing their weights, and rare phrases are pruned. Adjacent
   slots are then coalesced into blocks.
4. Each block builds an acceptor of its subphrases, partitioned by the blocks that store them. Those
   blocks compose it with their counts and send the result back.

A phrase contributes one path per shard regardless of its frequency, and a subphrase is requested
once per block regardless of how many phrases contain it, so no word or language becomes a hot key.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.batches import Ragged, lengths_to_offsets, text_or_empty
from halfstar.llm.collocations.automata import NONE, Automata, Paths
from halfstar.llm.collocations.ranges import (
    PrefixRanges,
    build_balanced_ranges,
    count_paths_per_shard,
)
from halfstar.operators.joins import get_shuffle_partitions
from halfstar.storage.scratch import materialize, to_scratch

UNKNOWN_LANGUAGE = "und"

# Approximate maximum number of splits per automaton in each shuffle towards the slots.
FAN_OUT = 4096
# Target sizes for a batch of packed automata that are deserialized together, and for a block.
LOT_BYTES = 8 << 20
BLOCK_BYTES = 1 << 20

_PARCEL_SCHEMA = "address long, sender long, automaton binary"
_PHRASE_SCHEMA = """
    lang string, phrase string, count long, heads array<long>, tails array<long>,
    longer long, n_words long
"""

# Reserved sender IDs that sort first in a block: its own counts, then its longer phrases' counts.
_COUNTS, _LONGER = -2, -1


class _ShuffleMessage(NamedTuple):
    """A packed automaton addressed to a slot or a block."""

    address: int
    sender: int
    automaton: bytes


@dataclass(frozen=True)
class PhraseCounts:
    """Frequent phrase counts, materialized as a table with one automaton per block of slots."""

    automata: DataFrame
    ranges: PrefixRanges
    slots_per_block: int
    width: int

    def with_parts(self, min_words: int = 2) -> DataFrame:
        """Return `count` and related counts per `lang` and `phrase` of at least `min_words` words.

        `heads` and `tails` hold the prefix and suffix counts for a split after the first, second,
        ... word. `longer` is the count of the most frequent returned phrase that contains this one,
        or 0 if there is none. `n_words` is the total word count of the language.
        """
        request_fn = partial(
            _request_subphrase_counts,
            self.ranges,
            self.slots_per_block,
            self.width,
            min_words,
        )
        requests_df = _shuffle_and_process(self.automata, request_fn)
        responses_df = _shuffle_and_process(
            self.automata.union(requests_df),
            partial(_lookup_subphrase_counts, self.width),
        )
        decode_fn = partial(_decode_phrases, self.width, min_words)
        return _shuffle_and_process(
            self.automata.union(responses_df), decode_fn, _PHRASE_SCHEMA
        )


def count_phrases(docs: DataFrame, max_words: int, min_count: int) -> PhraseCounts:
    """Count phrases of up to `max_words` words per `lang`, dropping those below `min_count`."""
    width = max_words + 1
    lang = text_or_empty(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)))
    texts = docs.select(lang.alias("lang"), text_or_empty().alias("text"))
    ranges = build_balanced_ranges(texts, width)

    messages_df = texts.mapInArrow(
        partial(_build_shard_automata, ranges, width), _PARCEL_SCHEMA
    )
    span = ranges.slots_per_range
    while span > 1:
        span = math.ceil(span / FAN_OUT)
        messages_df = _shuffle_and_process(
            messages_df, partial(_repartition_paths, ranges, span, width)
        )
    frequent = materialize(
        _shuffle_and_process(messages_df, partial(_merge_counts, width, min_count))
    )

    n_blocks = max(
        frequent.n_bytes / BLOCK_BYTES, get_shuffle_partitions(docs.sparkSession)
    )
    span = math.ceil(ranges.n_slots / n_blocks)
    by_block_df = frequent.frame.withColumn("address", F.expr(f"address DIV {span}"))
    blocks_df = to_scratch(
        _shuffle_and_process(by_block_df, partial(_merge_counts, width, min_count))
    )
    frequent.discard()
    return PhraseCounts(blocks_df, ranges, span, width)


def _shuffle_and_process(
    parcels: DataFrame,
    handler: Callable[[int, Iterator[_ShuffleMessage]], Iterator[pa.RecordBatch]],
    schema: str = _PARCEL_SCHEMA,
) -> DataFrame:
    """Partition addresses round-robin and stream each one's messages to `handler`, by sender."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        messages = (
            _ShuffleMessage(*(value.as_py() for value in row))
            for batch in batches
            for row in zip(*batch.columns, strict=True)
        )
        for address, group in groupby(messages, attrgetter("address")):
            yield from handler(address, group)
            pa.default_memory_pool().release_unused()

    n_partitions = get_shuffle_partitions(parcels.sparkSession)
    partitioned_df = parcels.repartitionById(n_partitions, F.col("address").cast("int"))
    return partitioned_df.sortWithinPartitions("address", "sender").mapInArrow(
        process_partition, schema
    )


def _build_shard_automata(
    ranges: PrefixRanges, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build automata per shard and range, picking slots by partition ID for repeatable retries."""
    slot_offset = TaskContext.get().partitionId() % ranges.slots_per_range
    for paths in count_paths_per_shard(batches, width):
        addresses = ranges.ranges_of(paths) * ranges.slots_per_range + slot_offset
        yield _build_messages(Automata.of_sorted(paths, addresses), addresses, _COUNTS)


def _repartition_paths(
    ranges: PrefixRanges,
    span: int,
    width: int,
    address: int,
    parcels: Iterator[_ShuffleMessage],
) -> Iterator[pa.RecordBatch]:
    """Route each path to a slot in the group of `span` adjacent slots containing its target."""
    for batch in _batch_messages(parcels):
        paths = Automata.unpack([message.automaton for message in batch], width).union()
        addresses = ranges.slots_of(paths) // span * span + address % span
        yield _build_messages(Automata.of(paths, addresses), addresses, _COUNTS)


def _merge_counts(
    width: int, min_count: int, address: int, parcels: Iterator[_ShuffleMessage]
) -> Iterator[pa.RecordBatch]:
    buffered: list[bytes] = []
    for batch in _batch_messages(parcels):
        buffered = _union_packed(buffered, width, np.add) + [
            message.automaton for message in batch
        ]
    frequent = Automata.unpack(buffered, width).union(least=min_count)
    if len(frequent.weights):
        yield _build_messages(Automata.of(frequent), np.array([address]), _COUNTS)


def _request_subphrase_counts(
    ranges: PrefixRanges,
    slots_per_block: int,
    width: int,
    min_words: int,
    address: int,
    parcels: Iterator[_ShuffleMessage],
) -> Iterator[pa.RecordBatch]:
    """Request each subphrase's count, weighted by the highest count among its parent phrases."""
    phrases = _extract_phrases(next(parcels), width, min_words)
    if not len(phrases.weights):
        return
    subphrases = [_slice_phrases(phrases, 0, 0)]
    for split in range(1, width - 1):
        splittable = phrases.take(phrases.lengths > split + 1)
        subphrases += [
            _slice_phrases(splittable, 0, split),
            _slice_phrases(splittable, split, width),
        ]
    _, labels, weights = zip(*subphrases, strict=True)
    requested = Paths(phrases.symbols, np.concatenate(labels), np.concatenate(weights))
    target_blocks = ranges.slots_of(requested) // slots_per_block
    yield _build_messages(
        Automata.of(requested, target_blocks, np.maximum), target_blocks, address
    )


def _lookup_subphrase_counts(
    width: int, address: int, parcels: Iterator[_ShuffleMessage]
) -> Iterator[pa.RecordBatch]:
    """Look up requested counts. None is missing: a subphrase is never rarer than its phrase."""
    counts = Automata.unpack([next(parcels).automaton], width)
    merged_requests = []
    for batch in _batch_messages(parcels):
        _, senders, requests = zip(*batch, strict=True)
        responses, request_ids = Automata.unpack(requests, width).compose(counts)
        requesters = np.array(senders)[request_ids]
        yield _build_messages(Automata.of(responses, requesters), requesters, address)
        merged_requests = _union_packed(
            [*merged_requests, *requests], width, np.maximum
        )
    if merged_requests:
        yield pa.record_batch(
            {"address": [address], "sender": [_LONGER], "automaton": merged_requests}
        )


def _decode_phrases(
    width: int, min_words: int, _: int, parcels: Iterator[_ShuffleMessage]
) -> Iterator[pa.RecordBatch]:
    phrases = _extract_phrases(next(parcels), width, min_words)
    if not len(phrases.weights):
        return
    responses = list(parcels)
    longer_counts = np.zeros_like(phrases.weights)
    if responses[0].sender == _LONGER:
        longer_counts = Automata.unpack([responses.pop(0).automaton], width).weights_of(
            phrases
        )
    subphrases = Automata.of(
        Automata.unpack([response.automaton for response in responses], width).union()
    )

    splits = range(1, width - 1)
    n_splits = phrases.lengths - 2
    is_valid_split = np.array(splits) <= n_splits[:, None]

    def get_span_counts(spans: Iterable[tuple[int, int]]) -> pa.Array:
        counts = np.column_stack(
            [subphrases.weights_of(_slice_phrases(phrases, *span)) for span in spans]
        )
        return Ragged(counts[is_valid_split], lengths_to_offsets(n_splits)).to_lists()

    words = phrases._replace(labels=phrases.labels[:, 1:]).to_lists()
    yield pa.record_batch(
        {
            "lang": phrases.symbols.take(phrases.labels[:, 0]).cast(pa.string()),
            "phrase": pc.binary_join(words, b" ").cast(pa.string()),
            "count": phrases.weights,
            "heads": get_span_counts((0, split) for split in splits),
            "tails": get_span_counts((split, width) for split in splits),
            "longer": longer_counts,
            "n_words": subphrases.weights_of(_slice_phrases(phrases, 0, 0)),
        }
    )


def _extract_phrases(counts: _ShuffleMessage, width: int, min_words: int) -> Paths:
    paths = Automata.unpack([counts.automaton], width).union()
    return paths.take(paths.lengths > min_words)


def _slice_phrases(phrases: Paths, start: int, stop: int) -> Paths:
    """Slice each phrase to words `[start, stop)`, keeping its language prefix."""
    words = phrases.labels[:, 1:][:, start:stop]
    labels = np.full_like(phrases.labels, NONE)
    labels[:, 0], labels[:, 1 : 1 + words.shape[1]] = phrases.labels[:, 0], words
    return phrases._replace(labels=labels)


def _union_packed(packed: list[bytes], width: int, agg_func: np.ufunc) -> list[bytes]:
    """Return the packed union as a single-element list, or an empty list for empty input."""
    return packed and Automata.of(Automata.unpack(packed, width).union(agg_func)).pack()


def _build_messages(
    automata: Automata, group_ids: np.ndarray, sender: int
) -> pa.RecordBatch:
    """Build one message per automaton, using its group ID as the address."""
    addresses = pc.unique(group_ids).sort()
    senders = np.full(len(addresses), sender)
    return pa.record_batch(
        {"address": addresses, "sender": senders, "automaton": automata.pack()}
    )


def _batch_messages(
    parcels: Iterator[_ShuffleMessage],
) -> Iterator[list[_ShuffleMessage]]:
    batch, n_bytes = [], 0
    for message in parcels:
        batch.append(message)
        n_bytes += len(message.automaton)
        if n_bytes >= LOT_BYTES:
            yield batch
            batch, n_bytes = [], 0
    if batch:
        yield batch
