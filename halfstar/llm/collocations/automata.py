"""Weighted acyclic finite-state automata over words, mapping phrases to counts.

The automata are deterministic, and equivalent states at the same depth are merged, so phrases share
both prefixes and suffixes. Each automaton stores its own symbol table; words are never identified
by a hash. Phrases are short, so operations are vectorized over all paths, one word at a time.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from halfstar.llm.batches import Ragged, concatenated_ranges, lengths_to_offsets
from halfstar.llm.words import first_occurrence_mask, factorize

# Sentinel that pads short paths and marks a missing symbol or state.
NONE = -1

_LOW_32_BITS_MASK = 0xFFFFFFFF


class Paths(NamedTuple):
    """Weighted symbol sequences. Each row of `labels` holds indices into the sorted `symbols`."""

    symbols: pa.Array
    labels: np.ndarray
    weights: np.ndarray

    @classmethod
    def of_lists(cls, lists: pa.Array, width: int) -> "Paths":
        symbols, symbol_ids = build_symbol_table(lists.flatten())
        labels = np.full((len(lists), width), NONE, np.int32)
        labels[np.arange(width) < pc.list_value_length(lists).to_numpy()[:, None]] = (
            symbol_ids
        )
        return cls(symbols, labels, np.ones(len(lists), np.int64))

    @property
    def lengths(self) -> np.ndarray:
        return sum(column != NONE for column in self.labels.T)

    def take(self, rows: np.ndarray | slice) -> "Paths":
        return Paths(self.symbols, self.labels[rows], self.weights[rows])

    def to_lists(self) -> pa.Array:
        tokens = self.symbols.take(self.labels[self.labels != NONE])
        return pa.ListArray.from_arrays(
            lengths_to_offsets(self.lengths).astype(np.int32), tokens
        )


@dataclass(frozen=True)
class Automata:
    """A batch of automata whose paths have at most `width` symbols.

    `finals` has one row per automaton, holding the final weight of each state (0 if non-final).
    The last state in a row is the start state. `labels` has one row per state, holding the sorted
    labels of its outgoing arcs, and `targets` holds the target state of each arc.
    """

    width: int
    symbols: pa.Array
    finals: Ragged
    labels: Ragged
    targets: np.ndarray

    @classmethod
    def of_sorted(cls, paths: Paths, group_ids: np.ndarray) -> "Automata":
        """Build one automaton per group from distinct paths sorted by group ID, then by labels.

        Each path adds states only after its common prefix with the previous path. Working
        bottom-up, a new state is replaced by a registered state with the same final weight and
        arcs (Daciuk, Mihov, Watson and Watson, 2000).
        """
        rows = np.column_stack([group_ids.astype(np.int32), paths.labels])
        lengths = paths.lengths + 1
        n_shared = np.zeros(len(rows), np.int8)
        n_shared[1:] = (rows[1:] != rows[:-1]).argmax(axis=1)

        layers, n_states = [], 0
        arc_paths = arcs = np.empty(0, np.int64)
        for depth in reversed(range(rows.shape[1])):
            state_rows = np.flatnonzero((n_shared <= depth) & (depth < lengths))
            finals = np.where(
                lengths[state_rows] == depth + 1, paths.weights[state_rows], 0
            )
            out_arcs = Ragged(
                arcs, np.searchsorted(arc_paths, np.append(state_rows, len(rows)))
            )
            states = _assign_state_ids(group_ids[state_rows], finals, out_arcs)
            unique_idx = np.flatnonzero(first_occurrence_mask(states))
            unique_arcs = out_arcs.take(unique_idx)
            layers.append(
                (
                    group_ids[state_rows[unique_idx]],
                    finals[unique_idx],
                    unique_arcs.lengths,
                    unique_arcs.values,
                )
            )
            arc_paths = state_rows
            arcs = rows[state_rows, depth].astype(np.int64) << 32
            arcs |= states + n_states
            n_states += len(unique_idx)

        state_groups, finals, degrees, arcs = map(
            np.concatenate, zip(*layers, strict=True)
        )
        order = np.argsort(state_groups, kind="stable")
        out_arcs = Ragged(arcs, lengths_to_offsets(degrees)).take(order)
        _, sizes = np.unique(state_groups, return_counts=True)
        return cls(
            paths.labels.shape[1],
            paths.symbols,
            Ragged(finals[order], lengths_to_offsets(sizes)),
            Ragged(out_arcs.values >> 32, out_arcs.offsets),
            _invert_permutation(order)[out_arcs.values & _LOW_32_BITS_MASK],
        )

    @classmethod
    def of(
        cls,
        paths: Paths,
        group_ids: np.ndarray | None = None,
        agg_func: np.ufunc = np.add,
    ) -> "Automata":
        """Like `of_sorted`, but for unsorted paths. `agg_func` combines duplicates' weights."""
        group_ids = (
            np.zeros(len(paths.weights), np.int64) if group_ids is None else group_ids
        )
        keys = sort_keys([group_ids, *paths.labels.T])
        order = np.argsort(keys)
        run_starts = np.flatnonzero(np.diff(keys[order], prepend=NONE))
        weights = agg_func.reduceat(paths.weights[order], run_starts)
        rows = order[run_starts]
        return cls.of_sorted(
            Paths(paths.symbols, paths.labels[rows], weights), group_ids[rows]
        )

    def union(self, agg_func: np.ufunc = np.add, least: int = 1) -> Paths:
        """Return the paths of all automata whose weight, aggregated by `agg_func`, is >= `least`.

        States reached by the same prefix are merged. Extensions of a path below the threshold are
        pruned, since a phrase is never more frequent than its prefix.
        """
        states = self._starts
        prefix_ids = np.zeros(len(self._starts), np.int64)
        prefixes = np.full((1, self.width), NONE, np.int32)
        results = []
        for depth in range(self.width):
            sources, arcs = self._leave(states)
            arc_keys = prefix_ids[sources] << 32 | self.labels.values[arcs]
            arc_keys, prefix_ids = np.unique(arc_keys, return_inverse=True)
            prefixes = prefixes[arc_keys >> 32]
            prefixes[:, depth] = arc_keys & _LOW_32_BITS_MASK
            states = self.targets[arcs]
            weights = np.zeros(len(arc_keys), np.int64)
            agg_func.at(weights, prefix_ids, self.finals.values[states])
            results.append((prefixes[weights >= least], weights[weights >= least]))
            is_active = ((weights == 0) | (weights >= least))[prefix_ids]
            states = states[is_active]
            prefix_ids = prefix_ids[is_active]
        return Paths(self.symbols, *map(np.concatenate, zip(*results, strict=True)))

    def compose(self, other: "Automata") -> tuple[Paths, np.ndarray]:
        """Compose each automaton with the single automaton `other`, traversing both in lockstep.

        Returns the paths accepted by both, weighted by `other`, and the index of the automaton
        that each path came from.
        """
        label_map = other._labels_of(self.symbols)
        states = self._starts
        other_states = np.repeat(other._starts, len(states))
        automaton_ids = np.arange(len(states))
        prefixes = np.full((len(states), self.width), NONE, np.int32)
        results = []
        for depth in range(self.width):
            sources, arcs = self._leave(states)
            reached = other._follow(
                other_states[sources], label_map[self.labels.values[arcs]]
            )
            sources, arcs, other_states = (
                values[reached != NONE] for values in (sources, arcs, reached)
            )
            states = self.targets[arcs]
            automaton_ids = automaton_ids[sources]
            prefixes = prefixes[sources]
            prefixes[:, depth] = self.labels.values[arcs]
            weights = other.finals.values[other_states]
            accepted = (self.finals.values[states] > 0) & (weights > 0)
            results.append(
                (prefixes[accepted], weights[accepted], automaton_ids[accepted])
            )
        labels, weights, automaton_ids = map(np.concatenate, zip(*results, strict=True))
        return Paths(self.symbols, labels, weights), automaton_ids

    def weights_of(self, paths: Paths) -> np.ndarray:
        """Look up each path's weight in a single automaton, returning 0 for rejected paths."""
        label_map = self._labels_of(paths.symbols)
        states = np.repeat(self._starts, len(paths.labels))
        for column in paths.labels.T:
            is_active = (column != NONE) & (states != NONE)
            states[is_active] = self._follow(
                states[is_active], label_map[column[is_active]]
            )
        return np.where(states != NONE, self.finals.values[states], 0)

    def pack(self) -> list[bytes]:
        """Serialize and compress each automaton separately, with only the symbols it uses."""
        labels = Ragged(self.labels.values, self.labels.offsets[self.finals.offsets])
        automaton_ids = labels.row_numbers
        symbol_keys, symbol_ids = np.unique(
            automaton_ids << 32 | labels.values, return_inverse=True
        )
        symbol_offsets = np.searchsorted(
            symbol_keys >> 32, np.arange(len(labels.offsets))
        )
        symbol_bytes = Ragged.of_bytes(
            self.symbols.take(symbol_keys & _LOW_32_BITS_MASK)
        )
        tables = (
            Ragged(symbol_bytes.values, symbol_bytes.offsets[symbol_offsets]),
            Ragged(symbol_bytes.lengths, symbol_offsets),
            self.finals,
            Ragged(self.labels.lengths, self.finals.offsets),
            Ragged(symbol_ids - symbol_offsets[automaton_ids], labels.offsets),
            Ragged(self.targets - self.finals.offsets[automaton_ids], labels.offsets),
        )
        compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        rows = zip(*(table.rows() for table in tables), strict=True)
        return [compressor.compress(_serialize_tables(*row)) for row in rows]

    @classmethod
    def unpack(cls, packed: Sequence[bytes], width: int) -> "Automata":
        """Deserialize one or more packed automata into a batch with a shared symbol table."""
        decompressor = zstandard.ZstdDecompressor()
        rows = (
            _deserialize_tables(decompressor.decompress(payload)) for payload in packed
        )
        tables = map(Ragged.of_rows, zip(*rows, strict=True))
        symbol_bytes, sizes, finals, degrees, labels, targets = tables
        symbols, symbol_ids = build_symbol_table(
            Ragged(symbol_bytes.values, lengths_to_offsets(sizes.values)).to_binary()
        )
        automaton_ids = labels.row_numbers
        labels = Ragged(
            symbol_ids[labels.values + sizes.offsets[automaton_ids]],
            lengths_to_offsets(degrees.values),
        )
        return cls(
            width,
            symbols,
            finals,
            labels,
            targets.values + finals.offsets[automaton_ids],
        )

    @property
    def _starts(self) -> np.ndarray:
        return self.finals.offsets[1:] - 1

    @cached_property
    def _arc_keys(self) -> np.ndarray:
        return np.append(
            self.labels.row_numbers << 32 | self.labels.values, np.iinfo(np.int64).max
        )

    def _labels_of(self, symbols: pa.Array) -> np.ndarray:
        return pc.index_in(symbols, self.symbols).fill_null(NONE).to_numpy()

    def _leave(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the source's index in `states` and the arc index for every outgoing arc."""
        arc_starts = self.labels.offsets[states]
        degrees = self.labels.offsets[states + 1] - arc_starts
        return np.repeat(np.arange(len(states)), degrees), concatenated_ranges(
            arc_starts, degrees
        )

    def _follow(self, states: np.ndarray, labels: np.ndarray) -> np.ndarray:
        lookup_keys = states << 32 | labels
        arcs = np.searchsorted(self._arc_keys, lookup_keys)
        return np.where(
            self._arc_keys[arcs] == lookup_keys,
            np.append(self.targets, NONE)[arcs],
            NONE,
        )


def build_symbol_table(tokens: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct tokens in byte order, and each input token's index in that table."""
    encoded = tokens.dictionary_encode()
    order = pc.sort_indices(encoded.dictionary).to_numpy()
    return (
        encoded.dictionary.take(order),
        _invert_permutation(order)[encoded.indices.to_numpy()],
    )


def sort_keys(columns: Sequence[np.ndarray] | np.ndarray) -> np.ndarray:
    """Encode each row of labels as an integer key that preserves lexicographic order."""
    keys = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        base = int(column.max(initial=0)) + 2
        if (int(keys.max(initial=0)) + 1) * base >= 2**63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * base + (column + 1)
    return keys


def _assign_state_ids(
    group_ids: np.ndarray, finals: np.ndarray, out_arcs: Ragged
) -> np.ndarray:
    """Assign the same ID to states of one automaton that have equal final weights and arcs."""
    offsets = out_arcs.offsets + 2 * np.arange(len(out_arcs.offsets))
    signatures = np.empty(offsets[-1], np.int64)
    signatures[offsets[:-1]], signatures[offsets[:-1] + 1] = group_ids, finals
    signatures[concatenated_ranges(offsets[:-1] + 2, out_arcs.lengths)] = (
        out_arcs.values
    )
    return factorize(Ragged(signatures, offsets).to_binary())


def _invert_permutation(order: np.ndarray) -> np.ndarray:
    inverse = np.empty(len(order), np.int64)
    inverse[order] = np.arange(len(order))
    return inverse


def _serialize_tables(symbol_bytes: np.ndarray, *tables: np.ndarray) -> bytes:
    """Serialize the tables as byte planes, least significant first, to improve compression."""
    header = np.array([len(tables), *map(len, tables)], "<i8")
    planes = np.concatenate(tables, dtype="<i8").view(np.uint8).reshape(-1, 8).T
    return header.tobytes() + planes.tobytes() + symbol_bytes.tobytes()


def _deserialize_tables(payload: bytes) -> list[np.ndarray]:
    sizes = np.frombuffer(payload, "<i8", int.from_bytes(payload[:8], "little"), 8)
    ends = np.cumsum(sizes)
    body = np.frombuffer(payload, np.uint8, offset=8 + sizes.nbytes)
    values = body[: 8 * ends[-1]].reshape(8, -1).T.copy().view("<i8")[:, 0]
    return [body[8 * ends[-1] :].copy(), *np.split(values, ends[:-1])]
