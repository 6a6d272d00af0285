"""Re-Pair compression of one shard of token ids.

Frequent adjacent pairs are iteratively replaced with new symbols. Each pass replaces many pairs at
once; where two overlap, the more frequent takes priority, as if they were replaced sequentially.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from slotcast.llm.batches import lengths_to_offsets, concat_ranges
from slotcast.llm.tokenizing import ID_TYPE

# Storing a rule costs as much as four symbols, so it must save more than that.
MIN_USES = 5
# Compression stops after the first pass that shortens the sequence by less than this fraction.
_MIN_SHRINKAGE = 0.02


@dataclass(frozen=True)
class Grammar:
    """A sequence of symbols and the rules that expand it to token ids.

    Symbol ``s`` is the token id ``alphabet[s]`` if in range, otherwise rule ``s - len(alphabet)``.
    A rule is a pair of earlier symbols, and ``rule_lengths`` holds its expanded length in tokens.
    """

    alphabet: np.ndarray
    rules: np.ndarray
    rule_lengths: np.ndarray
    sequence: np.ndarray

    @classmethod
    def compress(cls, ids: np.ndarray, min_uses: int = MIN_USES) -> Self:
        """Compress a sequence of token ids into a grammar."""
        is_used = np.bincount(ids) > 0
        alphabet = np.flatnonzero(is_used)
        sequence = (np.cumsum(is_used, dtype=np.int32) - 1).take(ids)
        rules = np.empty((0, 2), np.int64)
        lengths = np.ones(len(alphabet), np.int64)
        while len(sequence) > min_uses:
            size_before = len(sequence)
            sequence, pairs = _replace_pairs(sequence, len(lengths), min_uses)
            rules = np.concatenate([rules, pairs])
            lengths = np.concatenate([lengths, lengths[pairs].sum(axis=1)])
            if len(sequence) > size_before * (1 - _MIN_SHRINKAGE):
                break
        return cls(alphabet.astype(ID_TYPE), rules, lengths[len(alphabet) :], sequence)

    @classmethod
    def from_columns(
        cls, alphabet: bytes, rules: bytes, rule_lengths: bytes, sequence: bytes
    ) -> Self:
        """Deserialise a grammar from the output of :meth:`to_columns`."""
        ids = np.frombuffer(alphabet, ID_TYPE)
        lengths = np.frombuffer(rule_lengths, ID_TYPE)
        symbol_dtype = _symbol_type(len(ids) + len(lengths))
        pairs = np.frombuffer(rules, symbol_dtype).reshape(-1, 2)
        return cls(ids, pairs, lengths, np.frombuffer(sequence, symbol_dtype))

    def to_columns(self) -> dict[str, bytes]:
        """Serialise each array as little-endian bytes. Symbols use two bytes, or four if needed."""
        symbol_dtype = _symbol_type(len(self.alphabet) + len(self.rules))
        return {
            "alphabet": self.alphabet.astype(ID_TYPE).tobytes(),
            "rules": self.rules.astype(symbol_dtype).tobytes(),
            "rule_lengths": self.rule_lengths.astype(ID_TYPE).tobytes(),
            "sequence": self.sequence.astype(symbol_dtype).tobytes(),
        }

    def extract(self, start: int, stop: int) -> np.ndarray:
        """Decompress the ids in ``[start, stop)``, expanding only rules that overlap the range."""
        n_terminals = len(self.alphabet)
        lengths = np.concatenate([np.ones(n_terminals, np.int64), self.rule_lengths])
        symbols = self.sequence.astype(np.int64)
        positions = lengths_to_offsets(lengths[symbols])[:-1]
        ids = np.empty(stop - start, ID_TYPE)
        while len(symbols):
            overlaps_range = (positions < stop) & (positions + lengths[symbols] > start)
            is_rule = symbols >= n_terminals
            leaves = np.flatnonzero(overlaps_range & ~is_rule)
            ids[positions[leaves] - start] = self.alphabet[symbols[leaves]]
            to_expand = np.flatnonzero(overlaps_range & is_rule)
            left, right = (
                self.rules.take(symbols[to_expand] - n_terminals, axis=0)
                .astype(np.int64)
                .T
            )
            symbols = np.concatenate([left, right])
            positions = np.concatenate(
                [positions[to_expand], positions[to_expand] + lengths[left]]
            )
        return ids


def _symbol_type(n_symbols: int) -> np.dtype:
    return np.dtype("<u2" if n_symbols <= 1 << 16 else "<u4")


def _replace_pairs(
    sequence: np.ndarray, n_symbols: int, min_uses: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run one replacement pass and return the shortened sequence and the new rules."""
    pairs, positions = _sorted_pairs(sequence, n_symbols)
    starts, counts = _runs(pairs)
    is_frequent = counts >= min_uses
    positions = positions[np.repeat(is_frequent, counts)]
    pairs = pairs[starts[is_frequent]]
    counts = counts[is_frequent]

    # Break ties pseudo-randomly; sorted order would select only one pair from an ascending run.
    by_frequency = np.lexsort(
        [np.random.default_rng(0).permutation(len(counts)), counts]
    )
    priority = np.zeros(len(sequence) - 1, np.int32)
    priority[positions] = np.repeat(
        np.argsort(by_frequency).astype(np.int32) + 1, counts
    )
    selected = np.flatnonzero(_select_non_overlapping_pairs(priority).take(positions))
    n_selected = np.diff(np.searchsorted(selected, lengths_to_offsets(counts)))

    is_rule = n_selected >= min_uses
    positions = positions.take(selected[np.repeat(is_rule, n_selected)])
    sequence[positions] = np.repeat(
        n_symbols + np.arange(is_rule.sum()), n_selected[is_rule]
    )
    sequence[positions + 1] = -1
    new_rules = np.column_stack(np.divmod(pairs[is_rule], n_symbols))
    return sequence.take(np.flatnonzero(sequence >= 0)), new_rules


def _sorted_pairs(
    sequence: np.ndarray, n_symbols: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the adjacent pairs as sorted integer keys, along with their positions.

    Where they fit, the key and position are packed into one integer, which sorts much faster.
    """
    pairs = np.multiply(sequence[:-1], n_symbols, dtype=np.int64)
    pairs += sequence[1:]
    position_bits = len(pairs).bit_length()
    if (n_symbols**2).bit_length() + position_bits > 63:
        positions = np.argsort(pairs)
        return pairs[positions], positions
    pairs <<= position_bits
    pairs |= np.arange(len(pairs))
    pairs.sort()
    positions = pairs & ((1 << position_bits) - 1)
    pairs >>= position_bits
    return pairs, positions


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    return starts, np.diff(starts, append=len(values))


def _select_non_overlapping_pairs(priority: np.ndarray) -> np.ndarray:
    """Return a mask of the pairs that do not overlap a higher-priority pair.

    In a run of identical symbols, every second pair is selected.
    """
    padded = np.pad(priority, 1)
    is_selected = (priority >= padded[:-2]) & (priority >= padded[2:])
    tied = np.flatnonzero((priority == padded[:-2]) & (priority > 0))
    starts, lengths = _runs(tied - np.arange(len(tied)))
    is_selected[tied[concat_ranges(np.zeros_like(starts), lengths) % 2 == 0]] = False
    return is_selected
