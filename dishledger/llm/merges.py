"""BPE vocabulary utilities shared by both tokenizers: token matching and pair compatibility.

A token sequence is the byte-pair encoding of its text if and only if every adjacent pair is the
encoding of its own text. This reduces encoding to a search with a local compatibility check.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from dishledger.llm.workers import concat_bytes

# The search is vectorized across words, with one array operation per step. Once only this many
# words remain, scalar loops are faster, which matters for texts without spaces.
SMALL_BATCH_WORDS = 32

_WORD_BATCH_SIZE = 16_384


@dataclass(frozen=True)
class WordBatch:
    """Concatenated words, each followed by a padding byte.

    ``longest_ending`` holds the longest token that ends at each position.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    longest_ending: np.ndarray


class MergeVocabulary:
    """Token texts by id and pair merge ranks. The lowest rank merges first; ties go left to right.

    Ids that don't take part in merging have empty text. So does ``none``, a sentinel one past the
    last id that precedes the first token of each word.
    """

    def __init__(
        self,
        texts: Sequence[str],
        ranks: Mapping[tuple[str, str], float],
        encoding: str,
    ) -> None:
        self._texts = [*texts, ""]
        self._ranks = ranks
        self._automaton = _AhoCorasickAutomaton(
            [text.encode(encoding) for text in self._texts]
        )
        self.none = len(texts)
        self.lengths = np.array(
            [len(text.encode(encoding)) or 1 for text in self._texts]
        )
        self.compatible = functools.lru_cache(1 << 16)(self._survive_merging)
        self._compatible_table = _PairCache(self.compatible)

    def all_compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._compatible_table(left, right) == 1

    def next_shorter(self, shorten: Callable[[str], str]) -> np.ndarray:
        """Map each token to the first one found by repeatedly applying ``shorten``, or ``none``."""
        token_ids = {text: token_id for token_id, text in enumerate(self._texts)}

        def find_shorter(text: str) -> int:
            return (
                token_ids[text]
                if (text := shorten(text)) in token_ids
                else find_shorter(text)
            )

        return np.array([find_shorter(text) for text in self._texts])

    def per_distinct_word(
        self, words: pa.Array, func: Callable[[WordBatch], pa.Array]
    ) -> pa.Array:
        """Return ``func``'s result for each of the binary ``words``, computing duplicates once."""
        encoded = words.dictionary_encode()
        results = []
        for offset in range(0, len(encoded.dictionary) + 1, _WORD_BATCH_SIZE):
            data, bounds = concat_bytes(
                encoded.dictionary[offset : offset + _WORD_BATCH_SIZE]
            )
            data = np.insert(data, bounds[1:], 0)
            bounds += np.arange(len(bounds))
            starts, ends = bounds[:-1], bounds[1:] - 1
            results.append(
                func(WordBatch(data, starts, ends, self._automaton.scan(data, ends)))
            )
        return pa.concat_arrays(results).take(encoded.indices)

    def _survive_merging(self, left: int, right: int) -> bool:
        """Check whether BPE-encoding the two tokens' concatenated text yields the same tokens."""
        tokens = [text for text in (self._texts[left], self._texts[right]) if text]
        parts = list("".join(tokens))
        get_rank = self._ranks.get
        ranks = [get_rank(pair, math.inf) for pair in pairwise(parts)]
        while ranks and (min_rank := min(ranks)) < math.inf:
            i = ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)
            del ranks[i]
            if i > 0:
                ranks[i - 1] = get_rank((parts[i - 1], parts[i]), math.inf)
            if i < len(ranks):
                ranks[i] = get_rank((parts[i], parts[i + 1]), math.inf)
        return parts == tokens


class _AhoCorasickAutomaton:
    """A vectorized Aho-Corasick automaton whose states are the token prefixes."""

    def __init__(self, tokens: Sequence[bytes]) -> None:
        token_ids = {token: token_id for token_id, token in enumerate(tokens)}
        prefixes = {token[:end] for token in tokens for end in range(len(token) + 1)}
        self._prefixes = sorted(prefixes, key=len)
        self._states = {prefix: state for state, prefix in enumerate(self._prefixes)}
        self._failure, longest = [0], [token_ids[b""]]
        for prefix in self._prefixes[1:]:
            parent = self._states[prefix[:-1]]
            self._failure.append(
                self._step(self._failure[parent], prefix[-1]) if parent else 0
            )
            longest.append(token_ids.get(prefix, longest[self._failure[-1]]))
        self._longest = np.array(longest)
        self._step_all = _PairCache(self._step)

    def scan(self, data: np.ndarray, padding_positions: np.ndarray) -> np.ndarray:
        """Return the longest token ending at each position. Matches never span a padding byte.

        All positions start at the root and advance while their state changes, so the number of
        passes is bounded by the length of the longest token, regardless of word length.
        """
        in_word = np.ones(len(data), bool)
        in_word[padding_positions] = False
        states = np.zeros(len(data) + 1, np.int64)
        active = np.flatnonzero(in_word)
        while len(active):
            next_states = self._step_all(states[active], data[active])
            active += 1
            changed = next_states != states[active]
            states[active] = next_states
            active = active[np.flatnonzero(changed & in_word[active])]
        return self._longest[states]

    def _step(self, state: int, byte: int) -> int:
        child = self._states.get(self._prefixes[state] + bytes([byte]), 0)
        return child if child or not state else self._step(self._failure[state], byte)


class _PairCache:
    """A fixed-size cache with vectorized lookups for a function of two small integers."""

    _BITS = 21
    _MASK = (1 << _BITS) - 1

    def __init__(self, function: Callable[[int, int], int]) -> None:
        self._function = function
        self._entries = np.full(1 << self._BITS, -1)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << self._BITS | right
        slots = keys * 0x2545F4914F6CDD1D >> 64 - self._BITS & self._MASK
        entries = self._entries[slots]
        if len(misses := np.flatnonzero(entries >> self._BITS != keys)):
            new_keys, inverse = np.unique(keys[misses], return_inverse=True)
            values = [
                self._function(*divmod(key, 1 << self._BITS))
                for key in new_keys.tolist()
            ]
            entries[misses] = self._entries[slots[misses]] = (
                new_keys << self._BITS | values
            )[inverse]
        return entries & self._MASK
