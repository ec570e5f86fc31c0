"""Compute the exact token count of every prefix of a text, for byte-level BPE tokenizers.

Of all tokens that end at a position, exactly one is compatible with the last token of the preceding
prefix. A single pass therefore finds each prefix's last token, and its count is the preceding
prefix's count plus one. The counts are stored in a column so that truncation and token budget
queries need only built-in functions. They are not monotonic: one more character can complete a word
and reduce the count.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Iterable, Iterator
from itertools import batched, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dishledger.llm.byte_words import split_words
from dishledger.llm.merges import SMALL_BATCH_WORDS, MergeVocabulary, WordBatch
from dishledger.llm.rows import text_or_empty
from dishledger.llm.workers import split_bytes, concat_bytes, list_array, sliced_udf

PREFIX_TOKENS = "prefix_tokens"


def with_prefix_counts(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``prefix_tokens``: item n is the token count of the first n characters, encoded alone.

    BOS and EOS tokens are not added, and a special token in the text counts as one token. Null or
    empty text yields ``[0]``. Every row, including duplicates, is counted independently and without
    truncation. Empty input yields empty output, and an existing ``prefix_tokens`` column is
    overwritten. No shuffle is required.
    """
    tokenizer_file = _read_tokenizer(tokenizer_path)

    def count_prefix_tokens(texts: pa.Array) -> pa.Array:
        counts = list(_get_counter(tokenizer_file).prefix_counts(texts.to_pylist()))
        return list_array(
            [len(text_counts) for text_counts in counts], np.concatenate(counts)
        )

    count_udf = sliced_udf(documents.sparkSession, count_prefix_tokens, "array<int>")
    return documents.withColumn(
        PREFIX_TOKENS, count_udf(F.make_valid_utf8(text_or_empty()))
    )


def total_tokens() -> Column:
    """Return the token count of the full text."""
    return F.element_at(PREFIX_TOKENS, -1).cast("long")


def tokens_in_prefix(num_chars: Column | int) -> Column:
    """Return the token count of the text truncated to ``num_chars`` characters."""
    last_index = F.size(PREFIX_TOKENS) - 1
    return F.get(PREFIX_TOKENS, F.least(F.lit(num_chars), last_index)).cast("long")


def max_prefix_length(budget: Column | int) -> Column:
    """Return the length of the longest prefix within ``budget`` tokens, or null if none fits."""
    length = F.size(PREFIX_TOKENS) - 1
    valid_lengths = F.transform(
        PREFIX_TOKENS, lambda count, n: F.when(count <= budget, n)
    )
    return F.when(total_tokens() <= budget, length).otherwise(
        F.array_max(valid_lengths)
    )


def truncated_to(budget: Column | int) -> Column:
    """Return the longest prefix of ``text`` that has at most ``budget`` tokens."""
    return F.left(text_or_empty(), max_prefix_length(budget))


class PrefixCounter:
    """Per-worker prefix token counter. Tokens are stored as strings with one character per byte."""

    def __init__(self, tokenizer_file: bytes) -> None:
        tokenizer = json.loads(tokenizer_file)
        alphabet = _byte_alphabet()
        decoded = {
            token: token.translate(alphabet) for token in tokenizer["model"]["vocab"]
        }
        merge_pairs = (
            m.split(" ") if isinstance(m, str) else m
            for m in tokenizer["model"]["merges"]
        )
        ranks = {
            (decoded[left], decoded[right]): rank
            for rank, (left, right) in enumerate(merge_pairs)
        }
        self._vocabulary = MergeVocabulary(list(decoded.values()), ranks, "latin-1")
        self._shorter = self._vocabulary.next_shorter(lambda text: text[1:])
        special_tokens = sorted(
            (t["content"] for t in tokenizer["added_tokens"]), key=len, reverse=True
        )
        self._special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )

    def prefix_counts(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Yield each text's prefix counts. An incomplete special token counts as plain text."""
        split_texts = [
            list(batched([*self._special.split(text), ""], 2)) for text in texts
        ]
        plain_segments = [
            text + special[:-1] for parts in split_texts for text, special in parts
        ]
        segment_counts = self._plain_counts(plain_segments)
        for parts in split_texts:
            counts, running_total = [], 0
            for text, _ in parts:
                counts.append(next(segment_counts) + running_total)
                running_total = counts[-1][len(text)] + 1
            yield np.concatenate(counts)

    def _plain_counts(self, texts: list[str]) -> Iterator[np.ndarray]:
        data, offsets = concat_bytes(pa.array(texts, pa.large_string()))
        words = split_words(data, offsets)
        counts = np.zeros(len(data) + 1, np.int32)
        np.cumsum(
            self._steps(split_bytes(data, words.cuts)).values.to_numpy(), out=counts[1:]
        )

        # Two kinds of prefixes are pre-tokenized differently from the full text: a truncated
        # contraction is split, and trailing whitespace remains a single word.
        counts[words.long_contractions + 2] = counts[words.long_contractions] + 2
        if len(words.wide_gaps):
            deltas = self._steps(split_bytes(data, words.wide_gaps.ravel())[::2])
            gap_counts = np.add.reduceat(
                deltas.values.to_numpy(), deltas.offsets.to_numpy()[:-1]
            )
            counts[words.wide_gaps[:, 1]] = counts[words.wide_gaps[:, 0]] + gap_counts

        is_char_boundary = np.append(data & 0xC0 != 0x80, True)
        for start, end in pairwise(offsets.tolist()):
            yield counts[start : end + 1][is_char_boundary[start : end + 1]] - counts[
                start
            ]

    def _steps(self, words: pa.Array) -> pa.ListArray:
        """Return the token count delta for each byte of each word."""
        return self._vocabulary.per_distinct_word(words, self._solve_prefixes)

    def _solve_prefixes(self, words: WordBatch) -> pa.ListArray:
        vocabulary = self._vocabulary
        longest_tokens = words.longest_ending
        last_tokens = np.full(len(longest_tokens), vocabulary.none)
        counts = np.zeros(len(longest_tokens), np.int32)
        end = words.starts + 1
        word_end = words.ends
        token = longest_tokens[words.starts + 1]
        while len(end) > SMALL_BATCH_WORDS:
            start = end - vocabulary.lengths[token]
            last_tokens[end], counts[end] = token, counts[start] + 1
            is_compatible = vocabulary.all_compatible(last_tokens[start], token)
            end = end + is_compatible
            token = np.where(is_compatible, longest_tokens[end], self._shorter[token])
            active = np.flatnonzero(end <= word_end)
            end = end[active]
            word_end = word_end[active]
            token = token[active]
        remaining_ends = chain.from_iterable(map(range, end, word_end + 1))
        self._solve_one_by_one(remaining_ends, longest_tokens, last_tokens, counts)
        return list_array(
            words.ends - words.starts, np.delete(np.diff(counts), words.ends)
        )

    def _solve_one_by_one(self, ends: Iterable[int], *tables: np.ndarray) -> None:
        longest_tokens, last_tokens, counts = map(memoryview, tables)
        lengths = memoryview(self._vocabulary.lengths)
        next_shorter = memoryview(self._shorter)
        for end in ends:
            token = longest_tokens[end]
            while not self._vocabulary.compatible(
                last_tokens[start := end - lengths[token]], token
            ):
                token = next_shorter[token]
            last_tokens[end], counts[end] = token, counts[start] + 1


def _byte_alphabet() -> dict[int, int]:
    """Map code points from 256 up to the unprintable bytes they encode in vocabulary files."""
    unprintable = [
        value for value in range(256) if value == 32 or not chr(value).isprintable()
    ]
    return dict(enumerate(unprintable, start=256))


@functools.lru_cache(maxsize=1)
def _get_counter(tokenizer_file: bytes) -> PrefixCounter:
    return PrefixCounter(tokenizer_file)


def _read_tokenizer(path: str) -> bytes:
    """Read the tokenizer file and validate that its configuration supports exact counting."""
    content = Path(path).read_bytes()
    tokenizer = json.loads(content)
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    requirements = {
        "be plain BPE": model["type"] == "BPE"
        and not any(map(model.get, unsupported_options)),
        "leave texts as they are": not tokenizer["normalizer"],
        "add no space in front": not pre_tokenizer.get("add_prefix_space"),
        "work on bytes": pre_tokenizer.get("type") == "ByteLevel",
        "split into words": pre_tokenizer.get("use_regex", True),
        "match special strings literally": not any(
            token["single_word"] or token["lstrip"] or token["rstrip"]
            for token in tokenizer["added_tokens"]
        ),
    }
    if unmet := [name for name, met in requirements.items() if not met]:
        raise ValueError(f"The tokenizer {path} must {' and '.join(unmet)}.")
    return content
