"""Pre-tokenization of UTF-8 text into the words within which a byte-level tokenizer merges.

A word is an English contraction; a run of letters, digits or other symbols with at most one
leading space; or a run of whitespace, excluding its last character if another word follows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

# One character from each class: letter, digit, whitespace and other symbol.
_CLASS_REPRESENTATIVES = "x0\t!"
_WHITESPACE_CLASS = ord("\t")
_char_class_cache = np.zeros(0x110000, np.uint8)


@dataclass(frozen=True)
class WordBoundaries:
    """Byte offsets of word boundaries, three-character contractions and split whitespace runs."""

    cuts: np.ndarray
    long_contractions: np.ndarray
    wide_gaps: np.ndarray


def split_words(data: np.ndarray, text_offsets: np.ndarray) -> WordBoundaries:
    """Find word boundaries in ``data``, a buffer of texts delimited by ``text_offsets``."""
    classes = _classify_bytes(data)
    is_text_boundary = np.zeros(len(data) + 3, bool)
    is_text_boundary[text_offsets] = True
    is_word_boundary = is_text_boundary[: len(data) + 1].copy()
    is_word_boundary[1:-1] |= classes[1:] != classes[:-1]

    run_offsets = np.flatnonzero(is_word_boundary)
    space_runs = np.flatnonzero(
        (classes[run_offsets[:-1]] == _WHITESPACE_CLASS)
        & ~is_text_boundary[run_offsets[1:]]
    )
    space_starts = run_offsets[space_runs]
    space_ends = run_offsets[space_runs + 1]
    last_space = space_ends - 1
    while (is_continuation_byte := data[last_space] & 0xC0 == 0x80).any():
        last_space -= is_continuation_byte
    is_word_boundary[last_space] = True
    is_word_boundary[space_ends[data[last_space] == ord(" ")]] = False
    is_multi_char = last_space > space_starts

    apostrophes = np.flatnonzero((data == ord("'")) & is_word_boundary[:-1])
    long_contractions = []
    for contraction in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(contraction[1:], start=1):
            matches = matches[~is_text_boundary[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        is_word_boundary[matches + 1], is_word_boundary[matches + len(contraction)] = (
            False,
            True,
        )
        if len(contraction) == 3:
            long_contractions.append(matches)
    split_space_spans = np.column_stack(
        [space_starts[is_multi_char], space_ends[is_multi_char]]
    )
    return WordBoundaries(
        np.flatnonzero(is_word_boundary),
        np.concatenate(long_contractions),
        split_space_spans,
    )


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    lookup_table = _classify_code_points(np.arange(128)).tobytes() * 2
    classes = np.frombuffer(bytearray(data).translate(lookup_table), np.uint8)
    non_ascii_indices = np.flatnonzero(data >= 0x80)
    non_ascii_bytes = data[non_ascii_indices]
    code_points = np.frombuffer(
        non_ascii_bytes.tobytes().decode().encode("utf-32-le"), np.uint32
    )
    classes[non_ascii_indices] = _classify_code_points(code_points)[
        np.cumsum(non_ascii_bytes >= 0xC0) - 1
    ]
    return classes


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Classify each code point once via ``tokenizers``, as Python's Unicode version may differ."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    for code in np.unique(code_points[_char_class_cache[code_points] == 0]).tolist():
        _char_class_cache[code] = next(
            ord(char)
            for char in _CLASS_REPRESENTATIVES
            if len(pre_tokenize(char + chr(code))) == 1
        )
    return _char_class_cache[code_points]
