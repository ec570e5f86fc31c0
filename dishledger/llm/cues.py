"""Feature extraction for toxicity detection: words, stems, term proximity and regex patterns."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dishledger.llm.workers import (
    split_bytes,
    concat_bytes,
    list_array,
    run_starts,
    iter_slices,
)

# Hand-written labeling functions: common abusive words in English, German, French and Spanish.
LEXICONS = {
    "stupidity": "idiot idiots moron morons stupid imbecile dumbass dummkopf trottel vollidiot "
    "crétin imbécile abruti idiota estúpido imbécil",
    "contempt": "loser losers pathetic worthless clown freak versager erbärmlich minable "
    "perdedor patético payaso",
    "disgust": "scum trash disgusting filth vermin abschaum widerlich ordure racaille escoria "
    "asqueroso",
    "profanity": "fuck fucking shit asshole bastard bitch arschloch scheiße wichser connard merde "
    "putain salope cabrón mierda gilipollas",
}

# Hand-written labeling functions: RE2 patterns for abusive phrasing and style.
PATTERNS = {
    "attack": r"(?i)\b(shut up|go to hell|nobody likes you|you('re| are) (such an?|nothing but))\b",
    "threat": r"(?i)\b(kill yourself|hope you die|i(?:'ll| will) (?:kill|hurt|destroy) you)\b",
    "masked_word": r"(?i)\b[a-z]{1,2}\*{2,4}[a-z]{1,4}\b",
    "shouting": r"[A-Z]{3,}[!?,.]* [A-Z]{3,}[!?,.]* [A-Z]{3,}",
    "exclaiming": r"[!?]{3}",
}

# Proximity labeling functions, as (minimum vocabulary matches, window size in words). Long texts
# contain a match or two by chance, but abusive terms occur in bursts regardless of text length.
BURSTS = {"two_close": (2, 100), "three_close": (3, 300)}

# Cues whose indices follow the vocabulary indices.
HEURISTIC_CUES = (*PATTERNS, *BURSTS)

STEM_LENGTHS = (4, 5, 6, 7)

_PUNCTUATION_TO_SPACES = bytes(
    b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)
)


def find_cues(texts: pa.Array, vocabulary: Sequence[str]) -> pa.Array:
    """Return each text's sorted cue indices into ``vocabulary`` followed by ``HEURISTIC_CUES``."""
    vocab_array = pa.array(vocabulary, pa.string())
    num_cues = len(vocabulary) + len(HEURISTIC_CUES)
    rows, word_ids, dictionary = _tokenize(texts)
    cues = np.column_stack(
        [
            pc.index_in(terms, vocab_array).fill_null(-1)
            for terms in _iter_terms(dictionary)
        ]
    )
    match_positions = np.flatnonzero((cues >= 0).any(axis=1)[word_ids])
    cues = cues[word_ids[match_positions]]
    row_cue_keys = [(rows[match_positions, None] * num_cues + cues)[cues >= 0]]
    for cue, pattern in enumerate(PATTERNS.values(), start=len(vocabulary)):
        row_cue_keys.append(
            np.flatnonzero(pc.match_substring_regex(texts, pattern)) * num_cues + cue
        )
    for cue, (min_matches, window_size) in enumerate(
        BURSTS.values(), start=num_cues - len(BURSTS)
    ):
        first = match_positions[: 1 - min_matches]
        last = match_positions[min_matches - 1 :]
        in_window = (rows[first] == rows[last]) & (last - first < window_size)
        row_cue_keys.append(rows[first[in_window]] * num_cues + cue)
    rows, cues = np.divmod(_sorted_unique(np.concatenate(row_cue_keys)), num_cues)
    return list_array(np.bincount(rows, minlength=len(texts)), cues.astype(np.int32))


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies, total and ``toxic``, for each word or stem in ``text``."""
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"])
    ):
        rows, word_ids, dictionary = _tokenize(chunk["text"])
        toxic = chunk["toxic"].to_numpy()
        for terms in _iter_terms(dictionary):
            encoded = terms.dictionary_encode(null_encoding="encode")
            num_terms = max(len(encoded.dictionary), 1)
            term_rows, term_ids = np.divmod(
                _sorted_unique(rows * num_terms + encoded.indices.to_numpy()[word_ids]),
                num_terms,
            )
            counts = {
                "documents": np.bincount(term_ids),
                "toxic": np.bincount(term_ids, toxic[term_rows]),
            }
            counts = {name: values.astype(np.int64) for name, values in counts.items()}
            yield pa.record_batch({"term": encoded.dictionary, **counts}).drop_null()


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return each word's row index and dictionary index, plus the lowercased dictionary."""
    data, offsets = concat_bytes(
        pc.replace_substring_regex(texts, r"[^\x00-\x7f\pL\pM\pN]+", " ")
    )
    normalized = split_bytes(
        np.frombuffer(data.tobytes().translate(_PUNCTUATION_TO_SPACES), np.uint8),
        offsets,
    )
    words = pc.ascii_split_whitespace(normalized.cast(pa.string()))
    encoded = words.flatten().dictionary_encode()
    rows = words.value_parent_indices().to_numpy()
    return rows, encoded.indices.to_numpy(), pc.utf8_lower(encoded.dictionary)


def _iter_terms(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the words, then their ``*``-suffixed stems of each length (null if too short)."""
    lengths = pc.utf8_length(words)
    yield pc.if_else(pc.greater(lengths, 0), words, None)
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), "*", ""
        )
        yield pc.if_else(pc.greater_equal(lengths, length), stems, None)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]
