"""Backtracking encoder and decoder for SentencePiece BPE models.

The encoder takes the longest piece at each position, tries shorter ones if it is incompatible with
the previous piece, and backtracks if none is compatible. A bitset records failed positions, so each
is abandoned at most once and encoding takes linear time. No shuffle is required.
"""

from __future__ import annotations

import codecs
import functools
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from dishledger.llm.merges import SMALL_BATCH_WORDS, MergeVocabulary, WordBatch
from dishledger.llm.rows import pack, unpack, text_or_empty
from dishledger.llm.workers import split_bytes, concat_bytes, list_array, sliced_udf

_Piece = ModelProto.SentencePiece
_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

_REPLACE_EACH_BYTE = "replace_each_byte"
codecs.register_error(_REPLACE_EACH_BYTE, lambda error: ("\ufffd", error.start + 1))


def encode_pieces(
    documents: DataFrame, model_path: str, decoded: bool = False
) -> DataFrame:
    """Add ``ids``, the piece ids of each text without BOS or EOS ids.

    If ``decoded`` is true, also decode the ids in the same pass and add a ``decoded`` column.
    A null or empty text has no ids. Every row, including duplicates, is encoded independently and
    without truncation. Merges with equal scores apply left to right. Empty input gives empty
    output, and result columns overwrite input columns of the same name.
    """
    model = _read_model(model_path)

    def encode(texts: pa.Array) -> pa.Array:
        ids = _get_codec(model).encode(texts)
        decoded_texts = (
            _get_codec(model).decode_all(ids)
            if decoded
            else pa.nulls(len(ids), pa.string())
        )
        return pa.StructArray.from_arrays([ids, decoded_texts], ["ids", "decoded"])

    encode_udf = sliced_udf(
        documents.sparkSession, encode, "ids array<int>, decoded string"
    )
    packed = pack(documents, result=encode_udf(F.make_valid_utf8(text_or_empty())))
    output_columns = ["ids", "decoded"] if decoded else ["ids"]
    return unpack(packed, **{name: F.col("result")[name] for name in output_columns})


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Add ``decoded``, the text decoded from each row's ``ids``.

    Null ids are skipped and a null array decodes to an empty string. Out-of-vocabulary ids decode
    as the unknown piece, and each invalid UTF-8 byte as U+FFFD.
    """
    model = _read_model(model_path)

    def decode(id_lists: pa.Array) -> pa.Array:
        return _get_codec(model).decode_all(id_lists)

    ids = F.coalesce(F.array_compact("ids"), F.array())
    return df.withColumn("decoded", sliced_udf(df.sparkSession, decode, "string")(ids))


class PieceCodec:
    """Per-worker encoder and decoder. Pieces are stored with space markers replaced by spaces."""

    def __init__(self, model_file: bytes) -> None:
        model = ModelProto.FromString(model_file)
        self._prefix = " " if model.normalizer_spec.add_dummy_prefix else ""
        self._unknown = model.trainer_spec.unk_id
        self._types = np.array([piece.type for piece in model.pieces], np.int8)
        self._byte_ids = np.flatnonzero(self._types == _Piece.BYTE)
        texts = [
            piece.piece.replace(_SPACE_MARK, " ") if piece.type == _Piece.NORMAL else ""
            for piece in model.pieces
        ]
        scores = {
            text: piece.score for text, piece in zip(texts, model.pieces, strict=True)
        }
        ranks = {
            (text[:split], text[split:]): -score
            for text, score in scores.items()
            for split in range(1, len(text))
            if text[:split] in scores and text[split:] in scores
        }
        self._vocabulary = MergeVocabulary(texts, ranks, "utf-8")
        self._shorter_prefix = self._vocabulary.next_shorter(lambda text: text[:-1])
        self._shorter_suffix = self._vocabulary.next_shorter(lambda text: text[1:])
        self._surfaces = np.array([text.encode() for text in texts], object)
        self._surfaces[self._unknown] = model.trainer_spec.unk_surface.encode()
        for value, piece in enumerate(self._byte_ids):
            self._surfaces[piece] = bytes([value])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts word by word, since no piece spans a word and the following space."""
        normalized = [
            t and self._prefix + t.replace(_SPACE_MARK, " ") for t in texts.to_pylist()
        ]
        data, text_bounds = concat_bytes(pa.array(normalized, pa.large_string()))
        is_space = data == ord(" ")
        splits = np.zeros(len(data) + 1, bool)
        splits[1:-1] = is_space[1:] & ~is_space[:-1]
        splits[text_bounds] = True
        splits = np.flatnonzero(splits)
        ids_by_word = self._vocabulary.per_distinct_word(
            split_bytes(data, splits), self._encode_words
        )
        first_words = splits.searchsorted(text_bounds)
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(first_words), ids_by_word.values
        )

    def decode(self, ids: np.ndarray) -> str:
        ids = np.where((ids >= 0) & (ids < len(self._types)), ids, self._unknown)
        is_control = self._types[ids] == _Piece.CONTROL
        text = "".join(
            b"".join(segment.tolist()).decode(errors=_REPLACE_EACH_BYTE)
            for segment in np.split(self._surfaces[ids], np.flatnonzero(is_control))
        )
        starts_with_normal_piece = (
            text and self._types[ids[is_control.argmin()]] == _Piece.NORMAL
        )
        return text.removeprefix(self._prefix) if starts_with_normal_piece else text

    def decode_all(self, id_lists: pa.ListArray) -> pa.Array:
        return pa.array(
            [self.decode(ids.values.to_numpy()) for ids in id_lists], pa.string()
        )

    def _longest_pieces(self, words: WordBatch) -> np.ndarray:
        """Return the longest piece starting at each position, or a byte piece if none matches."""
        lengths = self._vocabulary.lengths
        longest = self._byte_ids[words.data]
        piece = words.longest_ending
        end = np.arange(len(words.longest_ending))
        while len(matched := np.flatnonzero(piece != self._vocabulary.none)):
            piece, end = piece[matched], end[matched]
            start = end - lengths[piece]
            longer = np.flatnonzero(end - start >= lengths[longest[start]])
            longest[start[longer]] = piece[longer]
            piece = self._shorter_suffix[piece]
        return longest

    def _encode_words(self, words: WordBatch) -> pa.ListArray:
        search = _BacktrackingSearch(
            self._vocabulary, self._shorter_prefix, self._longest_pieces(words)
        )
        chosen = search.run(words)
        ends = np.flatnonzero(chosen != self._vocabulary.none)
        counts = np.diff(ends.searchsorted(words.ends, side="right"), prepend=0)
        return list_array(counts, chosen[ends].astype(np.int32))


class _BacktrackingSearch:
    """Backtracking over a word batch, given the ``longest`` piece starting at each position."""

    def __init__(
        self, vocabulary: MergeVocabulary, shorter: np.ndarray, longest: np.ndarray
    ) -> None:
        self._vocabulary = vocabulary
        self._shorter = shorter
        self._longest = longest
        self._chosen = np.full(len(longest), vocabulary.none)
        self._failed = np.zeros(len(longest) // 8 + 1, np.uint8)

    def run(self, words: WordBatch) -> np.ndarray:
        """Return the chosen piece ending at each position, or the ``none`` sentinel."""
        vocabulary = self._vocabulary
        chosen = self._chosen
        failed = self._failed
        position = words.starts
        piece = self._longest[words.starts]
        word_end = words.ends
        while len(position) > SMALL_BATCH_WORDS:
            end = position + vocabulary.lengths[piece]
            is_valid = vocabulary.all_compatible(chosen[position], piece)
            is_valid &= (piece != vocabulary.none) & (
                failed[end >> 3] >> (end & 7) & 1 == 0
            )
            chosen[end[is_valid]] = piece[is_valid]

            exhausted = np.flatnonzero(piece == vocabulary.none)
            dead_end = position[exhausted]
            np.bitwise_or.at(
                failed, dead_end >> 3, (1 << (dead_end & 7)).astype(np.uint8)
            )
            piece[exhausted], chosen[dead_end] = chosen[dead_end], vocabulary.none

            position = np.where(is_valid, end, position)
            position[exhausted] -= vocabulary.lengths[piece[exhausted]]
            piece = np.where(is_valid, self._longest[end], self._shorter[piece])
            active = np.flatnonzero(position < word_end)
            position = position[active]
            piece = piece[active]
            word_end = word_end[active]
        for state in zip(
            position.tolist(), piece.tolist(), word_end.tolist(), strict=True
        ):
            self._finish_word(*state)
        return chosen

    def _finish_word(self, position: int, piece: int, word_end: int) -> None:
        none = self._vocabulary.none
        compatible = self._vocabulary.compatible
        tables = (
            self._vocabulary.lengths,
            self._shorter,
            self._longest,
            self._chosen,
            self._failed,
        )
        lengths, shorter, longest, chosen, failed = map(memoryview, tables)
        while position < word_end:
            end = position + lengths[piece]
            if piece == none:
                failed[position >> 3] |= 1 << (position & 7)
                previous, chosen[position] = chosen[position], none
                position = position - lengths[previous]
                piece = shorter[previous]
            elif failed[end >> 3] >> (end & 7) & 1 or not compatible(
                chosen[position], piece
            ):
                piece = shorter[piece]
            else:
                chosen[end] = piece
                position, piece = end, longest[end]


@functools.lru_cache(maxsize=1)
def _get_codec(model_file: bytes) -> PieceCodec:
    return PieceCodec(model_file)


def _read_model(path: str) -> bytes:
    """Read the model file and validate that this encoder can reproduce its output exactly."""
    content = Path(path).read_bytes()
    model = ModelProto.FromString(content)
    texts = {piece.piece for piece in model.pieces if piece.type == _Piece.NORMAL}
    normalizer = model.normalizer_spec
    requirements = {
        "be of the merge type": model.trainer_spec.model_type == TrainerSpec.BPE,
        "fall back to bytes": model.trainer_spec.byte_fallback,
        "leave characters as they are": not normalizer.precompiled_charsmap,
        "keep all spaces": not normalizer.remove_extra_whitespaces,
        "put spaces before words": not any(
            _SPACE_MARK in t.lstrip(_SPACE_MARK) for t in texts
        ),
        "have a piece for each character it uses": set("".join(texts)) <= texts,
        "have no user-defined or unused pieces": not any(
            piece.type in (_Piece.USER_DEFINED, _Piece.UNUSED) for piece in model.pieces
        ),
    }
    if unmet := [name for name, met in requirements.items() if not met]:
        raise ValueError(f"The model {path} must {' and '.join(unmet)}.")
    return content
