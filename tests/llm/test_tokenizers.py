from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from dishledger.llm import jobs, token_counts
from dishledger.llm.pieces import PieceCodec, decode_pieces, encode_pieces
from tests.helpers import create_df
from tests.llm import corpus

# Synthetic fragments that exercise edge cases in both tokenizers.
FRAGMENTS = (
    *(
        "a",
        "the",
        "s",
        "ll",
        "'",
        "'re",
        "'ve",
        "1",
        "²",
        "!",
        "=",
        "====",
        "é",
        "梦",
        "😀",
    ),
    *(" ", "  ", " " * 17, "\n", "\r", "\t", "\0", "\x1c", "\x85", "\xa0"),
    *map(chr, (0x180E, 0x2003, 0x2581, 0xFEFF, 0xFFFD, 0x1E6C0)),
    *("<s>", "<0x41>", "<|", "<|endoftext|>"),
)


@pytest.fixture(scope="module")
def awkward_texts() -> list[str]:
    rng = random.Random(6)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 9))) for _ in range(600)]


@pytest.fixture(scope="module")
def odd_rows(awkward_texts) -> list[tuple]:
    rng = random.Random(7)
    long_word = corpus.generate_text(rng, 8_000).replace(" ", "")
    long_texts = [corpus.generate_text(rng, 50_000), long_word, "a" * 30_001]
    return [
        *enumerate([*awkward_texts, *long_texts]),
        *corpus.EDGE_CASE_ROWS,
        (0, awkward_texts[0]),
    ]


@pytest.fixture(scope="module")
def model_path() -> str:
    return jobs.tokenizer_file(jobs.PIECE_MODEL)


@pytest.fixture(scope="module")
def tokenizer_path() -> str:
    return jobs.tokenizer_file(jobs.BYTE_TOKENIZER)


def test_encoding_and_decoding_match_sentencepiece(spark, model_path, odd_rows):
    reference = SentencePieceProcessor(model_file=model_path)
    df = corpus.with_clashing_columns(corpus.documents(spark, odd_rows))

    result = corpus.collect_records(encode_pieces(df, model_path, decoded=True))

    assert corpus.count_by_columns(result, "doc_id", "text") == Counter(odd_rows)
    for row in result:
        assert row["ids"] == reference.encode(row["text"] or "")
        assert row["decoded"] == reference.decode(row["ids"])
    corpus.assert_clashing_columns_kept(result)


def test_codec_matches_sentencepiece_on_single_texts_and_arbitrary_ids(
    model_path, awkward_texts
):
    reference = SentencePieceProcessor(model_file=model_path)
    codec = PieceCodec(reference.serialized_model_proto())
    rng = random.Random(8)

    for text in awkward_texts[:200]:
        ids = rng.choices(
            [0, 1, 2, 35, 28705, 259, 261, 229, 153, 132, 198, 172], k=len(text) % 6
        )
        assert codec.encode(pa.array([text])).to_pylist() == [reference.encode(text)]
        assert codec.decode(np.array(ids, int)) == reference.decode(ids)


def test_decodes_null_and_out_of_vocabulary_ids(spark, model_path):
    df = create_df(
        spark, "n int, ids array<int>", [(0, None), (1, [None, 264]), (2, [99_999])]
    )

    decoded = {
        row.n: row.decoded
        for row in decode_pieces(df.coalesce(1), model_path).collect()
    }

    assert decoded == {0: "", 1: "a", 2: " ⁇ "}


def test_prefix_counts_match_reference_tokenizer(spark, tokenizer_path, odd_rows):
    reference = Tokenizer.from_file(tokenizer_path)
    df = corpus.with_clashing_columns(corpus.documents(spark, odd_rows))

    result = corpus.collect_records(token_counts.with_prefix_counts(df, tokenizer_path))

    assert corpus.count_by_columns(result, "doc_id", "text") == Counter(odd_rows)
    for row in result:
        text = row["text"] or ""
        assert len(row["prefix_tokens"]) == len(text) + 1
        for end in range(len(text), -1, -1 if len(text) < 1000 else -len(text) // 3):
            assert row["prefix_tokens"][end] == len(reference.encode(text[:end]))
    corpus.assert_clashing_columns_kept(result)


def test_truncation_finds_longest_prefix_with_non_monotonic_counts(
    spark, tokenizer_path
):
    reference = Tokenizer.from_file(tokenizer_path)
    text = "Their responsibilities we'll share"
    counts = [len(reference.encode(text[:end])) for end in range(len(text) + 1)]
    df = token_counts.with_prefix_counts(
        corpus.documents(spark, [(1, text)]), tokenizer_path
    )

    *truncated, prefix_token_count = df.select(
        *map(token_counts.truncated_to, range(7)), token_counts.tokens_in_prefix(10)
    ).first()

    assert counts != sorted(counts)
    assert truncated == [
        text[: max(n for n, c in enumerate(counts) if c <= limit)] for limit in range(7)
    ]
    assert prefix_token_count == counts[10]


def test_token_count_job_matches_reference_tokenizer(spark, data_dir, tokenizer_path):
    reference = Tokenizer.from_file(tokenizer_path)
    corpus_dir = data_dir / "sf0.001"
    documents = pq.read_table(corpus_dir / "documents.parquet").to_pylist()
    texts = {row["doc_id"]: row["text"] for row in documents}

    result = jobs.document_token_counts(spark, str(corpus_dir)).collect()

    assert len(result) == len(texts)
    for row in result:
        num_tokens = len(reference.encode(text := texts[row.doc_id]))
        assert row[1:4] == (len(text.encode()), num_tokens, num_tokens > 1024)
        assert len(reference.encode(text[: row.n_chars_within_limit])) <= 1024


def test_empty_input_returns_no_rows(spark, model_path, tokenizer_path):
    empty_df = corpus.documents(spark, [])

    assert encode_pieces(empty_df, model_path).collect() == []
    assert token_counts.with_prefix_counts(empty_df, tokenizer_path).collect() == []


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="plain BPE"):
        token_counts.with_prefix_counts(
            corpus.documents(spark, []), jobs.tokenizer_file("word_bpe_49k.json")
        )
