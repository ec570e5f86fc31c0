from __future__ import annotations

import random
import re
from collections import Counter
from itertools import compress

import numpy as np
import pytest

from dishledger.llm.suffix_dedup import remove_repeated_strings
from dishledger.llm.suffix_sort import DIFFERENCE_COVER, PERIOD, SuffixSorter
from tests.llm import corpus


def brute_force_dedup(rows: list[tuple], length: int) -> Counter:
    texts = [(text or "").encode() for _, text in rows]
    substring_counts = Counter(
        t[pos : pos + length] for t in texts for pos in range(len(t) - length + 1)
    )
    expected = Counter()
    for (doc_id, _), text in zip(rows, texts, strict=True):
        keep_mask = bytearray([1]) * len(text)
        for pos in range(len(text) - length + 1):
            if substring_counts[text[pos : pos + length]] > 1:
                keep_mask[pos : pos + length] = bytes(length)
        spans = tuple(match.span() for match in re.finditer(b"\0+", keep_mask))
        expected[
            doc_id, spans, keep_mask.count(0), bytes(compress(text, keep_mask))
        ] += 1
    return expected


def outcome(rows: list[dict]) -> Counter:
    for row in rows:
        row["removed_spans"] = tuple(
            (span["start"], span["end"]) for span in row["removed_spans"]
        )
    return corpus.count_by_columns(rows, "doc_id", "removed_spans", "n_removed", "kept")


def test_difference_cover_generates_every_residue():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@pytest.mark.parametrize("depth", [64, 95, 200])
def test_sorts_suffixes_with_long_common_prefixes(depth):
    rng = random.Random(depth)
    text = bytearray(bytes(rng.choices(b"\0a\xff", k=331)) * 120 + bytes(700))
    for _ in range(150):
        text[rng.randrange(len(text))] = rng.choice(b"\0ab\xff")
    starts = np.arange(len(text) - depth + 1)

    buckets = list(SuffixSorter(np.frombuffer(text, np.uint8), depth).buckets(starts))

    sorted_starts, is_new_prefix = (
        np.concatenate(parts) for parts in zip(*buckets, strict=True)
    )
    prefixes = [text[pos : pos + depth] for pos in sorted_starts]
    assert len(buckets) > 1
    assert sorted(sorted_starts) == list(starts)
    assert prefixes == sorted(prefixes)
    assert list(is_new_prefix) == [a != b for a, b in zip([None, *prefixes], prefixes)]


def test_injected_duplicates_edge_cases_and_long_rows_match_brute_force(spark):
    rng = random.Random(2)
    texts = [corpus.generate_text(rng, 150) for _ in range(12)]
    digits = "".join(rng.choices("0123456789", k=399))
    rows = [
        *enumerate(texts),
        *corpus.EDGE_CASE_ROWS,
        (0, texts[0]),
        (1, "another text under a used id " + texts[2][:400]),
        (None, texts[3][:300] + "!" + texts[3][301:]),
        *((20, f"a{digits[:200]}b"), (21, f"c{digits[:200]}d")),
        *((22, f"a{digits[200:]}b"), (23, f"c{digits[200:]}d")),
        *((24, texts[4][:120]), (25, texts[4][120:240])),
        *((26, "é" + texts[5][:250]), (27, "ũ" + texts[5][:250])),
        *((28, "x" * 200), (29, "y" * 201), (30, "abc" * 70)),
        (31, corpus.generate_text(rng, 40_000) + texts[6] + "z" * 100_000),
    ]

    df = corpus.with_clashing_columns(corpus.documents(spark, rows))
    result = corpus.collect_records(remove_repeated_strings(df))

    assert outcome(result) == brute_force_dedup(rows, 200)
    corpus.assert_clashing_columns_kept(result)


def test_splits_skewed_buckets_without_missing_duplicates(spark, like_a_cluster):
    rng = random.Random(3)
    passage = corpus.generate_text(rng, 40)
    line = corpus.generate_text(rng, 9)
    rows = [
        (
            n,
            " ".join(
                [
                    corpus.generate_text(rng, 20),
                    passage if n % 2 else line,
                    corpus.generate_text(rng, 20),
                ]
            ),
        )
        for n in range(60)
    ]

    result = remove_repeated_strings(
        corpus.documents(spark, rows), length=80, max_bucket_runs=3
    )

    assert outcome(corpus.collect_records(result)) == brute_force_dedup(rows, 80)


@pytest.mark.parametrize("rows", [[], corpus.EDGE_CASE_ROWS], ids=["empty", "short"])
def test_empty_input_and_short_texts_are_unchanged(spark, rows):
    result = remove_repeated_strings(corpus.documents(spark, rows))

    assert outcome(corpus.collect_records(result)) == brute_force_dedup(rows, 200)
