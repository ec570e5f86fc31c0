from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from dishledger.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    simhash_groups,
)
from tests.helpers import create_df
from tests.llm import corpus


def compute_simhash(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[pos : pos + 3] for pos in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_close_pairs(
    fingerprints: set[int], max_distance: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def test_near_duplicate_edge_case_and_long_rows_match_brute_force(spark):
    rng = random.Random(4)
    rows = [
        *corpus.EDGE_CASE_ROWS,
        (700, "Two WORDS"),
        (701, "two\vwords"),
        (702, "É"),
        (703, "é"),
    ]
    for cluster in range(6):
        words = corpus.generate_text(rng, 400).split()
        for variant in range(8):
            words[rng.randrange(400)] = "edited"
            rows.append((10 * cluster + variant, " ".join(words)))
    rows += [rows[-1], (None, rows[20][1]), (704, corpus.generate_text(rng, 30_000))]

    df = corpus.with_clashing_columns(corpus.documents(spark, rows))
    result = corpus.collect_records(simhash_groups(df))

    doc_fingerprints = [(doc_id, compute_simhash(text)) for doc_id, text in rows]
    fingerprints = {fp for _, fp in doc_fingerprints}
    components = corpus.find_connected_components(
        fingerprints, find_close_pairs(fingerprints, 3)
    )

    def get_component_id(fingerprint: int) -> int | None:
        return min(
            (
                n
                for n, fp in doc_fingerprints
                if fp in components[fingerprint] and n is not None
            ),
            default=None,
        )

    assert max(map(len, components.values())) > 2
    assert corpus.count_by_columns(
        result, "doc_id", "fingerprint", "component_id"
    ) == Counter(
        (doc_id, f"{fp:016x}", get_component_id(fp)) for doc_id, fp in doc_fingerprints
    )


@pytest.mark.parametrize(("distance", "shard_rows"), [(3, 256), (3, 8), (5, 256)])
def test_components_match_brute_force_regardless_of_sharding(
    spark, like_a_cluster, distance, shard_rows
):
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(150)]
    repeated_centres = [*centres, *centres, *[centres[0]] * 150]
    neighbours = (
        c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6)))
        for c in repeated_centres
    )
    fingerprints = {fp - 2**63 for fp in [*centres, *neighbours]}

    df = create_df(spark, "node long", [(fp,) for fp in fingerprints])
    edges = link_fingerprints(df, distance, shard_rows).collect()

    expected = corpus.find_connected_components(
        fingerprints, find_close_pairs(fingerprints, distance)
    )
    assert corpus.find_connected_components(fingerprints, edges) == expected


def test_keeps_exactly_one_row_per_group(spark):
    rows = [
        (2, "a b c"),
        (1, "A b c"),
        (1, "A b c"),
        (None, "a  b c"),
        (1, "d e f"),
        (None, "g"),
    ]

    df = corpus.with_clashing_columns(corpus.documents(spark, rows))
    result = corpus.collect_records(drop_near_duplicates(df))

    expected = [(1, "A b c"), (1, "d e f"), (None, "g")]
    assert corpus.count_by_columns(result, "doc_id", "text") == Counter(expected)
    corpus.assert_clashing_columns_kept(result)


def test_empty_input_returns_no_groups(spark):
    assert simhash_groups(corpus.documents(spark, [])).collect() == []
