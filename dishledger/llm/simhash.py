"""Group near-duplicate documents by SimHash, using an inverted index of fingerprint bytes.

Fingerprints within Hamming distance d match in at least 8 - d of their 8 bytes. The index holds a
posting list of fingerprints for each (position, byte). Pairs that share at least 8 - d posting
lists are candidates, and are verified by their exact Hamming distance.

A single index for the whole corpus would have only 2,048 posting lists, so it is sharded on sets of
four byte positions, chosen so that every near-duplicate pair matches on at least one full set.
Oversized shards are split on additional bits in the same way, with no loss of recall. Identical
fingerprints share one index entry.
"""

from __future__ import annotations

import functools
import operator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from dishledger.llm.links import union_trees, assign_component_ids
from dishledger.llm.rows import (
    document_key,
    dropping_shuffle_files,
    hint_large_side,
    pack,
    unpack,
    text_or_empty,
)
from dishledger.llm.workers import map_small_groups, run_starts, sliced_udf
from dishledger.operators.frames import union_all
from dishledger.storage.scratch import materialize, materialize_with_count

SHINGLE_SEED = 42
MAX_SHARD_ROWS = 256

_FINGERPRINT_BYTES = 8
_SHARD_KEY = ["mask", "fixed_bits"]


def simhash_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every row.

    Text is split into words on ASCII whitespace, with A-Z lowercased. Fingerprints within Hamming
    distance ``max_distance`` are linked, and each connected component takes its smallest id.

    A text shorter than one shingle is treated as a single shingle. Null, empty and blank texts have
    fingerprint zero, which is linked like any other. Duplicate rows each produce an output row.
    Rows with null ids are linked too, but a component's id is null only if all of its ids are.
    Other columns are dropped to avoid shuffling text. A bit set in exactly half the shingle hashes
    resolves to 0. Long texts are not truncated, and empty input yields empty output.
    """
    fingerprints_df = _fingerprint_documents(documents, shingle_words)
    groups_df = fingerprints_df.join(
        _find_components(fingerprints_df, max_distance, name="document.id"), "node"
    )
    fingerprint = F.lower(F.lpad(F.hex("node"), 16, "0")).alias("fingerprint")
    return groups_df.select(
        F.col("document.id").alias("doc_id"), fingerprint, "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) from each ``simhash_groups`` component."""
    nodes_df = _find_components(
        _fingerprint_documents(documents, shingle_words), max_distance, name="document"
    )
    canonical_keys_df = hint_large_side(
        nodes_df.filter("first_id = component_id").selectExpr("first_id as document")
    )
    canonical_df = pack(documents, document=document_key()).join(
        canonical_keys_df, "document", "left_semi"
    )
    return unpack(canonical_df.dropDuplicates(["document"]))


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_shard_rows: int = MAX_SHARD_ROWS
) -> DataFrame:
    """Return edges between the distinct 64-bit ``node`` values.

    Every pair within ``max_distance`` bits is connected, directly or transitively.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError(
            "Fingerprints must be sure to share a byte: allow 0 to 7 bits."
        )

    def find_edges(batch: pa.RecordBatch, shard_ids: np.ndarray) -> pa.RecordBatch:
        nodes = batch["node"].to_numpy()
        left, right, shared_counts = _count_shared_bytes(nodes, shard_ids)
        left, right = (
            side[shared_counts >= _FINGERPRINT_BYTES - max_distance]
            for side in (left, right)
        )
        is_match = (
            np.bitwise_count((nodes[left] ^ nodes[right]).view(np.uint64))
            <= max_distance
        )
        roots = np.arange(len(nodes))
        union_trees(roots, left[is_match], right[is_match])
        has_edge = nodes != nodes[roots]
        return pa.record_batch(
            {"node": nodes[has_edge], "root": nodes[roots][has_edge]}
        )

    shards_df = _assign_shards(
        fingerprints, max_distance, max(max_shard_rows, 2**max_distance)
    )
    return map_small_groups(
        shards_df, _SHARD_KEY, find_edges, "node long, root long", batch_rows=4096
    )


def _fingerprint_documents(documents: DataFrame, shingle_words: int) -> DataFrame:
    """Return each row's ``document`` key and its fingerprint as ``node``."""
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word.")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(t, shingle_words) for t in texts.to_pylist()], pa.int64()
        )

    node = sliced_udf(documents.sparkSession, compute_fingerprints, "long")(
        text_or_empty().cast("binary")
    )
    return materialize(pack(documents, document=document_key(), node=node).drop("row"))


def _find_components(
    fingerprints_df: DataFrame, max_distance: int, name: str
) -> DataFrame:
    """Return each distinct ``node`` with its minimum ``name`` (``first_id``) and component id."""
    with dropping_shuffle_files(fingerprints_df.sparkSession):
        nodes_df = materialize(
            fingerprints_df.groupBy("node").agg(F.min(name).alias("first_id"))
        )
        return assign_component_ids(
            nodes_df, link_fingerprints(nodes_df.select("node"), max_distance)
        )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def _assign_shards(
    fingerprints: DataFrame, max_distance: int, max_rows: int
) -> DataFrame:
    """Replicate fingerprints across small shards so that every near-duplicate pair shares one."""

    def explode_shard_keys(df: DataFrame, masks: Column) -> DataFrame:
        exploded_df = df.select("node", F.explode(masks).alias("mask"))
        return exploded_df.withColumn(
            "fixed_bits", F.col("node").bitwiseAND(F.col("mask"))
        )

    pending_df = explode_shard_keys(
        fingerprints, _long_array(_byte_masks(max_distance))
    )
    completed_dfs = []
    while True:
        sizes_df = pending_df.groupBy(*_SHARD_KEY).count()
        oversized_df, num_oversized = materialize_with_count(
            sizes_df.filter(F.col("count") > max_rows).drop("count")
        )
        if num_oversized == 0:
            return union_all([*completed_dfs, pending_df])
        flagged_df = materialize(
            pending_df.join(
                oversized_df.withColumn("crowded", F.lit(True)), _SHARD_KEY, "left"
            )
        )
        completed_dfs.append(flagged_df.filter("crowded is null").drop("crowded"))
        refined_masks = _refine_mask(F.col("mask"), max_distance + 1)
        # Deduplicate, since two shards can be refined into the same one.
        pending_df = explode_shard_keys(
            flagged_df.filter("crowded"), refined_masks
        ).distinct()


def _byte_masks(max_distance: int) -> list[int]:
    """Return byte masks such that at least one excludes any ``max_distance`` differing bytes."""
    position_sets = combinations(
        range(_FINGERPRINT_BYTES), min(4, _FINGERPRINT_BYTES - max_distance)
    )
    if max_distance <= 3:
        # These 14 sets form a Steiner quadruple system: any three positions lie in one set, and
        # its complement is also one of the sets.
        position_sets = (
            positions
            for positions in position_sets
            if functools.reduce(operator.xor, positions) == 0
        )
    return [
        sum(0xFF << 8 * position for position in positions)
        for positions in position_sets
    ]


def _long_array(unsigned_values: list[int]) -> Column:
    return F.lit(np.array(unsigned_values, np.uint64).view(np.int64))


def _refine_mask(mask: Column, num_groups: int) -> Column:
    """Split the unset bits of ``mask`` into ``num_groups`` and return the mask extended by each.

    A near-duplicate pair matches on at least one group. No group is empty, because a shard with
    fewer unset bits than groups is too small to be split.
    """
    bits = _long_array([1 << bit for bit in range(64)])
    unset_bits = F.filter(bits, lambda bit: bit.bitwiseAND(mask) == 0)

    def extend_mask(group: int) -> Column:
        group_bits = F.filter(unset_bits, lambda _, index: index % num_groups == group)
        return F.aggregate(group_bits, mask, lambda acc, bit: acc.bitwiseOR(bit))

    return F.array(*map(extend_mask, range(num_groups)))


def _count_shared_bytes(
    nodes: np.ndarray, shard_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row pairs that share posting lists within a shard, and how many they share."""
    positional_bytes = nodes.view(np.uint8).reshape(
        -1, _FINGERPRINT_BYTES
    ) + 256 * np.arange(_FINGERPRINT_BYTES)
    posting_keys = (
        shard_ids[:, None] * 256 * _FINGERPRINT_BYTES + positional_bytes
    ).ravel()
    order = np.argsort(posting_keys, kind="stable")
    rows = order // _FINGERPRINT_BYTES
    positions = np.arange(len(order))
    list_starts = np.maximum.accumulate(positions * run_starts(posting_keys[order]))
    num_preceding = positions - list_starts
    left_positions = np.arange(num_preceding.sum()) + np.repeat(
        positions - np.cumsum(num_preceding), num_preceding
    )
    pair_keys = rows[left_positions] * len(nodes) + np.repeat(rows, num_preceding)
    pair_keys, shared_counts = np.unique(pair_keys, return_counts=True)
    return *np.divmod(pair_keys, len(nodes)), shared_counts
