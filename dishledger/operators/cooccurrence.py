"""Exact co-occurrence counts for item pairs that share a minimum number of baskets.

Pair generation is quadratic in basket size, so three optimisations reduce the work without
changing the result. Infrequent items are pruned first. Identical baskets are expanded once and
weighted. An oversized basket generates candidate pairs for an item only if the item is in enough
oversized baskets to reach the threshold from those alone; otherwise it is only probed for
candidates found elsewhere. This is the prefix filter used in set-similarity joins (Chaudhuri,
Ganti and Kaushik, ICDE 2006).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dishledger.storage.scratch import materialize, materialize_with_count

BLOCK_SIZE = 256

_PAIR_COLUMNS = ["item", "other"]


def find_frequent_pairs(
    basket_items_df: DataFrame, min_count: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return frequent pairs (``item`` < ``other``) with their basket count in ``shared``.

    ``basket_items_df`` has distinct (``basket``, ``item``) rows and should be materialized.
    Baskets above ``block_size`` are oversized and are split into blocks of roughly that size.
    """
    frequent_items_df = (
        basket_items_df.groupBy("item").count().filter(F.col("count") >= min_count)
    )
    pruned_df = basket_items_df.join(
        materialize(frequent_items_df), "item", "left_semi"
    )
    basket_sizes_df = basket_items_df.groupBy("basket").agg(F.count("*").alias("size"))
    oversized_df, oversized_count = materialize_with_count(
        basket_sizes_df.filter(F.col("size") > block_size)
    )
    if oversized_count == 0:
        return _sum_pair_counts(_generate_small_basket_pairs(pruned_df), min_count)

    pruned_df = materialize(pruned_df.join(oversized_df, "basket", "left"))
    oversized_items_df = pruned_df.filter("size is not null")
    size_desc_window = Window.partitionBy("item").orderBy(F.desc("size"), "basket")
    ranked_df = oversized_items_df.withColumn(
        "place", F.row_number().over(size_desc_window)
    )
    deferred_df = materialize(
        ranked_df.filter(F.col("place") < min_count).select("item", "basket")
    )

    prefix_df = oversized_items_df.join(deferred_df, ["item", "basket"], "left_anti")
    small_basket_pairs_df = _generate_small_basket_pairs(
        pruned_df.filter("size is null")
    )
    pairs_df = small_basket_pairs_df.unionByName(
        _generate_pairs_by_block(prefix_df, block_size)
    )
    candidates_df = materialize(_sum_pair_counts(pairs_df, min_count=1))
    return _sum_pair_counts(
        candidates_df.unionByName(
            _match_deferred_baskets(candidates_df, deferred_df, oversized_items_df)
        ),
        min_count,
    )


def _sum_pair_counts(pairs_df: DataFrame, min_count: int) -> DataFrame:
    totals_df = pairs_df.groupBy(*_PAIR_COLUMNS).agg(F.sum("shared").alias("shared"))
    return totals_df.filter(F.col("shared") >= min_count)


def _generate_small_basket_pairs(basket_items_df: DataFrame) -> DataFrame:
    """Generate pairs from baskets of bounded size. Their counts are pre-aggregated map-side."""
    baskets_df = basket_items_df.groupBy("basket").agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )
    weighted_df = (
        baskets_df.filter("size(items) > 1")
        .groupBy("items")
        .agg(F.count("*").alias("shared"))
    )
    return weighted_df.selectExpr("*", "posexplode(items) as (place, item)").selectExpr(
        "item", "explode(slice(items, place + 2, size(items))) as other", "shared"
    )


def _generate_pairs_by_block(basket_items_df: DataFrame, block_size: int) -> DataFrame:
    """Generate pairs from oversized baskets, self-joining blocks to spread the work across tasks."""
    block_count = F.ceil(F.col("size") / block_size)
    blocks_df = basket_items_df.groupBy(
        "basket",
        block_count.alias("blocks"),
        F.pmod(F.xxhash64("item"), block_count).alias("block"),
    ).agg(F.collect_list("item").alias("items"))
    block_ids_sql = "explode(sequence(0, blocks - 1)) as block"
    replicated_df = blocks_df.selectExpr("basket", "items as others", block_ids_sql)
    joined_df = blocks_df.join(replicated_df, ["basket", "block"]).selectExpr(
        "explode(items) as item", "others"
    )
    pairs_df = joined_df.selectExpr("item", "explode(others) as other", "1L as shared")
    return pairs_df.filter("item < other")


def _match_deferred_baskets(
    candidates_df: DataFrame, deferred_df: DataFrame, basket_items_df: DataFrame
) -> DataFrame:
    """Return one row per candidate pair and shared basket that was deferred for either item."""
    directed_pairs_df = candidates_df.selectExpr(
        "item as low",
        "other as high",
        "stack(2, item, other, other, item) as (item, partner)",
    )
    partners_df = basket_items_df.selectExpr("basket", "item as partner")
    matched_df = directed_pairs_df.join(deferred_df, "item").join(
        partners_df, ["basket", "partner"], "left_semi"
    )
    distinct_df = matched_df.select("low", "high", "basket").distinct()
    return distinct_df.selectExpr("low as item", "high as other", "1L as shared")
