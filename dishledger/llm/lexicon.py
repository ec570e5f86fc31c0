"""Mine a compact lexicon of abusive words and stems from a bounded sample of labelled texts.

Spark counts every word and stem in the sample and keeps those significantly associated with toxic
texts as candidates. Most are redundant because they only co-occur with a stronger term, such as a
word's own stems or the rare words shared by near-duplicate texts. Sequential covering prunes them:
it selects the most informative term, removes the toxic texts that are now covered, and rescores the
other terms on the remaining texts.

Covering runs on a batch of the top candidates for as long as no term outside it could rank higher.
Spark then recounts all terms on the uncovered texts, until no candidates remain. A term's gain can
only decrease as texts are covered, so the batch size bounds memory without affecting the lexicon.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from dishledger.llm.cues import count_terms, find_cues
from dishledger.llm.rows import text_or_empty
from dishledger.llm.workers import ship_library, sliced_udf
from dishledger.storage.scratch import materialize, materialize_with_metrics

BATCH_TERMS = 4096
BATCH_OCCURRENCES = 3_200_000

# A burst requires two lexicon matches, so a single term doesn't cover a text.
_TERMS_TO_EXPLAIN = 2


def extract_text_cues(spark: SparkSession, vocabulary: Sequence[str]) -> Column:
    """Apply ``find_cues`` to the full ``text`` column."""
    find = functools.partial(find_cues, vocabulary=vocabulary)
    return sliced_udf(spark, find, "array<int>")(F.make_valid_utf8(text_or_empty()))


def mine_lexicon(sample: DataFrame) -> list[str]:
    """Return the words and ``stem*`` terms covering the ``toxic`` texts of ``sample``, best first.

    Every candidate is scored on every toxic text that contains it. Duplicate texts count once.
    Ties go to the most specific term: words before stems, and longer stems before shorter ones.
    The result is empty if the sample has no toxic texts or no clean ones.
    """
    spark = sample.sparkSession
    ship_library(spark)
    text = F.make_valid_utf8(text_or_empty()).alias("text")
    texts, metrics = materialize_with_metrics(
        sample.groupBy(text).agg(F.max("toxic").alias("toxic")),
        base_rate=F.avg("toxic"),
    )
    base_rate = metrics["base_rate"] or 0.0
    candidates = materialize(_find_candidate_terms(texts, base_rate))
    lexicon, remaining, uncovered = [], candidates, texts.filter("toxic = 1")
    while ranked := _rank_candidates(remaining, base_rate).take(BATCH_TERMS + 1):
        occurrences = np.cumsum([row.toxic for row in ranked[:BATCH_TERMS]])
        batch_size = max(np.count_nonzero(occurrences <= BATCH_OCCURRENCES), 1)
        next_best = ranked[batch_size] if batch_size < len(ranked) else None
        lexicon += _greedy_cover(
            uncovered, lexicon, ranked[:batch_size], next_best, base_rate
        )
        if next_best is None:
            break
        matches = F.filter(
            extract_text_cues(spark, tuple(lexicon)), lambda cue: cue < len(lexicon)
        )
        uncovered = texts.filter("toxic = 1").filter(
            F.size(matches) < _TERMS_TO_EXPLAIN
        )
        counts = _count_terms(uncovered).select("term", "toxic")
        remaining = (
            _drop_overlapping_terms(candidates, lexicon)
            .drop("toxic")
            .join(counts, "term")
        )
    return lexicon


def _min_toxic_share(base_rate: float) -> float:
    return base_rate + (1 - base_rate) / 4


def _wilson_lower_bound[Counts: (Column, np.ndarray)](
    toxic: Counts, clean: Counts
) -> Counts:
    """Return the lower bound of the Wilson score interval for the toxic share, with z = 2."""
    total = toxic + clean
    return (toxic + 2 - 2 * (toxic * clean / total + 1) ** 0.5) / (total + 4)


def _count_terms(texts: DataFrame) -> DataFrame:
    """Count the ``toxic`` and ``clean`` texts that contain each ``term``."""
    partial_counts = texts.mapInArrow(
        count_terms, "term string, documents long, toxic long"
    )
    clean = F.sum(F.col("documents") - F.col("toxic"))
    return partial_counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), clean.alias("clean")
    )


def _find_candidate_terms(texts: DataFrame, base_rate: float) -> DataFrame:
    """Return each candidate term's counts and its full-sample Wilson lower bound, ``share``."""
    counts = _count_terms(texts).withColumn(
        "share", _wilson_lower_bound(F.col("toxic"), F.col("clean"))
    )
    return counts.filter(F.col("share") > _min_toxic_share(base_rate))


def _rank_candidates(counts: DataFrame, base_rate: float) -> DataFrame:
    """Rank the terms still above the minimum toxic share by gain, then by ``_tie_break_key``."""
    term = F.col("term")
    share = _wilson_lower_bound(F.col("toxic"), F.col("clean"))
    gain = F.col("toxic") * F.log(F.try_divide(share, F.lit(base_rate)))
    return counts.filter(share > _min_toxic_share(base_rate)).orderBy(
        gain.desc(), F.desc("share"), term.endswith("*"), F.length(term).desc(), term
    )


def _tie_break_key(row: Row) -> tuple:
    return -row.share, row.term.endswith("*"), -len(row.term), row.term


def _drop_overlapping_terms(terms: DataFrame, lexicon: Sequence[str]) -> DataFrame:
    """Drop the terms that subsume, or are subsumed by, a term in ``lexicon``."""

    def subsumes(term: Column, other: Column) -> Column:
        stem = term.substr(F.lit(1), F.length(term) - 1)
        return F.when(term.endswith("*"), other.startswith(stem)).otherwise(
            other == term
        )

    def overlaps(other: Column) -> Column:
        return subsumes(F.col("term"), other) | subsumes(other, F.col("term"))

    return terms.filter(~F.exists(F.lit(list(lexicon)), overlaps))


def _greedy_cover(
    uncovered: DataFrame,
    lexicon: Sequence[str],
    batch: Sequence[Row],
    next_best: Row | None,
    base_rate: float,
) -> list[str]:
    """Greedily select terms from ``batch`` by gain.

    Stops when no term exceeds the minimum toxic share, or when ``next_best``, the top candidate
    outside the batch, could rank higher.
    """

    def compute_gains(toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
        shares = _wilson_lower_bound(toxic, clean)
        return (
            toxic * np.log(shares / base_rate) * (shares > _min_toxic_share(base_rate))
        )

    def may_be_outranked(gain: float, row: Row) -> bool:
        if next_best is None:
            return False
        [upper_bound] = compute_gains(
            np.array([next_best.toxic]), np.array([next_best.clean])
        )
        return (-upper_bound, _tie_break_key(next_best)) < (-gain, _tie_break_key(row))

    batch = sorted(batch, key=_tie_break_key)
    terms = [row.term for row in batch]
    clean = np.array([row.clean for row in batch])
    cues = extract_text_cues(uncovered.sparkSession, [*terms, *lexicon])
    matches = uncovered.select(cues).toArrow().column(0)
    text_ids = pc.list_parent_indices(matches).to_numpy()
    cue_ids = pc.list_flatten(matches).to_numpy()
    in_batch = cue_ids < len(terms)
    is_non_term = cue_ids >= len(terms) + len(lexicon)
    match_counts = np.bincount(
        text_ids[~in_batch & ~is_non_term], minlength=len(matches)
    )
    selected = []
    text_ids = text_ids[in_batch]
    cue_ids = cue_ids[in_batch]
    while len(cue_ids):
        remaining, toxic = np.unique(cue_ids, return_counts=True)
        gains = compute_gains(toxic, clean[remaining])
        best = remaining[gains.argmax()]
        if selected and (
            gains.max() <= 0 or may_be_outranked(gains.max(), batch[best])
        ):
            break
        selected.append(terms[best])
        match_counts[text_ids[cue_ids == best]] += 1
        overlaps = np.array(
            [_subsumes(t, selected[-1]) or _subsumes(selected[-1], t) for t in terms]
        )
        is_active = (match_counts[text_ids] < _TERMS_TO_EXPLAIN) & ~overlaps[cue_ids]
        text_ids = text_ids[is_active]
        cue_ids = cue_ids[is_active]
    return selected


def _subsumes(term: str, other: str) -> bool:
    return other.startswith(term[:-1]) if term.endswith("*") else other == term
