"""The toxic sentences and words in these tests are synthetic."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from dishledger.llm import jobs, lexicon
from dishledger.llm.cues import HEURISTIC_CUES, find_cues
from dishledger.llm.label_model import fit_label_model
from dishledger.llm.lexicon import mine_lexicon
from dishledger.llm.toxicity import train_toxicity
from tests.helpers import create_df
from tests.llm import corpus

LABELS_SCHEMA = "doc_id long, toxic int"


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(14)
    y_true = rng.random(50_000) < 0.2
    rates = np.where(
        y_true[:, None], [0.8, 0.7, 0.6, 0.7, 0.5], [0.02, 0.05, 0.01, 0.03, 0.2]
    )
    votes = (rng.random(rates.shape) < rates).astype(int)[:, [0, 1, 2, 3, 4, 4]]
    patterns, doc_counts = np.unique(votes, axis=0, return_counts=True)

    missing_labels = np.full(len(patterns), np.nan)
    model = fit_label_model(
        patterns, doc_counts, missing_labels, guess=patterns[:, :4].any(axis=1)
    )

    assert model.accuracies == pytest.approx(
        y_true @ votes / votes.sum(axis=0), abs=0.03
    )
    assert {4, 5} in map(set, model.correlated_pairs)
    assert model.posterior(np.array([[0, 0, 0, 0, 1, 1]])) < 0.05


def test_proximity_cues_require_nearby_lexicon_matches_in_same_text():
    expected_cues = {
        "zork": [],
        "Zork, zork": ["two_close"],
        "zork" + " and" * 98 + " zork": ["two_close"],
        "zork" + " and" * 99 + " zork": [],
        "and " * 5000 + "zork zorkish zork": ["two_close", "three_close"],
        "": [],
    }

    actual = find_cues(pa.array(expected_cues), ["zork", "zork*"]).to_pylist()

    assert [
        [HEURISTIC_CUES[cue - 2] for cue in cues if cue >= 2] for cues in actual
    ] == [*expected_cues.values()]


def test_lexicon_stems_inflections_and_excludes_incidental_words(spark):
    rng = random.Random(17)
    suffixes = ["a", "e", "i", "o", "u"] * 8
    toxic = [
        f"{corpus.generate_text(rng, 5)} grumb{suffix} snarf" for suffix in suffixes
    ]
    near_duplicates = [f"grumba snarf bystander {n}" for n in range(30)]
    clean = [corpus.generate_text(rng, 20) + " grumpy snarl" for _ in range(300)]
    rows = [(text, 1) for text in toxic + near_duplicates] + [
        (text, 0) for text in [*clean, None]
    ]

    assert mine_lexicon(create_df(spark, "text string, toxic int", rows)) == [
        "snarf",
        "grumb*",
    ]


def test_lexicon_keeps_rarer_word_despite_long_near_duplicates(spark):
    # The words are synthetic test data.
    long_text = " ".join(f"w{n:04d}" for n in range(5000))
    rows = [(f"{long_text} {n}", 1) for n in range(20)] + [
        (f"snarf {n}", 1) for n in range(10)
    ]
    rows += [(f"harmless {n}", 0) for n in range(300)]

    assert "snarf" in mine_lexicon(create_df(spark, "text string, toxic int", rows))


@pytest.mark.parametrize(
    ("bound", "size"), [("BATCH_TERMS", 7), ("BATCH_OCCURRENCES", 1)]
)
def test_lexicon_is_independent_of_batch_size(spark, monkeypatch, bound, size):
    rng = random.Random(5)
    # The words are synthetic test data.
    words = ["snarf", "snarfle", "grumba", "grumbo", "blort", "zib", "quonk", "frell"]
    rows = [
        (f"{' '.join(rng.sample(words, rng.randint(1, 4)))} {n}", 1) for n in range(40)
    ]
    rows += [(f"harmless {n}", 0) for n in range(200)] + [("zib", 0), ("blort", 0)]
    sample_df = create_df(spark, "text string, toxic int", rows)
    expected = mine_lexicon(sample_df)

    monkeypatch.setattr(lexicon, bound, size)

    assert len(expected) > 3
    assert mine_lexicon(sample_df) == expected


@pytest.mark.parametrize("toxic", [0, 1])
def test_single_class_sample_yields_empty_lexicon(spark, toxic):
    rows = [(f"snarf {n}", toxic) for n in range(20)]

    assert mine_lexicon(create_df(spark, "text string, toxic int", rows)) == []


def test_model_learns_unlisted_words_and_scores_edge_case_rows(spark):
    rng = random.Random(15)
    rows = [
        (
            n,
            corpus.generate_text(rng, 30)
            + (f" Grumblex{corpus.generate_text(rng, 1)}," if n % 8 == 0 else ""),
        )
        for n in range(600)
    ]
    labels = [(n, int(n % 8 == 0)) for n in range(400)] + [
        (0, 0),
        (None, 1),
        (401, None),
    ]
    long_clean = corpus.generate_text(rng, 100_000)
    unseen = [(1001, long_clean), (1008, f"{long_clean} «grumblexqq»")]
    unseen += [*corpus.EDGE_CASE_ROWS, *rows[:2] * 2]

    train_df = corpus.with_clashing_columns(
        corpus.documents(spark, rows + corpus.EDGE_CASE_ROWS)
    )
    model = train_toxicity(
        train_df, create_df(spark, LABELS_SCHEMA, labels), max_labelled_rows=300
    )
    test_df = corpus.with_clashing_columns(corpus.documents(spark, rows[400:] + unseen))
    scored = corpus.collect_records(model.score(test_df))

    assert corpus.count_by_columns(scored, "doc_id", "text") == Counter(
        rows[400:] + unseen
    )
    for row in scored:
        assert 0 <= row["score"] <= 1
        assert (row["score"] >= 0.5) == ("grumblex" in (row["text"] or "").lower())
    corpus.assert_clashing_columns_kept(scored)


def test_builtin_labeling_functions_work_without_labels(spark):
    rng = random.Random(16)
    toxic_phrases = [
        "stupid loser",
        "pathetic scum",
        "idiot, shut up",
        "disgusting moron",
    ]
    rows = [
        (n, corpus.generate_text(rng, 20) + f" {rng.choice(toxic_phrases)}" * (n < 40))
        for n in range(300)
    ]
    documents_df = corpus.documents(spark, rows)

    clean_df = train_toxicity(
        documents_df, create_df(spark, LABELS_SCHEMA, [])
    ).keep_clean(documents_df)

    assert sorted(map(tuple, clean_df.collect())) == rows[40:]


def test_held_out_predictions_meet_recall_and_false_positive_targets(spark, data_dir):
    source_dir = data_dir / "sf0.01"
    labels = pq.read_table(source_dir / "labels.parquet").to_pylist()

    scores = {
        row.doc_id: row
        for row in jobs.toxicity_scores(spark, str(source_dir)).collect()
    }

    assert all(
        row.held_out == (zlib.crc32(b"%d" % n) % 5 == 0) for n, row in scores.items()
    )
    held_out = [label for label in labels if scores[label["doc_id"]].held_out]
    confusion_matrix = Counter(
        (label["toxic"], scores[label["doc_id"]].predicted) for label in held_out
    )
    assert confusion_matrix[1, 1] >= 2 * confusion_matrix[1, 0]
    assert confusion_matrix[0, 1] <= 0.02 * confusion_matrix[0, 0]


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["empty", "null"])
def test_model_trained_on_empty_corpus_predicts_non_toxic(spark, rows):
    model = train_toxicity(
        corpus.documents(spark, rows), create_df(spark, LABELS_SCHEMA, [(1, 0)])
    )

    assert model.score(corpus.documents(spark, [(1, "hello")])).first().score < 0.5
