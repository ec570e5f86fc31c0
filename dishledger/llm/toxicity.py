"""Toxicity scoring with weak supervision.

Based on Ratner et al., "Data programming: creating large training sets, quickly", 2016:

1. Thirteen labelling functions (``voters``) vote on each document: hand-written lexicons and
   patterns, words and stems mined from a labelled sample (to cover languages without a
   hand-written lexicon), and bursts of either.
2. A generative label model estimates their accuracies and correlations from all votes.
3. A logistic regression is trained on all documents, using the posteriors as soft labels.

Only the sample's text is shuffled. Documents with identical cues are aggregated into counts.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dishledger.llm.cues import HEURISTIC_CUES, LEXICONS, PATTERNS
from dishledger.llm.label_model import LabelModel, fit_label_model
from dishledger.llm.lexicon import extract_text_cues, mine_lexicon
from dishledger.llm.rows import dropping_shuffle_files, pack, unpack
from dishledger.storage.scratch import (
    materialize,
    materialize_with_count,
    make_scratch_path,
    scratch_scope,
)

MAX_LABELLED_ROWS = 50_000

_REG_PARAM = 0.1
_TRAINING_ROWS_PER_TASK = 200_000


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier. ``voters`` maps each labelling function to the cues that trigger it."""

    vocabulary: Sequence[str]
    voters: Mapping[str, Sequence[int]]
    label_model: LabelModel
    weights: Sequence[float]
    intercept: float

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``score``, the probability that a document is toxic, based only on its text.

        Null and empty texts score the same as any text without cues. Long texts are not truncated,
        and identical texts get identical scores. Empty input produces empty output, and an
        existing ``score`` column is overwritten.
        """
        return unpack(self._scored(documents), score=F.col("score"))

    def keep_clean(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged."""
        return unpack(self._scored(documents).filter(F.col("score") < threshold))

    def _scored(self, documents: DataFrame) -> DataFrame:
        weights = _array_literal(self.weights, "array<double>")
        features = _feature_indices(self.voters, _cue_count(self.vocabulary))
        logit = F.aggregate(
            features, F.lit(self.intercept), lambda acc, idx: acc + weights[idx]
        )
        packed_df = pack(
            documents, cues=extract_text_cues(documents.sparkSession, self.vocabulary)
        )
        return packed_df.withColumn("score", 1 / (1 + F.exp(-logit)))


def train_toxicity(
    documents: DataFrame, labels: DataFrame, max_labelled_rows: int = MAX_LABELLED_ROWS
) -> ToxicityModel:
    """Train a model on all ``documents``, using ``labels`` with ``doc_id`` and ``toxic`` (0 or 1).

    At most ``max_labelled_rows`` labels are sampled by id hash. They are used to mine the lexicons
    and anchor the label model's classes; the classifier is never trained on them directly.

    Labels with a null id or value are ignored, and an id with conflicting labels counts as toxic.
    Texts are deduplicated for mining. Without labels, only the hand-written labelling functions
    apply. Without documents, the model classifies every text as non-toxic. Other columns in
    either DataFrame are ignored.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", "text")
    with scratch_scope(spark), dropping_shuffle_files(spark):
        sampled_labels = F.broadcast(
            materialize(_sample_labels(labels, max_labelled_rows))
        )
        mined_terms = mine_lexicon(texts.join(sampled_labels, "doc_id"))
        vocabulary = list(
            dict.fromkeys([*mined_terms, *" ".join(LEXICONS.values()).split()])
        )
        cues_df = texts.select(
            "doc_id", extract_text_cues(spark, vocabulary).alias("cues")
        )
        cue_profiles, row_count = materialize_with_count(
            cues_df.join(sampled_labels, "doc_id", "left")
            .groupBy("cues", "toxic")
            .agg(F.count("*").alias("documents"))
        )
        voters = _build_voters(vocabulary, mined_terms)
        label_model, weakly_labelled_df = _infer_soft_labels(cue_profiles, voters)
        features = _feature_indices(voters, _cue_count(vocabulary))
        num_features = _cue_count(vocabulary) + len(voters)
        model_params = (
            _fit_classifier(weakly_labelled_df, features, num_features, row_count)
            if row_count
            else ([0.0] * num_features, -1.0)
        )
    return ToxicityModel(vocabulary, voters, label_model, *model_params)


def _array_literal(values: Sequence, data_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(list(values))), data_type)


def _cue_count(vocabulary: Sequence[str]) -> int:
    return len(vocabulary) + len(HEURISTIC_CUES)


def _compute_votes(voters: Mapping[str, Sequence[int]]) -> Column:
    triggers = _array_literal(voters.values(), "array<array<int>>")
    return F.transform(
        triggers, lambda cues: F.arrays_overlap("cues", cues).cast("int")
    )


def _feature_indices(voters: Mapping[str, Sequence[int]], cue_count: int) -> Column:
    """Return a row's cue indices, then its triggered voters' indices offset by ``cue_count``."""
    voter_indices = F.transform(
        _compute_votes(voters), lambda vote, idx: F.when(vote == 1, cue_count + idx)
    )
    return F.concat("cues", F.array_compact(voter_indices))


def _sample_labels(labels: DataFrame, max_rows: int) -> DataFrame:
    valid_df = (
        labels.select("doc_id", F.col("toxic").cast("int"))
        .dropna()
        .filter("toxic in (0, 1)")
    )
    deduplicated_df = valid_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    # Downsample first so that each task doesn't send ``max_rows`` rows to the global limit.
    hash_fraction = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 52)) / (1 << 52)
    sampled_df = deduplicated_df.filter(
        hash_fraction * deduplicated_df.count() <= 2 * max_rows
    )
    return sampled_df.orderBy(hash_fraction, "doc_id").limit(max_rows)


def _build_voters(
    vocabulary: Sequence[str], mined_terms: Sequence[str]
) -> dict[str, list[int]]:
    """Map each labelling function's name to the cue indices that trigger it."""
    lexicons = {
        "mined_words": [term for term in mined_terms if not term.endswith("*")],
        "mined_stems": [term for term in mined_terms if term.endswith("*")],
        **{name: words.split() for name, words in LEXICONS.items()},
    }
    voters = {name: [*map(vocabulary.index, terms)] for name, terms in lexicons.items()}
    return voters | {
        name: [idx] for idx, name in enumerate(HEURISTIC_CUES, start=len(vocabulary))
    }


def _infer_soft_labels(
    cue_profiles: DataFrame, voters: Mapping[str, Sequence[int]]
) -> tuple[LabelModel, DataFrame]:
    """Fit the label model and add a ``posterior`` column. Collects at most 2^13 vote patterns."""
    votes_df = cue_profiles.withColumn(
        "votes", F.array_join(_compute_votes(voters).cast("array<string>"), "")
    )
    vote_counts = (
        votes_df.groupBy("votes", "toxic")
        .agg(F.sum("documents").alias("documents"))
        .collect()
    )
    votes = np.array([list(row.votes) for row in vote_counts], int).reshape(
        -1, len(voters)
    )
    model = fit_label_model(
        votes,
        documents=np.array([row.documents for row in vote_counts], float),
        known=np.array([row.toxic for row in vote_counts], float),
        guess=votes[:, [name not in PATTERNS for name in voters]].any(axis=1),
    )
    posteriors = dict(
        zip([row.votes for row in vote_counts], model.posterior(votes).tolist())
    )
    lookup = F.from_json(F.lit(json.dumps(posteriors)), "map<string, double>")
    return model, votes_df.withColumn("posterior", lookup[F.col("votes")])


def _fit_classifier(
    labelled_df: DataFrame, features: Column, num_features: int, row_count: int
) -> tuple[list[float], float]:
    """Fit a logistic regression on soft labels, with one posterior-weighted example per class."""
    spark = labelled_df.sparkSession
    # Built-in functions can't create a sparse vector, so write its struct and read it as VectorUDT.
    sparse_vector = F.struct(
        F.lit(0).cast("tinyint").alias("type"),
        F.lit(num_features).alias("size"),
        features.alias("indices"),
        F.array_repeat(F.lit(1.0), F.size(features)).alias("values"),
    )
    stack_expr = "stack(2, 1D, documents * posterior, 0D, documents * (1 - posterior)) as (label, weight)"
    smoothed_df = labelled_df.withColumn(
        "posterior", F.expr("0.001 + 0.998 * posterior")
    )
    path = make_scratch_path(spark, "examples")
    examples = smoothed_df.select(sparse_vector.alias("features"), F.expr(stack_expr))
    examples.repartition(row_count // _TRAINING_ROWS_PER_TASK + 1).write.parquet(path)

    schema = StructType.fromDDL("label double, weight double").add(
        "features", VectorUDT()
    )
    reg_param = _REG_PARAM / labelled_df.agg(F.sum("documents")).first()[0]
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=reg_param,
        standardization=False,
        maxIter=50,
        tol=1e-5,
    )
    model = estimator.fit(spark.read.schema(schema).parquet(path))
    return model.coefficients.toArray().tolist(), model.intercept
