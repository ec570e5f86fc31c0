"""Jobs that run each operator on a full corpus table with its production settings.

The corpus directory contains ``documents.parquet`` (doc_id, text, source), ``embeddings.parquet``
(vec_id, embedding, label) and ``labels.parquet`` (doc_id, toxic). Long outputs are reported as
SHA-256 digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dishledger.llm import token_counts
from dishledger.llm.approximation_search import build_approximation_file, to_fixed_point
from dishledger.llm.collision_dedup import CollisionSearch, find_near_duplicate_vectors
from dishledger.llm.curriculum import Curriculum, plan_curriculum, assign_round_robin
from dishledger.llm.identifiers import PATTERNS
from dishledger.llm.line_dedup import remove_repeated_lines
from dishledger.llm.pieces import encode_pieces
from dishledger.llm.rows import text_or_empty
from dishledger.llm.sanitize import TERM, sanitize
from dishledger.llm.simhash import simhash_groups
from dishledger.llm.suffix_dedup import remove_repeated_strings
from dishledger.llm.toxicity import ToxicityModel, train_toxicity
from dishledger.storage.folder import Folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 1024
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
TOXICITY_THRESHOLD = 0.5

# Source weights at the start, middle and end of training. Their means are 3, 1 and 2, and the mix
# shifts from the higher-weighted sources to the lower-weighted ones over time.
SOURCE_SCHEDULES = ((4, 3, 2), (0.5, 1, 1.5), (1.5, 2, 2.5))

_BYTES_PER_TASK = 1 << 20
_ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a corpus table, repartitioning it across cores if it is too small for Spark to split."""
    path = f"{corpus_dir}/{name}.parquet"
    df = spark.read.parquet(path)
    n_cores = spark.sparkContext.defaultParallelism
    n_files, n_bytes = Folder(spark, path).size_if_fewer_files_than(n_cores) or (
        n_cores,
        0,
    )
    n_tasks = min(n_cores, n_bytes // _BYTES_PER_TASK)
    return (
        df.repartition(n_tasks)
        if n_files < n_tasks and n_bytes < _ROW_GROUP_BYTES
        else df
    )


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return read_table(spark, corpus_dir, "documents").select("doc_id", "text")


def held_out() -> Column:
    """Return a predicate for the 20% holdout set, whose labels are never used for training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def toxicity_model(documents: DataFrame, corpus_dir: str) -> ToxicityModel:
    """Train a toxicity model on ``documents`` and the corpus labels, excluding the holdout set."""
    labels = read_table(documents.sparkSession, corpus_dir, "labels")
    return train_toxicity(documents, labels.filter(~held_out()))


def training_curriculum(documents: DataFrame) -> Curriculum:
    """Plan a training mix of 150% of the input word count, using each document at most twice."""
    return plan_curriculum(
        documents, assign_round_robin(*SOURCE_SCHEDULES), share=1.5, max_epochs=2
    )


def personal_data(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's PII spans (identifiers and sensitive terms) and sanitized text."""

    def spans_of_kind(kind: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == kind)

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    identifiers = F.filter("spans", lambda span: span["kind"] != TERM)
    return sanitize(_texts(spark, corpus_dir)).select(
        "doc_id",
        *(
            F.size(spans_of_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        F.sha2(format_spans(identifiers), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        "sanitized",
    )


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's sampled word count and first position in the training mix."""
    documents = read_table(spark, corpus_dir, "documents").select(
        "doc_id", "text", "source"
    )
    summary = training_curriculum(documents).summary()
    return summary.withColumn("first_position", F.get("positions", 0)).drop("positions")


def document_token_counts(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes, tokens and characters that fit in the context window."""
    tokenizer_path = tokenizer_file(BYTE_TOKENIZER, tokenizer_dir)
    return token_counts.with_prefix_counts(
        _texts(spark, corpus_dir), tokenizer_path
    ).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        token_counts.total_tokens().alias("n_tokens"),
        (token_counts.total_tokens() > CONTEXT_TOKENS).alias("over_limit"),
        token_counts.max_prefix_length(CONTEXT_TOKENS).alias("n_chars_within_limit"),
    )


def nearest_vectors(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find the top 10 neighbours by fixed-point inner product for every 100th vector id."""
    embeddings = read_table(spark, corpus_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", to_fixed_point(F.col("embedding"), 1024).alias("vector")
    )
    return build_approximation_file(vectors).neighbours(
        F.col("vec_id") % 100 == 0, k=10
    )


def near_duplicate_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group near-duplicate vectors within each label at a cosine similarity threshold of 0.98."""
    embeddings = read_table(spark, corpus_dir, "embeddings").select(
        "vec_id", "embedding", "label"
    )
    groups = find_near_duplicate_vectors(embeddings, CollisionSearch(threshold=0.98))
    return groups.select("vec_id", "n_links", "component_id", "kept")


def repeated_lines(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Deduplicate three-line passages across the corpus, keeping the first occurrence."""
    deduplicated = remove_repeated_lines(_texts(spark, corpus_dir), window=3)
    return deduplicated.select("doc_id", "n_lines", "n_removed_lines", "text")


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted class and holdout flag."""
    documents = _texts(spark, corpus_dir)
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored = toxicity_model(documents, corpus_dir).score(documents)
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted)


def repeated_strings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Measure how much of each document is covered by duplicated 200-byte substrings."""
    return remove_repeated_strings(_texts(spark, corpus_dir), length=200).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def piece_round_trip(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's SentencePiece ids and of the text they decode to."""
    model_path = tokenizer_file(PIECE_MODEL, tokenizer_dir)
    return encode_pieces(_texts(spark, corpus_dir), model_path, decoded=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's SimHash and near-duplicate group."""
    return simhash_groups(_texts(spark, corpus_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE)
