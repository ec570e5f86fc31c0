"""Preprocess raw documents into token IDs with a training order.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Each stage consumes the full output of the previous stage, which is first written to the shared
checkpoint folder. Every stage except the last preserves the document columns.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dishledger.llm import jobs
from dishledger.llm.line_dedup import without_repeated_lines
from dishledger.llm.pieces import encode_pieces
from dishledger.llm.rows import dropping_shuffle_files
from dishledger.llm.simhash import drop_near_duplicates
from dishledger.session import build_session
from dishledger.storage.folder import Folder
from dishledger.storage.scratch import get_application_folder, scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the toxicity classifier on the documents and filter out the toxic ones."""
    return jobs.toxicity_model(docs, sf_dir).keep_clean(docs, jobs.TOXICITY_THRESHOLD)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove three-line spans seen in earlier documents and recompute ``n_chars`` if present."""
    deduped_df = without_repeated_lines(docs, window=3)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the first document of each SimHash cluster."""
    return drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_BIT_DISTANCE)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the data mixture in training order. A document sampled twice has two rows."""
    return jobs.training_curriculum(docs).documents()


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row with SentencePiece and flag whether the IDs round-trip to its text.

    The mixture is stored in training order across numbered part files, but Spark does not
    guarantee read order. Sort by ``training_order`` to restore it.
    """
    file_number = F.regexp_extract(F.input_file_name(), r"part-(\d+)[^/]*$", 1)
    sort_key = F.struct(
        file_number.try_cast("long").alias("file"),
        F.input_file_block_start().alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )
    indexed_df = docs.select(
        "doc_id", "source", "text", sort_key.alias("training_order")
    )
    return encode_pieces(
        indexed_df, jobs.tokenizer_file(jobs.PIECE_MODEL), decoded=True
    ).select(
        *("doc_id", "source", "training_order", "ids"),
        F.size("ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trips"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in the corpus folder ``sf_dir``.

    Once a stage's output is written, its temporary files and the previous checkpoint are deleted,
    so the shared folder holds at most two copies of the corpus.
    """
    docs = jobs.read_table(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        folder = Folder(spark, get_application_folder(spark)).make_temporary(name)
        with scratch_scope(spark), dropping_shuffle_files(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(f"{folder.path}/rows")
        if previous_folder:
            previous_folder.remove()
        docs = spark.read.schema(result.schema).parquet(f"{folder.path}/rows")
        previous_folder = folder
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the token ids")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.corpus).write.parquet(
        arguments.output
    )
