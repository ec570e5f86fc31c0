from __future__ import annotations

import random
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from dishledger.llm import jobs
from dishledger.storage.scratch import get_application_folder, materialize
from tests.helpers import create_df
from tests.llm import corpus

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, toxic int"


def test_each_stage_transforms_previous_stage_output(spark, tmp_path, like_a_cluster):
    rng = random.Random(17)
    texts = {n: corpus.generate_text(rng, 60) for n in range(80)}
    # The insults are synthetic test data for the toxicity filter.
    texts |= {n: f"{texts[n]} you stupid loser" for n in range(10)}
    texts |= {n: f"{texts[n]}\nhome\nabout\ncontact" for n in (20, 21)}
    texts[31] = texts[30].replace(" ", "  ")
    rows = [(n, text, None, f"s{n % 2}", len(text)) for n, text in texts.items()]
    rows += [(*row, None, None, None) for row in corpus.EDGE_CASE_ROWS]
    labels_df = create_df(spark, LABELS_SCHEMA, [(n, int(n < 10)) for n in texts])
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))

    docs_df = corpus.with_clashing_columns(create_df(spark, DOCUMENTS_SCHEMA, rows))
    outputs = {}
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        files = sorted(docs_df.inputFiles())
        outputs[name] = [
            row for file in files for row in pq.read_table(file).to_pylist()
        ]

    ids = {
        name: [row["doc_id"] for row in stage_rows]
        for name, stage_rows in outputs.items()
    }
    deduplicated = {
        row["doc_id"]: (row["text"], row["n_chars"]) for row in outputs["line_dedup"]
    }
    reference = SentencePieceProcessor(model_file=jobs.tokenizer_file(jobs.PIECE_MODEL))
    assert set(texts) - set(ids["toxicity"]) == set(range(10))
    assert deduplicated[20] == (texts[20], len(texts[20]))
    assert deduplicated[21] == (first_line := texts[21].split("\n")[0], len(first_line))
    assert set(ids["line_dedup"]) - set(ids["simhash_dedup"]) == {31, 9002, 9003}
    assert set(ids["mixing"]) <= set(ids["simhash_dedup"])
    assert len(ids["mixing"]) > 1.3 * len(ids["simhash_dedup"])
    sorted_rows = sorted(
        outputs["sentencepiece"], key=lambda row: [*row["training_order"].values()]
    )
    assert [row["ids"] for row in sorted_rows] == [
        reference.encode(r["text"]) for r in outputs["mixing"]
    ]
    assert all(row["round_trips"] for row in outputs["sentencepiece"])


def test_handles_empty_corpus_and_cleans_up_intermediate_files(spark, tmp_path):
    create_df(spark, DOCUMENTS_SCHEMA, []).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    create_df(spark, LABELS_SCHEMA, []).write.parquet(str(tmp_path / "labels.parquet"))
    scratch_root = Path(urlparse(get_application_folder(spark)).path).parent
    existing_files = set(scratch_root.rglob("*.parquet"))

    result = corpus_pipeline.run(spark, str(tmp_path))

    assert result.collect() == []
    new_files = set(scratch_root.rglob("*.parquet")) - existing_files
    assert new_files == {Path(urlparse(file).path) for file in result.inputFiles()}
