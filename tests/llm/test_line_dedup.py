from __future__ import annotations

import random
from collections import Counter

from dishledger.llm import jobs
from dishledger.llm.line_dedup import remove_repeated_lines
from tests.helpers import assert_same_rows
from tests.llm import corpus


def brute_force_dedup(rows: list[tuple]) -> dict:
    seen, deduplicated = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        lines, duplicate_indices = (text or "").split("\n"), set()
        for start in range(len(lines) - 2):
            window = tuple(lines[start : start + 3])
            if window in seen and "".join(window).strip():
                duplicate_indices |= {start, start + 1, start + 2}
            seen.add(window)
        retained_lines = [
            line for index, line in enumerate(lines) if index not in duplicate_indices
        ]
        deduplicated[doc_id, text] = (
            text and "\n".join(retained_lines),
            len(duplicate_indices),
        )
    return deduplicated


def test_merges_overlapping_windows_and_keeps_first_occurrence(spark):
    rows = [
        (2, "x\na\nb\nc\nd\ny\na\nb\nc"),
        (1, "a\nb\nc\nd"),
        (3, "a\nb"),
        (None, "b\nc\nd"),
    ]

    result = remove_repeated_lines(corpus.documents(spark, rows))

    assert "Python" not in corpus.get_executed_plan(result)
    assert {row.doc_id: (row.text, row.removed_lines) for row in result.collect()} == {
        1: ("a\nb\nc\nd", []),
        2: ("x\ny", [(1, 5), (6, 9)]),
        3: ("a\nb", []),
        None: ("", [(0, 3)]),
    }


def test_random_edge_case_duplicate_and_long_rows_match_brute_force(
    spark, like_a_cluster
):
    rng = random.Random(1)
    lines = ["a", "b", "c", "é", "", " ", "a\r"]
    rows = [
        (n, "\n".join(rng.choices(lines, k=rng.randint(1, 12)))) for n in range(150)
    ]
    long_text = "\n".join(str(number % 30_000) for number in range(50_000))
    rows += [
        *corpus.EDGE_CASE_ROWS,
        (500, long_text),
        *[(501, "p\nq\nr")] * 2,
        rows[100],
    ]

    df = corpus.with_clashing_columns(corpus.documents(spark, rows))
    result = corpus.collect_records(remove_repeated_lines(df))

    deduplicated = brute_force_dedup(rows)
    expected = Counter((row[0], *deduplicated[row]) for row in rows)
    assert (
        corpus.count_by_columns(result, "doc_id", "text", "n_removed_lines") == expected
    )
    corpus.assert_clashing_columns_kept(result)


def test_keeps_shared_boilerplate_only_in_first_document(spark, like_a_cluster):
    rows = [(n, f"own {n}\nhome\nabout\ncontact") for n in range(3000)]

    result = corpus.collect_records(
        remove_repeated_lines(corpus.documents(spark, rows))
    )

    expected = [rows[0], *((n, f"own {n}") for n in range(1, 3000))]
    assert corpus.count_by_columns(result, "doc_id", "text") == Counter(expected)


def test_supports_selecting_a_subset_of_columns(spark):
    df = corpus.with_clashing_columns(corpus.documents(spark, [(1, "a\na\na\na")]))

    result = remove_repeated_lines(df).select("doc_id", "text", "node", "owner")

    assert result.collect() == [(1, "a", "my node", "my owner")]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(corpus.documents(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, data_dir):
    corpus_dir = data_dir / "sf0.01"
    result = jobs.repeated_lines(spark, str(corpus_dir)).toArrow()

    assert_same_rows(result, corpus.run_reference_sql("repeated_lines", corpus_dir))
