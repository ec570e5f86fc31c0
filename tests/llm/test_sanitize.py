"""PII sanitization tests. All addresses, numbers and names are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from itertools import chain, product

import pyarrow.parquet as pq

from dishledger.llm import jobs
from dishledger.llm.sanitize import sanitize
from tests.llm import corpus

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def is_valid(kind: str, value: str) -> bool:
    digits = [int(char) for char in value if char.isdigit()]
    luhn_sum = sum(
        sum(divmod(digit << n % 2, 10)) for n, digit in enumerate(reversed(digits))
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def find_pii_spans(text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]


def test_pii_spans_in_random_and_edge_case_rows_match_reference_patterns(spark):
    rng = random.Random(9)
    fragments = (
        *(
            "a@b.c",
            "_d@e.f",
            "@",
            ".",
            " ",
            "-",
            "+",
            "x",
            "😀",
            "\n",
            "7",
            "256",
            "(0)",
        ),
        *("10.0.0.1", "000000000001.2.3.4", "4111 1111 1111 1111", "+1 (555) 010-0199"),
    )
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(1, 8)))) for n in range(400)
    ]
    rows += [*corpus.EDGE_CASE_ROWS, (None, "a@b.c"), (None, "a@b.c")]

    sanitized_df = sanitize(corpus.with_clashing_columns(corpus.documents(spark, rows)))
    result = corpus.collect_records(sanitized_df)

    assert "Python" not in corpus.get_executed_plan(sanitized_df)
    assert corpus.count_by_columns(result, "doc_id", "text") == Counter(rows)
    for row in result:
        spans = [(span["kind"], span["start"], span["end"]) for span in row["spans"]]
        assert [span for span in spans if span[0] != "term"] == find_pii_spans(
            row["text"]
        )
        if all(span["replacement"].startswith("[") for span in row["spans"]):
            masked_positions = {
                pos for _, start, end in spans for pos in range(start, end)
            }
            unmasked_text = "".join(
                c
                for pos, c in enumerate(row["text"] or "")
                if pos not in masked_positions
            )
            assert re.sub(r"\[[A-Z]+\]", "", row["sanitized"]) == unmasked_text
    corpus.assert_clashing_columns_kept(result)


def test_identifying_terms_are_generalised_or_removed(spark, like_a_cluster):
    entity_rows = [
        (n, f"the Quixby of Marlow note{n}x: q@example.org, says quixby")
        for n in range(3)
    ]
    distant_term_row = (3, "q@example.org" + " the" * 10 + " far")
    background_rows = [
        (n, "the market of the town, says far note") for n in range(10, 200)
    ]

    df = corpus.documents(spark, [*entity_rows, distant_term_row, *background_rows])
    result = {row.doc_id: row for row in sanitize(df).collect()}

    assert (
        result[0].sanitized == "the [REMOVED] of mar* note0x: [EMAIL], says [REMOVED]"
    )
    assert [span.kind for span in result[0].spans] == ["email", "term", "term", "term"]
    assert result[3].sanitized == "[EMAIL]" + " the" * 10 + " far"
    assert all(
        result[n].spans == [] and result[n].sanitized == text
        for n, text in background_rows
    )


def sanitize_in_corpus(spark, texts: list[str]) -> list[str]:
    rows = list(
        enumerate([*texts, *["dear the market, says mail at example org"] * 300])
    )
    result = {
        row.doc_id: row for row in sanitize(corpus.documents(spark, rows)).collect()
    }
    return [result[n].sanitized for n in range(len(texts))]


def test_terms_are_counted_and_masked_at_any_distance(spark, like_a_cluster):
    padding = " the" * 500
    always_far = [f"Dear Quixby{padding} q@example.org 10.0.0.1"] * 4
    mostly_close = [
        *["Dear Marlow m@example.org"] * 5,
        f"Dear Marlow{padding} m@example.org",
    ]

    assert sanitize_in_corpus(spark, [*always_far, *mostly_close, "Dear Marlow"]) == [
        *[f"Dear [REMOVED]{padding} [EMAIL] [IP]"] * 4,
        *["Dear mar* [EMAIL]"] * 5,
        f"Dear mar*{padding} [EMAIL]",
        "Dear Marlow",
    ]


def test_name_inside_email_address_counts_as_cooccurrence(spark):
    texts = [*["Dear Quixby, quixby@example.org"] * 3, *["mail quixby@example.org"] * 9]

    assert sanitize_in_corpus(spark, texts)[0] == "Dear [REMOVED], [EMAIL]"


def test_masks_entity_found_in_only_two_documents(spark):
    texts = ["Dear Quixby, q@example.org says hello", "the Quixby mail: q@example.org"]

    assert sanitize_in_corpus(spark, texts) == [
        "Dear [REMOVED], [EMAIL] says hello",
        "the [REMOVED] mail: [EMAIL]",
    ]


def test_masked_terms_match_brute_force_pair_scoring(spark, like_a_cluster):
    rng = random.Random(4)
    terms = [{f"t{int(rng.paretovariate(0.4))}" for _ in range(6)} for _ in range(1500)]
    addresses = [f"user{n}@example.org" for n in range(400)]
    entities = [
        set(rng.sample(addresses, rng.choice([0, 0, 0, 0, 1, 3]))) for _ in terms
    ]
    term_counts, entity_counts = (Counter(chain(*sets)) for sets in (terms, entities))
    cooccurrences = Counter(chain(*map(product, entities, terms)))

    def is_identifying(entity: str, term: str) -> bool:
        prior = entity_counts[entity] / len(terms)
        return (cooccurrences[entity, term] + prior) / (
            term_counts[term] + 1
        ) > prior**0.1

    expected = [
        {t for e, t in product(*pair) if is_identifying(e, t)}
        for pair in zip(entities, terms)
    ]
    rows = [(n, " ".join(sorted(terms[n] | entities[n]))) for n in range(len(terms))]
    result = sorted(
        sanitize(corpus.documents(spark, rows)).collect(), key=lambda row: row.doc_id
    )

    masked = [
        {row.text[s.start : s.end] for s in row.spans if s.kind == "term"}
        for row in result
    ]
    assert masked == expected
    assert any(entity_counts[e] == 1 and is_identifying(e, t) for e, t in cooccurrences)


def test_handles_long_character_runs_and_many_matches(spark):
    rows = [
        (1, "a" * 300_000 + " x@y.z"),
        (2, "1" * 300_000),
        (3, "x@y" + ".z" * 50_000),
    ]
    rows.append((4, "é 10.0.0.1, " * 3000))

    result = {
        row.doc_id: row for row in sanitize(corpus.documents(spark, rows)).collect()
    }

    assert result[1].sanitized == "a" * 300_000 + " [EMAIL]"
    assert result[2].spans == []
    assert result[3].sanitized == "[EMAIL]"
    assert result[4].sanitized == "é [IP], " * 3000


def test_empty_input_returns_no_rows(spark):
    assert sanitize(corpus.documents(spark, [])).collect() == []


def test_job_reports_counts_and_digests(spark, data_dir):
    corpus_dir = data_dir / "sf0.001"
    documents = pq.read_table(corpus_dir / "documents.parquet").to_pylist()

    result = {
        row.doc_id: row for row in jobs.personal_data(spark, str(corpus_dir)).collect()
    }

    assert len(result) == len(documents)
    for document in documents:
        row, spans = result[document["doc_id"]], find_pii_spans(document["text"])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS
        ]
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row.spans.startswith(serialized_spans)
