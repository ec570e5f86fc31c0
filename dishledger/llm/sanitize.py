"""Masking personal data, and the terms that would give it away, with built-in functions only.

After Sánchez and Batet, "C-sanitized: a privacy model for document redaction and sanitization",
2016. Every identifier in the corpus is a protected entity c with the information -log p(c). A term
t discloses log p(c | t) / p(c) of it, where p(c | t) is the share of the documents with t that also
hold c, at any distance. A term that discloses too much is generalised to its first letters, or
removed if even those disclose too much.

The share is smoothed with one imagined document more, which holds c with the probability p(c). A
term that is only ever seen with c thus gets about 1/2 from one document, 2/3 from two, and so on:
thin evidence counts for less, but no entity is too rare to be protected.

All documents are counted, and only those with an identifier are shuffled. An entity is paired with
every distinct term of its documents, unless their two document counts already prove the term
harmless. Entities that occur in the very same documents, as those of an address list do, are scored
as one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dishledger.llm.identifiers import entity, find_identifiers, find_matches
from dishledger.llm.rows import (
    dropping_shuffle_files,
    hint_large_side,
    pack,
    unpack,
    wide_hash,
)
from dishledger.llm.spans import slice_by_span, prefix_scan, span, bind_once
from dishledger.operators.frames import evaluate_once
from dishledger.storage.scratch import materialize

TERM = "term"
REMOVED = "[REMOVED]"
STEM_LETTERS = 3

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def sanitize(documents: DataFrame, max_disclosure: float = 0.9) -> DataFrame:
    """Add ``spans`` of personal data and revealing terms, and the ``sanitized`` text.

    A span has a ``kind``, a ``start`` and exclusive ``end`` in code points, and a ``replacement``.
    Identifiers come first, by kind and start, then the spans of kind ``term``. A term is revealing
    if it discloses more than the share ``max_disclosure`` of an entity's information, however few
    documents hold the entity. It is then masked throughout all of them. Documents without
    identifiers stay as they are.

    A null text is empty. Every row counts as a document and gets its own result, repeated rows
    and null ids included. An entity that is in every document has no information to disclose.
    Long texts are searched whole, an empty table stays empty, and input columns named like the two
    results are replaced.
    """
    text = F.coalesce(F.col("row")["text"], F.lit(""))
    scanned = evaluate_once(
        pack(documents), find_identifiers(text).alias("identifiers")
    )
    has_identifiers = F.size("identifiers") > 0
    with dropping_shuffle_files(documents.sparkSession):
        marked = materialize(
            scanned.filter(has_identifiers).withColumn(
                "document", F.monotonically_increasing_id()
            )
        )
        texts = pack(documents).select(text.alias("text"))
        prior = F.col("with_entity") / max(texts.count(), 1)

        def reveals(together: Column) -> Column:
            posterior = (together + prior) / (F.col("with_form") + 1)
            return F.log2(posterior / prior) > max_disclosure * -F.log2(prior)

        # Two things can't share more documents than the rarer of them is in.
        at_most = F.least("with_entity", "with_form")
        forms = _get_document_forms(
            marked.select("document", text.alias("text")), texts
        )
        pairs = forms.join(hint_large_side(_get_document_entities(marked)), "document")
        candidates = materialize(pairs.filter(reveals(at_most)))
        revealing = materialize(
            candidates.groupBy("entity", "form", "with_entity", "with_form")
            .agg(F.count("*").alias("together"))
            .filter(reveals(F.col("together")))
            .select("entity", "form")
        )
        masks = hint_large_side(
            materialize(_build_replacements(candidates, hint_large_side(revealing)))
        )

    identifier_spans = F.transform(
        "identifiers",
        lambda each: _with_replacement(each, F.format_string("[%S]", each["kind"])),
    )
    term_spans = F.when(F.col("replacements").isNull(), F.array()).otherwise(
        _term_spans(_tokenize(text, F.col("identifiers")), F.col("replacements"))
    )
    found = evaluate_once(
        marked.join(masks, "document", "left"),
        F.concat(identifier_spans, term_spans).alias("spans"),
    )
    changed = unpack(
        found, spans=F.col("spans"), sanitized=_replace_spans(text, F.col("spans"))
    )
    untouched = unpack(
        scanned.filter(~has_identifiers), spans=identifier_spans, sanitized=text
    )
    return changed.union(untouched)


def _tokenize(text: Column, identifiers: Column) -> Column:
    """A text's identifiers, and the terms that don't lie inside one, in reading order."""

    def uncovered(ordered: Column) -> Column:
        ends = F.transform(
            ordered, lambda each: F.when(each["kind"] != TERM, each["end"])
        )

        def visible(token: Column, covered_to: Column) -> Column:
            hidden = (token["kind"] == TERM) & (token["end"] <= covered_to)
            return F.when(hidden, F.lit(None)).otherwise(token)

        return F.array_compact(
            F.zip_with(ordered, prefix_scan(ends, F.greatest), visible)
        )

    def keyed(token: Column) -> Column:
        return F.struct(token["start"], token["kind"] == TERM, token.alias("token"))

    both = F.concat(identifiers, find_matches(text, _TERM_PATTERN, TERM))
    return bind_once(F.sort_array(F.transform(both, keyed))["token"], uncovered)


def _get_document_entities(marked: DataFrame) -> DataFrame:
    """Each ``document`` and distinct ``entity`` in it, and the documents ``with_entity``.

    An entity goes by a 128-bit hash of its set of documents, which is all that its scores rest on.
    """
    entities = F.array_distinct(F.transform("identifiers", entity))
    held = marked.select("document", F.explode(entities).alias("name"))
    halves = [
        F.bit_xor(wide_hash("document")[half]).alias(half) for half in ("high", "low")
    ]
    counts = held.groupBy("name").agg(
        F.struct(*halves).alias("entity"), F.count("*").alias("with_entity")
    )
    return materialize(
        held.join(hint_large_side(materialize(counts)), "name").drop("name").distinct()
    )


def _stem_term(term: Column) -> Column:
    """The stem that stands for all terms that begin alike; null for a term that is too short."""
    return F.when(
        F.length(term) > STEM_LETTERS,
        F.concat(term.substr(1, STEM_LETTERS), F.lit("*")),
    )


def _get_document_forms(marked: DataFrame, texts: DataFrame) -> DataFrame:
    """Each ``document`` and distinct term or stem (``form``) in it, and the texts ``with_form``."""

    def with_stems(terms: Column) -> Column:
        return F.array_union(terms, F.array_compact(F.transform(terms, _stem_term)))

    spellings = F.array_distinct(F.regexp_extract_all("text", F.lit(_TERM_PATTERN), 0))
    forms = bind_once(F.transform(spellings, lambda term: F.lower(term)), with_stems)
    form = F.explode(forms).alias("form")
    counts = texts.select(form).groupBy("form").agg(F.count("*").alias("with_form"))
    return materialize(
        marked.select("document", form).join(
            hint_large_side(materialize(counts)), "form"
        )
    )


def _build_replacements(candidates: DataFrame, revealing: DataFrame) -> DataFrame:
    """Per ``document``, a map from its revealing terms to what replaces them.

    A stem stands in only where it reveals none of the document's entities.
    """
    is_stem = F.col("form").eqNullSafe(F.col("stem"))
    safe_stem = F.when(~F.bool_or(is_stem), F.col("stem"))
    entries = F.collect_list(F.struct(TERM, "replacement"))
    return (
        candidates.join(revealing, ["entity", "form"], "left_semi")
        .withColumn("stem", _stem_term(F.col("form")))
        .groupBy("document", "stem")
        .agg(
            F.collect_set(F.when(~is_stem, F.col("form"))).alias("terms"),
            F.coalesce(safe_stem, F.lit(REMOVED)).alias("replacement"),
        )
        .select("document", F.explode("terms").alias(TERM), "replacement")
        .groupBy("document")
        .agg(F.map_from_entries(entries).alias("replacements"))
    )


def _with_replacement(token: Column, replacement: Column) -> Column:
    fields = [token[name].alias(name) for name in ("kind", "start", "end")]
    return F.struct(*fields, replacement.alias("replacement"))


def _term_spans(tokens: Column, replacements: Column) -> Column:
    def masked(term: Column) -> Column:
        return _with_replacement(
            term, F.try_element_at(replacements, F.lower(term["value"]))
        )

    spans = F.transform(F.filter(tokens, lambda token: token["kind"] == TERM), masked)
    return F.filter(spans, lambda each: each["replacement"].isNotNull())


def _replace_spans(text: Column, spans: Column) -> Column:
    """The text with each span replaced. A span inside another one leaves no trace of its own."""

    def keyed(each: Column) -> Column:
        return F.struct(each["start"], -each["end"], each.alias("span"))

    def prepared(ordered: Column) -> Column:
        reach = prefix_scan(ordered["end"], F.greatest).alias("reach")
        return F.struct(
            ordered.alias("spans"), reach, F.split(text, "").alias("characters")
        )

    def spliced(parts: Column) -> Column:
        def kept_before(i: Column, end: Column) -> Column:
            start = F.coalesce(F.get(parts["reach"], i - 1), F.lit(0))
            return F.array_join(
                slice_by_span(parts["characters"], span(F.least(start, end), end)), ""
            )

        def piece(each: Column, i: Column) -> Column:
            extends = each["end"] > F.coalesce(F.get(parts["reach"], i - 1), F.lit(0))
            replacement = F.when(extends, each["replacement"])
            return F.concat_ws("", kept_before(i, each["start"]), replacement)

        rest = kept_before(F.size(parts["spans"]), F.size(parts["characters"]))
        return F.concat_ws("", F.transform(parts["spans"], piece), rest)

    return bind_once(
        bind_once(F.sort_array(F.transform(spans, keyed))["span"], prepared), spliced
    )
