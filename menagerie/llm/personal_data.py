"""Detect and redact PII, along with the ordinary terms that could re-identify it after masking.

Protected entities are detected with regexes. A term's *disclosure* score for an entity is their pointwise mutual
information divided by the entity's information content, both estimated from corpus-wide document frequencies. It is 1
if the term only occurs near that entity, and 0 if they are independent. See Sánchez and Batet, "C-sanitized: a
privacy model for document redaction and sanitization" (2016).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode,
    flatten,
    forall,
    inline,
    isnotnull,
    least,
    length,
    lit,
    log,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    translate,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from menagerie.functions.binding import evaluate_once
from menagerie.llm.corpus import select_id_and_text, null_to_empty
from menagerie.operators.sets import join_lookup, semi_join, union_by_name
from menagerie.sources.workspace import materialize

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# The text hash distinguishes rows that have the same id but different text.
_DOCUMENT_KEY = ["doc_id", "text_hash"]
_SPANS_SCHEMA = "array<struct<kind:string,start:bigint,end:bigint,replacement:string,covered_to:bigint>>"


@dataclass(frozen=True)
class DisclosurePolicy:
    """Thresholds that determine when a term discloses an entity.

    A term co-occurs with an entity if it is within ``context_words`` of it. To filter out noise, a pair must co-occur
    in at least ``min_documents``. A term that scores at least ``generalise_from`` is a ``hint`` and is replaced by a
    placeholder for its class. One that scores at least ``remove_from`` is an ``alias`` and is removed.

    Words are split on whitespace, and the context extends across other entities. A list of entities without spaces is
    not treated as one word: the context spans ``context_words`` of its entries on each side.
    """

    context_words: int = 10
    min_documents: int = 2
    generalise_from: float = 0.85
    remove_from: float = 1.0


@dataclass(frozen=True)
class _Detector:
    kind: str
    pattern: str
    needs: str
    is_valid: Callable[[Column], Column]
    canonical: Callable[[Column], Column]

    def occurs(self) -> Column:
        return col("text").contains(self.needs) & col("text").rlike(self.pattern)


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_ip_address(match: Column) -> Column:
    return forall(split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card_number(match: Column) -> Column:
    def luhn_value(digit: Column, from_right: Column) -> Column:
        return (
            when(from_right % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    values = transform(split(reverse(_extract_digits(match)), ""), luhn_value)
    checksum = aggregate(values, lit(0), lambda acc, value: acc + value)
    return length(_extract_digits(match)).between(12, 19) & (checksum % 10 == 0)


def _is_phone_number(match: Column) -> Column:
    return length(_extract_digits(match)).between(9, 15)


# The lookbehinds and possessive quantifiers do not affect the matches. They keep matching linear and prevent stack
# overflows on very long runs of letters or digits.
_EMAIL_PATTERN = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_DETECTORS = (
    _Detector("email", _EMAIL_PATTERN, "@", isnotnull, lower),
    _Detector(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", ".", _is_ip_address, lower
    ),
    _Detector(
        "card", r"[0-9](?:[\x20-]?[0-9]){11,}+", "", _is_card_number, _extract_digits
    ),
    _Detector(
        "phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", _is_phone_number, _extract_digits
    ),
)
ENTITY_KINDS = tuple(detector.kind for detector in _DETECTORS)
KINDS = (*ENTITY_KINDS, "alias", "hint")


def find_personal_data(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return the ``doc_id`` and PII ``spans`` of each input row, with spans sorted by start, then in ``KINDS`` order.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a ``replacement``. Entities are
    the leftmost matches of each kind that pass validation; different kinds may overlap. Every occurrence of a
    disclosing term is flagged in documents that mention the entity, so a document without entities has no spans.

    Null text is treated as empty. Rows with the same id and text count as one document and get the same spans; a null
    id is treated like any other id. Extra columns are ignored, and empty input produces empty output.
    """
    return _with_spans(docs, policy).select("doc_id", "spans")


def sanitise(
    docs: DataFrame,
    policy: DisclosurePolicy = DisclosurePolicy(),
    length_column: str | None = None,
) -> DataFrame:
    """Redact the spans from ``find_personal_data`` in ``text``, preserving all rows and columns of ``docs``.

    Overlapping spans are merged and use the first span's replacement. If given, ``length_column`` is set to the
    redacted text's length. Rows without spans are unchanged, including those with null text.
    """
    row = col("row")

    def update_row(text: Column) -> Column:
        updated = row.withField("text", text)
        return (
            updated.withField(length_column, length(text)) if length_column else updated
        )

    masked = when(
        size("spans") > 0,
        evaluate_once(_replace_spans(row["text"], col("spans")), update_row),
    )
    return _with_spans(docs, policy).select(inline(array(masked.otherwise(row))))


def find_disclosing_terms(
    docs: DataFrame, mentions: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Return the ``entity``, ``term`` and ``disclosure`` score of each pair that violates the policy."""
    cooccurrences = mentions.select(
        *_DOCUMENT_KEY, "entity", explode("context").alias("term")
    ).distinct()
    pairs = cooccurrences.groupBy("entity", "term").agg(count("*").alias("n_both"))
    pairs = pairs.filter(col("n_both") >= policy.min_documents)
    entities = mentions.groupBy("entity").agg(
        count_distinct(struct(*_DOCUMENT_KEY)).alias("n_entity")
    )
    terms = docs.select(explode(_distinct_terms(col("text"))).alias("term")).groupBy(
        "term"
    )
    counts = join_lookup(
        join_lookup(pairs, entities, ["entity"]),
        terms.agg(count("*").alias("n_term")),
        ["term"],
    )

    information = log(docs.count() / col("n_entity"))
    undisclosed = log(col("n_term") / col("n_both"))
    scored = counts.select(
        "entity", "term", (1 - try_divide(undisclosed, information)).alias("disclosure")
    )
    return scored.filter(col("disclosure") >= policy.generalise_from)


def _with_spans(docs: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Return each input row as a ``row`` struct, along with its ``doc_id`` and ``spans``."""
    texts = select_id_and_text(docs).withColumn("text_hash", xxhash64("text"))
    candidates = materialize(
        texts.filter(
            reduce(or_, (detector.occurs() for detector in _DETECTORS))
        ).distinct()
    )
    mentions = materialize(
        union_by_name(
            _find_entity_mentions(candidates, detector, policy.context_words)
            for detector in _DETECTORS
        )
    )
    doc_entities = mentions.select(*_DOCUMENT_KEY, "entity").distinct()
    disclosures = join_lookup(
        doc_entities, find_disclosing_terms(texts, mentions, policy), ["entity"]
    )
    terms_to_mask = materialize(
        disclosures.groupBy(*_DOCUMENT_KEY, "term").agg(
            F.max("disclosure").alias("disclosure")
        )
    )
    spans = _collect_spans_by_document(
        mentions.drop("entity", "context").unionByName(
            _find_term_spans(candidates, terms_to_mask, policy)
        )
    )

    join_key = (
        col("doc_id").cast("bigint"),
        xxhash64(null_to_empty("text")).alias("text_hash"),
    )
    rows = join_lookup(
        docs.select(*join_key, struct("*").alias("row")), spans, _DOCUMENT_KEY, "left"
    )
    return rows.withColumn("spans", coalesce("spans", array().cast(_SPANS_SCHEMA)))


def _distinct_terms(text: Column) -> Column:
    return array_distinct(regexp_extract_all(lower(text), lit(TERM_PATTERN), 0))


def _extract_context_words(segments: Column, n: Column, n_words: int) -> Column:
    """Return the words on both sides of match ``n``. ``segments`` alternates between a text's gaps and matches."""
    n_before = 2 * least(n, lit(n_words)) + 1
    before = array_join(F.slice(segments, 2 * n + 2 - n_before, n_before), "")
    after = array_join(F.slice(segments, 2 * n + 3, 2 * n_words + 1), "")
    return concat_ws(
        " ",
        substring_index(before, " ", -n_words - 1),
        substring_index(after, " ", n_words + 1),
    )


def _find_matches(
    docs: DataFrame, pattern: str, context_words: int | None = None
) -> DataFrame:
    """Return one row per ``match``, with optional context in ``around``. Offsets are a running sum of lengths."""
    gaps = col("gaps")

    def collapse_whitespace(*segments: Column) -> Column:
        return array(*(regexp_replace(segment, r"\s+", " ") for segment in segments))

    def build_match_struct(match: Column, n: Column) -> Column:
        fields = [
            n.alias("n"),
            match.alias("match"),
            (length(gaps[n]) + length(match)).alias("advance"),
        ]
        if context_words is not None:
            fields.append(
                _extract_context_words(col("pieces"), n, context_words).alias("around")
            )
        return struct(*fields)

    columns = {
        "gaps": split("text", pattern),
        "matches": regexp_extract_all("text", lit(pattern), 0),
    }
    segments = flatten(
        zip_with(gaps, "matches", lambda gap, match: collapse_whitespace(gap, match))
    )
    match_structs = transform("matches", build_match_struct)
    rows = (
        docs.withColumns(columns)
        .withColumn("pieces", segments)
        .select(*_DOCUMENT_KEY, inline(match_structs))
    )
    rows = rows.withColumn(
        "end", F.sum("advance").over(Window.partitionBy(*_DOCUMENT_KEY).orderBy("n"))
    )
    return rows.withColumn("start", col("end") - length("match"))


def _find_entity_mentions(
    candidates: DataFrame, detector: _Detector, context_words: int
) -> DataFrame:
    matches = _find_matches(
        candidates.filter(detector.occurs()), detector.pattern, context_words
    )
    return matches.filter(detector.is_valid(col("match"))).select(
        *_DOCUMENT_KEY,
        lit(detector.kind).alias("kind"),
        "start",
        "end",
        lit(f"[{detector.kind.upper()}]").alias("replacement"),
        xxhash64(lit(detector.kind), detector.canonical(col("match"))).alias("entity"),
        _distinct_terms(col("around")).alias("context"),
    )


def _find_term_spans(
    candidates: DataFrame, terms_to_mask: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    terms = _find_matches(
        semi_join(candidates, terms_to_mask, _DOCUMENT_KEY), TERM_PATTERN
    ).withColumn("term", lower("match"))
    is_alias = col("disclosure") >= policy.remove_from
    match = col("match")
    placeholder = when(match.rlike(r"\A\p{N}+\z"), "[NUMBER]").when(
        match.rlike(r"\A\p{Lu}"), "[NAME]"
    )
    return join_lookup(terms, terms_to_mask, [*_DOCUMENT_KEY, "term"]).select(
        *_DOCUMENT_KEY,
        when(is_alias, "alias").otherwise("hint").alias("kind"),
        "start",
        "end",
        when(is_alias, "")
        .otherwise(placeholder.otherwise("[TERM]"))
        .alias("replacement"),
    )


def _collect_spans_by_document(spans: DataFrame) -> DataFrame:
    """Collect each document's spans in order, setting ``covered_to`` to the maximum end of the preceding spans."""
    spans = spans.withColumn("rank", array_position(lit(list(KINDS)), col("kind")))
    preceding = (
        Window.partitionBy(*_DOCUMENT_KEY)
        .orderBy("start", "rank")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = spans.withColumn(
        "covered_to", coalesce(F.max("end").over(preceding), lit(0))
    )
    spans = spans.filter(
        col("kind").isin(*ENTITY_KINDS) | (col("end") > col("covered_to"))
    )
    span = struct("kind", "start", "end", "replacement", "covered_to").alias("span")
    sorted_spans = sort_array(collect_list(struct("start", "rank", span)))
    return spans.groupBy(*_DOCUMENT_KEY).agg(sorted_spans["span"].alias("spans"))


def _replace_spans(text: Column, spans: Column) -> Column:
    """Replace spans by slicing a character array, since each ``substring`` would rescan the text from the start."""

    def rebuild_text(characters: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(
                F.slice(characters, (start + 1).cast("int"), (end - start).cast("int")),
                "",
            )

        def render_gap_and_replacement(span: Column) -> Column:
            is_disjoint = span["start"] >= span["covered_to"]
            return when(
                is_disjoint,
                concat(
                    slice_text(span["covered_to"], span["start"]), span["replacement"]
                ),
            )

        tail = slice_text(array_max(spans["end"]), size(characters))
        return concat(
            array_join(transform(spans, render_gap_and_replacement), ""), tail
        )

    return evaluate_once(split(text, ""), rebuild_text)
