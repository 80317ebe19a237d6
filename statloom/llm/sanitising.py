"""Redact personal identifiers (PII) and the terms that would let a reader infer them from the corpus.

Masking an address is of little use if the name next to it occurs nowhere else. Following Sánchez and Batet,
"C-sanitized: a privacy model for document redaction and sanitization" (2016), the fraction of the information
content of a protected entity c that a term t discloses is

    PMI(c; t) / IC(c) = 1 - log p(c | t) / log p(c),

which is 0 if the two are independent and 1 if t occurs only with c. Both probabilities use document frequencies.
"""

import re
from collections import Counter
from collections.abc import Collection, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.llm.frames import (
    nest_columns,
    fits_broadcast,
    row_wise_arrow_udf,
    to_valid_text,
    unnest_columns,
)
from statloom.llm.identifiers import Span, normalise_identifier, find_identifiers
from statloom.operators.joins import skew_safe_join
from statloom.operators.parsing import with_columns_evaluated_once
from statloom.sinks.workspace import Store, materialise, scratch_store

REDACTION_MARKER = "[REDACTED]"

_TERM = re.compile(r"\w+")
_TERMS_PER_FLUSH = 500_000
_SANITISED_SCHEMA = (
    "text string, spans array<struct<kind string, start bigint, end bigint>>"
)


@dataclass(frozen=True)
class RedactionPolicy:
    """Settings for what to redact and how strictly. Terms are lower-cased runs of word characters."""

    # Terms that disclose at least this fraction of an entity's information are generalised or redacted.
    max_disclosure: float = 0.9
    # Minimum number of distinct contexts (documents with different term sets) for corpus-wide redaction. Below this,
    # co-occurrence may be due to chance, so the term is only redacted in documents that contain the entity.
    min_contexts: int = 3
    # Terms to protect in addition to the identifiers, such as diagnoses.
    protected: frozenset[str] = frozenset()
    # Maps a term to its parent (next broader) term.
    taxonomy: Mapping[str, str] = field(default_factory=dict)

    def generalisations(self, term: str) -> list[str]:
        """Return successively broader terms for `term`. Numbers such as postcodes are masked after two digits."""
        chain = [term]
        while (parent := self.taxonomy.get(chain[-1])) and parent not in chain:
            chain.append(parent)
        if len(chain) == 1 and len(term) > 3 and term.isdigit():
            return [term[:2].ljust(len(term), "#")]
        return chain[1:]

    def implied_terms(self, raw_terms: Iterable[str]) -> set[str]:
        """Return the lower-cased terms and their generalisations, since a city, for example, implies its country."""
        terms = set(map(str.lower, raw_terms))
        for term in [*filter(str.isdigit, terms), *(terms & self.taxonomy.keys())]:
            terms.update(self.generalisations(term))
        return terms


def sanitise(
    documents: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Redact each row's full `text`, and record the replaced `spans` as code point offsets into the original.

    Identifiers are replaced with their kind, such as `[EMAIL]`, and protected terms with `[PROTECTED]`. A revealing
    term (kind `term`) is replaced with its first safe generalisation, or `[REDACTED]` if there is none. This applies
    in documents that contain the entity, and corpus-wide if the term and entity co-occur in at least `min_contexts`
    distinct contexts. Spans are ordered by start and then by kind.

    Null and empty texts are unchanged and have no spans. Identical texts get identical results, and no id column
    is required. Other columns pass through unless an output column replaces them.
    """
    with scratch_store(documents.sparkSession, "entity-contexts") as store:
        cooccurrences, pairs = _compute_disclosures(
            documents, policy, store, policy.max_disclosure
        )
        pairs, has_min_support = store(pairs), F.col("contexts") >= policy.min_contexts
        global_terms = materialise(
            pairs.where(has_min_support).select("term").distinct(), "revealing-terms"
        )
        low_support = cooccurrences.join(
            pairs.where(~has_min_support), ["entity", "term"], "left_semi"
        )
        local_terms = materialise(
            low_support.groupBy("digest").agg(F.collect_set("term").alias("local")),
            "local-terms",
        )
    if fits_broadcast(local_terms.select(F.to_json("local").alias("local")), "local"):
        local_terms = F.broadcast(local_terms)
    rows = skew_safe_join(
        nest_columns(documents, "text", _text_digest().alias("digest")),
        local_terms,
        ["digest"],
    )
    if fits_broadcast(global_terms, "term"):
        terms_broadcast = documents.sparkSession.sparkContext.broadcast(
            frozenset(global_terms.toArrow()["term"].to_pylist())
        )
        redact_udf = row_wise_arrow_udf(
            lambda text, local: _redact_text(
                policy, text, terms_broadcast.value, local
            ),
            _SANITISED_SCHEMA,
        )
        result = redact_udf(to_valid_text("text"), "local")
    else:
        rows = _join_revealing_terms(rows, global_terms, policy)
        redact_udf = row_wise_arrow_udf(
            lambda text, terms, local: _redact_text(
                policy, text, frozenset(terms or ()), local
            ),
            _SANITISED_SCHEMA,
        )
        result = redact_udf(to_valid_text("text"), "terms", "local")
    redacted = with_columns_evaluated_once(rows, result=result)
    return unnest_columns(
        redacted, F.coalesce("result.text", "text").alias("text"), "result.spans"
    )


def disclosure_risks(
    documents: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return each `term` that co-occurs with an entity, with its maximum `disclosure` across all entities."""
    with scratch_store(documents.sparkSession, "entity-contexts") as store:
        _, pairs = _compute_disclosures(documents, policy, store)
        return materialise(
            pairs.groupBy("term").agg(F.max("disclosure").alias("disclosure")),
            "disclosure-risks",
        )


def _compute_disclosures(
    documents: DataFrame,
    policy: RedactionPolicy,
    store: Store,
    min_score: float | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the (`entity`, `term`) co-occurrences by text `digest`, and the pairs scoring at least `min_score`.

    Each pair has its `disclosure` score and its number of distinct `contexts`. Entities are only handled as hashes.
    """
    texts = documents.select(to_valid_text("text").alias("text"))
    extracted = row_wise_arrow_udf(
        partial(_extract_entities_and_terms, policy),
        "entities array<string>, terms array<string>",
    )("text")
    with_entities = with_columns_evaluated_once(texts, found=extracted).where(
        F.size("found.entities") > 0
    )
    entity_hashes = F.transform("found.entities", lambda entity: F.xxhash64(entity))
    entity_texts = store(
        with_entities.select(
            _text_digest().alias("digest"),
            entity_hashes.alias("entities"),
            "found.terms",
        )
        .groupBy("digest")
        .agg(
            F.count("*").alias("copies"),
            F.first("entities").alias("entities"),
            F.first("terms").alias("terms"),
        )
    )
    partial_counts = texts.mapInArrow(
        partial(_count_terms, policy), "term string, documents bigint"
    )
    doc_frequencies = partial_counts.groupBy("term").agg(
        F.sum("documents").alias("documents")
    )
    contexts = entity_texts.withColumn("context", F.xxhash64("terms"))
    terms = contexts.select(
        "digest", "copies", "context", F.explode("terms").alias("term")
    )
    cooccurrences = skew_safe_join(terms, doc_frequencies, ["term"], "inner").join(
        _representative_mentions(entity_texts), "digest"
    )
    prior = F.col("entity_documents") / (documents.count() + 1)
    if min_score is not None:
        # Prune before aggregating: skip pairs that would score too low even with the maximum possible co-occurrence.
        cooccurrences = cooccurrences.where(
            _disclosure_score(F.least("entity_documents", "documents"), prior)
            >= min_score
        )
    cooccurrences = store(cooccurrences)
    pairs = cooccurrences.groupBy(
        "entity", "term", "entity_documents", "documents"
    ).agg(
        _disclosure_score(F.sum("copies"), prior).alias("disclosure"),
        F.count_distinct("context").alias("contexts"),
    )
    return cooccurrences, (
        pairs if min_score is None else pairs.where(F.col("disclosure") >= min_score)
    )


def _representative_mentions(entity_texts: DataFrame) -> DataFrame:
    """Return each text's representative entities with their document frequencies.

    Entities that occur in exactly the same texts are disclosed by the same terms, so one can represent them all.
    A long list of addresses is therefore joined with its terms once rather than once per address.
    """
    mentions = entity_texts.select(
        "digest", "copies", F.explode("entities").alias("entity")
    )
    entity_stats = mentions.groupBy("entity").agg(
        F.sum("copies").alias("entity_documents"),
        F.bit_xor(F.xxhash64("digest")).alias("texts"),
    )
    representatives = entity_stats.groupBy("texts", "entity_documents").agg(
        F.min("entity").alias("entity")
    )
    return skew_safe_join(mentions, representatives, ["entity"], "inner").select(
        "digest", "entity", "entity_documents"
    )


def _disclosure_score(joint_count: Column, prior: Column) -> Column:
    return 1 - F.log(joint_count / F.col("documents")) / F.log(prior)


def _text_digest() -> Column:
    return F.unhex(F.md5(to_valid_text("text")))


def _join_revealing_terms(
    rows: DataFrame, revealing_terms: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Join each row to the revealing `terms` its text implies. Used when the term set is too large to broadcast."""
    implied_terms_udf = row_wise_arrow_udf(
        lambda text: sorted(policy.implied_terms(_TERM.findall(text))), "array<string>"
    )
    terms = with_columns_evaluated_once(
        rows, terms=implied_terms_udf(to_valid_text("text"))
    ).select("digest", F.explode("terms").alias("term"))
    matched_terms = (
        terms.join(revealing_terms, "term", "left_semi")
        .groupBy("digest")
        .agg(F.collect_set("term").alias("terms"))
    )
    return skew_safe_join(rows, matched_terms, ["digest"])


def _find_entities(policy: RedactionPolicy, text: str) -> list[Span]:
    identifiers = find_identifiers(text)
    return identifiers + _find_term_spans(
        "protected", text, policy.protected, identifiers
    )


def _find_term_spans(
    kind: str, text: str, terms: Collection[str], existing_spans: list[Span]
) -> list[Span]:
    """Return the spans of `terms` in the text, excluding those fully covered by `existing_spans`."""
    if not terms or not any(
        map(terms.__contains__, map(str.lower, _TERM.findall(text)))
    ):
        return []
    covered = bytearray(len(text))
    for span in existing_spans:
        covered[span.start : span.end] = b"\1" * (span.end - span.start)
    match_spans = (
        match.span() for match in _TERM.finditer(text) if match[0].lower() in terms
    )
    return [
        Span(kind, start, end)
        for start, end in match_spans
        if not all(covered[start:end])
    ]


def _extract_entities_and_terms(
    policy: RedactionPolicy, text: str
) -> tuple[list[str], list[str]]:
    """Return the text's entities and implied terms. Both lists are empty if it has no entities."""
    entities = {
        normalise_identifier(kind, text[start:end])
        for kind, start, end in _find_entities(policy, text)
    }
    return sorted(entities), (
        sorted(policy.implied_terms(_TERM.findall(text))) if entities else []
    )


def _count_terms(
    policy: RedactionPolicy, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each term's document frequency in bounded memory before the shuffle."""
    counts: Counter[str] = Counter()

    def flush_counts() -> pa.RecordBatch:
        batch = pa.record_batch(
            {"term": list(counts), "documents": list(counts.values())}
        )
        counts.clear()
        return batch

    for batch in batches:
        for text in batch["text"]:
            counts.update(policy.implied_terms(_TERM.findall(text.as_py())))
            if len(counts) >= _TERMS_PER_FLUSH:
                yield flush_counts()
    if counts:
        yield flush_counts()


def _redact_text(
    policy: RedactionPolicy,
    text: str,
    revealing_terms: frozenset[str],
    local_terms: list[str] | None,
) -> tuple[str | None, list[Span]]:
    """Return the redacted text (None if unchanged) and its spans. `local_terms` are revealing in this text only."""
    if local_terms:
        revealing_terms = (
            revealing_terms & policy.implied_terms(_TERM.findall(text))
        ).union(local_terms)
    entities = _find_entities(policy, text)
    spans = sorted(
        entities + _find_term_spans("term", text, revealing_terms, entities),
        key=lambda span: span.start,
    )
    parts, cursor = [], 0
    for kind, start, end in spans:
        if end <= cursor:
            continue
        replacement = f"[{kind.upper()}]"
        if kind == "term":
            candidates = policy.generalisations(text[start:end].lower())
            safe_terms = (
                term
                for term in candidates
                if term not in revealing_terms and term not in policy.protected
            )
            replacement = next(safe_terms, REDACTION_MARKER)
        parts += [text[cursor:start], replacement]
        cursor = end
    return "".join([*parts, text[cursor:]]) if spans else None, spans
