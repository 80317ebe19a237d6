"""Identify the language of web pages by combining text, markup and host evidence with Bayes' rule.

    p(language | page)  is proportional to  p(text | language) * p(declared | language) * p(language | host)

The first factor is a naive Bayes model of byte trigrams. The other two, the reliability of a declared language and
the language distribution of a host, are estimated from the input pages, each of which casts a soft vote based on
its text. Votes are smoothed hierarchically: host towards domain, domain towards suffix (TLD), and suffix towards
the whole crawl. A page's own vote is always excluded (leave-one-out). As a result, the text likelihood dominates
for long pages, while short pages rely on the declared language and the host prior.
"""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.llm.addresses import url_host
from statloom.llm.articles import strip_boilerplate
from statloom.llm.dom import parse_page
from statloom.llm.frames import (
    nest_columns,
    row_wise_arrow_udf,
    to_valid_text,
    unnest_columns,
)
from statloom.operators.joins import skew_safe_join
from statloom.operators.parsing import with_columns_evaluated_once
from statloom.sinks.workspace import materialise

BUCKET_BITS = 16
# Caps the model at 64 MB, since it is broadcast to every executor.
MAX_LANGUAGES = 256
# Prior accuracy of a declared language, before updating with evidence from the crawl.
DECLARED_ACCURACY = 0.9
# The dominant language of selected country-code TLDs, and its weight in the suffix prior.
SUFFIX_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "br": "pt",
    "cl": "es",
    "cn": "zh",
    "cz": "cs",
    "de": "de",
    "dk": "da",
    "es": "es",
    "fi": "fi",
    "fr": "fr",
    "gr": "el",
    "hu": "hu",
    "it": "it",
    "jp": "ja",
    "kr": "ko",
    "mx": "es",
    "nl": "nl",
    "no": "no",
    "nz": "en",
    "pl": "pl",
    "pt": "pt",
    "ro": "ro",
    "ru": "ru",
    "se": "sv",
    "tr": "tr",
    "ua": "uk",
    "uk": "en",
    "us": "en",
}
SUFFIX_WEIGHT = 0.7

# Each byte appears in three trigrams, which naive Bayes would otherwise count as independent observations.
_TRIGRAM_OVERLAP = 3
# Votes are quantised to multiples of this value so that floating-point sums are exact in any order.
_VOTE_UNIT = 2.0**-16
_NON_LETTERS = bytes(value for value in range(128) if not chr(value).isalpha())
_NON_LETTERS_TO_SPACES = bytes.maketrans(_NON_LETTERS, b" " * len(_NON_LETTERS))
_HOST_LEVELS = ("suffix", "domain", "host")
_EVIDENCE_SCHEMA = "declared string, log_likelihoods array<double>, vote array<double>"


class LanguageModel(NamedTuple):
    """Log probabilities indexed by trigram bucket and language."""

    languages: list[str]
    log_probabilities: np.ndarray


def fit_language_model(documents: DataFrame, smoothing: float = 0.1) -> LanguageModel:
    """Fit a trigram model per `lang` on the full texts, ignoring rows with no language or no letters.

    Each language's distribution is interpolated with the mean over all languages, with weight `smoothing`, so that
    an unseen trigram does not favour any language.
    """
    labelled = documents.where(F.col("lang").isNotNull()).select(
        "lang", to_valid_text("text").alias("text")
    )
    if labelled.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"a model holds {MAX_LANGUAGES} languages at most")
    partial_counts = labelled.mapInArrow(
        _count_trigrams, "lang string, bucket bigint, count bigint"
    )
    totals = (
        partial_counts.groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages, lang_indices = np.unique(totals["lang"].to_numpy(), return_inverse=True)
    frequencies = np.zeros((1 << BUCKET_BITS, len(languages)))
    frequencies[totals["bucket"].to_numpy(), lang_indices] = totals["count"].to_numpy()
    frequencies /= frequencies.sum(axis=0)
    background = (frequencies.sum(axis=1, keepdims=True) + 2.0**-BUCKET_BITS) / (
        len(languages) + 1
    )
    smoothed = (1 - smoothing) * frequencies + smoothing * background
    return LanguageModel(languages.tolist(), np.log(smoothed).astype(np.float32))


def identify_languages(
    pages: DataFrame, model: LanguageModel, prior_pages: float = 5.0
) -> DataFrame:
    """Replace each page's full `html` with its most probable `lang` and the posterior probability, `confidence`.

    `text_lang` is predicted from the text alone, and `declared_lang` comes from the markup. At each smoothing level,
    the parent estimate has a pseudo-count of `prior_pages` pages. Ties go to the language that sorts first.

    A page with null or empty HTML has a null `text_lang` and is classified by its URL. A page whose `url` has no
    host uses the crawl-wide prior. If the model has no languages, `lang` and `confidence` are null. Duplicate rows
    are preserved and each casts a vote. Other columns pass through unless an output has the same name.
    """
    broadcast_model = pages.sparkSession.sparkContext.broadcast(model.log_probabilities)
    evidence_udf = row_wise_arrow_udf(
        lambda html: _extract_evidence(html, broadcast_model.value), _EVIDENCE_SCHEMA
    )
    rows = with_columns_evaluated_once(
        nest_columns(pages, "url", "html", without=["html"]),
        evidence=evidence_udf(to_valid_text("html")),
    )
    primary_tag = F.regexp_extract(
        F.lower("evidence.declared"), r"^\s*([a-z]{2,3})(?![a-z])", 1
    )
    rows = rows.select(
        "row",
        *_host_level_columns(),
        _empty_to_null(primary_tag).alias("declared_lang"),
        "evidence.*",
    )
    rows = materialise(rows.drop("declared"), "language-evidence")
    if not model.languages:
        null_columns = {"lang": "string", "confidence": "double", "text_lang": "string"}
        return unnest_columns(
            rows,
            *(
                F.lit(None).cast(dtype).alias(name)
                for name, dtype in null_columns.items()
            ),
            "declared_lang",
        )

    fusion = _EvidenceFusion(rows, model.languages, prior_pages)
    scored = with_columns_evaluated_once(
        fusion.with_votes(), scores=fusion.log_posteriors()
    )
    scored = with_columns_evaluated_once(scored, best=F.array_max("scores"))
    odds = F.transform("scores", lambda score: F.exp(score - F.col("best")))
    return unnest_columns(
        scored,
        fusion.likeliest("scores").alias("lang"),
        (1 / _total(odds)).alias("confidence"),
        F.when(F.array_max("vote") > 0, fusion.likeliest("log_likelihoods")).alias(
            "text_lang"
        ),
        "declared_lang",
    )


class _EvidenceFusion:
    """Aggregates page votes and derives probabilities from them. Every array has one entry per language."""

    def __init__(self, rows: DataFrame, languages: list[str], prior_pages: float):
        self._rows = rows
        self._languages = F.lit(languages)
        self._count = len(languages)
        self._prior_pages = prior_pages

    def with_votes(self) -> DataFrame:
        """Join each page to the vote totals for its host, domain, suffix and declared language."""
        hosts = materialise(
            self._votes(self._rows.where(F.col("host").isNotNull()), *_HOST_LEVELS),
            "host-votes",
        )
        per_host = hosts.withColumnRenamed("vote", "host_votes")
        for level in ("domain", "suffix"):
            per_host = skew_safe_join(
                per_host,
                self._votes(hosts, level).toDF(level, f"{level}_votes"),
                [level],
            )
        per_declared = self._votes(self._rows, "declared_lang").toDF(
            "declared_lang", "declared_votes"
        )
        with_host_votes = skew_safe_join(
            self._rows, per_host.drop("domain", "suffix"), ["host"]
        )
        return skew_safe_join(with_host_votes, per_declared, ["declared_lang"])

    def log_posteriors(self) -> Column:
        """Return the unnormalised log posterior of each language."""
        context = F.zip_with(
            self._host_prior(),
            self._declared_likelihood(),
            lambda prior, likelihood: F.log(prior * likelihood),
        )
        return F.zip_with(
            "log_likelihoods",
            context,
            lambda text_score, context_score: text_score + context_score,
        )

    def likeliest(self, scores: str) -> Column:
        return F.element_at(
            self._languages, F.array_position(scores, F.array_max(scores)).cast("int")
        )

    def _host_prior(self) -> Column:
        prior = self._smoothed(
            self._all_votes(self._rows), F.lit([1 / self._count] * self._count)
        )
        suffix_lang = F.try_element_at(
            F.create_map(*map(F.lit, sum(SUFFIX_LANGUAGES.items(), ()))),
            F.col("suffix"),
        )
        weight = F.when(
            F.array_contains(self._languages, suffix_lang), SUFFIX_WEIGHT
        ).otherwise(0.0)
        boosts = F.transform(
            self._languages,
            lambda lang: F.when(lang == suffix_lang, SUFFIX_WEIGHT).otherwise(0.0),
        )
        prior = F.zip_with(
            prior, boosts, lambda prob, boost: (1 - weight) * prob + boost
        )
        for level in _HOST_LEVELS:
            prior = self._smoothed(F.coalesce(f"{level}_votes", "vote"), prior)
        return prior

    def _declared_likelihood(self) -> Column:
        declared = F.col("declared_lang")
        error_prob = (1 - DECLARED_ACCURACY) / self._count
        prior = F.transform(
            self._languages,
            lambda lang: F.when(lang == declared, DECLARED_ACCURACY).otherwise(
                error_prob
            ),
        )
        declared_votes = self._with_prior(F.col("declared_votes"), prior)
        all_declared_votes = _subtract_own_vote(
            self._all_votes(self._rows.where(declared.isNotNull()))
        )
        likelihoods = F.zip_with(
            declared_votes,
            all_declared_votes,
            lambda count, total: count / (total + self._prior_pages),
        )
        return F.when(declared.isNotNull(), likelihoods).otherwise(
            F.lit([1.0] * self._count)
        )

    def _smoothed(self, votes: Column, prior: Column) -> Column:
        totals = F.array_repeat(
            _total(_subtract_own_vote(votes)) + self._prior_pages, self._count
        )
        return F.zip_with(
            self._with_prior(votes, prior), totals, lambda count, total: count / total
        )

    def _with_prior(self, votes: Column, prior: Column) -> Column:
        return F.zip_with(
            _subtract_own_vote(votes),
            prior,
            lambda count, prob: count + self._prior_pages * prob,
        )

    def _votes(self, rows: DataFrame, *keys: str) -> DataFrame:
        sums = (
            F.coalesce(F.sum(F.col("vote")[index]), F.lit(0.0))
            for index in range(self._count)
        )
        return rows.groupBy(*keys).agg(F.array(*sums).alias("vote"))

    def _all_votes(self, rows: DataFrame) -> Column:
        return F.lit(self._votes(rows).first()["vote"])


def _subtract_own_vote(votes: Column) -> Column:
    return F.zip_with(votes, "vote", lambda total, own_vote: total - own_vote)


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def _empty_to_null(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def _host_level_columns() -> list[Column]:
    """Return the TLD, the registered domain (handling suffixes like `co.uk`), and the host without user or port."""
    host = F.regexp_replace(url_host("url"), r"^.*@|\.?(:[0-9]*)?$", "")
    has_public_second_level = host.rlike(r"\.(ac|co|com|edu|gov|net|org)\.[a-z]{2}$")
    domain = F.when(
        has_public_second_level, F.substring_index(host, ".", -3)
    ).otherwise(F.substring_index(host, ".", -2))
    parts = (F.substring_index(host, ".", -1), domain, host)
    return [
        _empty_to_null(part).alias(level)
        for part, level in zip(parts, _HOST_LEVELS, strict=True)
    ]


def _trigram_buckets(text: str) -> np.ndarray:
    """Hash letter-centred byte trigrams into buckets, after lowercasing and mapping ASCII non-letters to spaces."""
    codes = np.frombuffer(
        f" {text.lower()} ".encode().translate(_NON_LETTERS_TO_SPACES), np.uint8
    ).astype(np.uint32)
    trigrams = (codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:])[
        codes[1:-1] != ord(" ")
    ]
    return (trigrams * np.uint32(0x9E3779B1)) >> (32 - BUCKET_BITS)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(1 << BUCKET_BITS, np.int64))
    for batch in batches:
        for lang, text in zip(*batch.columns, strict=True):
            np.add.at(counts[lang.as_py()], _trigram_buckets(text.as_py()), 1)
    for lang, bucket_counts in counts.items():
        if len(buckets := np.flatnonzero(bucket_counts)):
            yield pa.record_batch(
                {
                    "lang": [lang] * len(buckets),
                    "bucket": buckets,
                    "count": bucket_counts[buckets],
                }
            )


def _extract_evidence(
    html: str, log_probabilities: np.ndarray
) -> tuple[str | None, np.ndarray, np.ndarray]:
    """Return the declared language, the log likelihoods of the non-boilerplate text, and the page's vote.

    The vote is all zeros if the text has no letters.
    """
    page, declared = parse_page(html)
    trigrams = _trigram_buckets(strip_boilerplate(page))
    log_likelihoods = (
        log_probabilities.take(trigrams, axis=0).sum(axis=0, dtype=np.float64)
        / _TRIGRAM_OVERLAP
    )
    if not len(trigrams) or not len(log_likelihoods):
        return declared, log_likelihoods, np.zeros_like(log_likelihoods)
    odds = np.exp(log_likelihoods - log_likelihoods.max())
    return (
        declared,
        log_likelihoods,
        np.round(odds / odds.sum() / _VOTE_UNIT) * _VOTE_UNIT,
    )
