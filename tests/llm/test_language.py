"""Tests for each language identification signal, and for text model accuracy when no other signal is available."""

import re

import pytest

from statloom.llm.corpus import read_texts
from statloom.llm.language import fit_language_model, identify_languages
from statloom.llm.queries import page_languages
from tests.llm.support import (
    assert_columns_preserved,
    pages,
    generate_text,
    with_conflicting_columns,
)
from tests.support import landed

SYLLABLES = {
    "de": "sch ung ein ich keit ver".split(),
    "en": "th ing wh ed ly ou".split(),
    "fr": "eau oi ré qu é".split(),
}
LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(seed, 300, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(3)
    ]
    return fit_language_model(
        spark.createDataFrame(
            [*rows, (None, "de"), ("words", None), ("123", "xx")], LABELLED_SCHEMA
        )
    )


def page(lang: str | None, declared: str | None = None, words: int = 60) -> str:
    text = generate_text(words, words, SYLLABLES[lang]) if lang else "404"
    return f'<html{f" lang={declared}" if declared else ""}><nav>{generate_text(1, 99, SYLLABLES["en"])}</nav><p>{text}'


def test_accuracy_on_sample_pages_with_and_without_metadata(spark, sample_dir):
    sample_pages = landed(sample_dir, "pages")
    expected = {
        row["page_id"]: re.search(r'lang="(\w+)"', row["html"])[1]
        for row in sample_pages
    }
    no_metadata_df = pages(
        spark,
        [
            (row["page_id"], None, re.sub(r'lang="\w+"', "", row["html"]))
            for row in sample_pages
        ],
    )
    text_predictions_df = identify_languages(
        no_metadata_df,
        fit_language_model(read_texts(spark, sample_dir).where("doc_id % 2 = 0")),
    )
    for result_df, min_accuracy in (
        (text_predictions_df, 0.95),
        (page_languages(spark, sample_dir), 1.0),
    ):
        assert sum(
            row.lang == expected[row.page_id] for row in result_df.collect()
        ) >= min_accuracy * len(expected)


def test_identifies_language_from_each_signal(spark, cluster_like, model):
    cases = [
        ("http://one.example/", page("fr", declared="en"), "fr"),
        ("http://two.example/", page(None, declared="FR-ca"), "fr"),
        (
            "http://three.example/",
            '<meta http-equiv="Content-Language" content="de">',
            "de",
        ),
        ("http://user@NEWS.blatt.example:80/", page(None), "de"),
        ("http://new.blatt.example/", None, "de"),
        ("http://paris.blatt.example/", "", "fr"),
        ("http://unseen.example.fr/", page(None), "fr"),
        (None, None, "en"),
        ("no address", page("de", words=100_000), "de"),
    ]
    crawl = [("http://news.blatt.example/", page("de"))] * 30 + [
        ("http://paris.blatt.example/", page("fr"))
    ] * 9
    crawl += [(f"http://site{i}.example/", page("en", "en")) for i in range(60)]
    rows = [(page_id, *case[:2]) for page_id, case in enumerate(cases)] + [
        (None, *row) for row in crawl
    ]
    actual = identify_languages(
        with_conflicting_columns(pages(spark, rows), "lang"), model
    ).collect()
    predictions = sorted(
        (row for row in actual if row.page_id is not None), key=lambda row: row.page_id
    )
    assert [row.lang for row in predictions] == [case[2] for case in cases]
    assert [(row.text_lang, row.declared_lang) for row in predictions[:2]] == [
        ("fr", "en"),
        (None, "fr"),
    ]
    assert predictions[7].confidence == pytest.approx((60 + 5 / 3) / (101 + 5))
    assert len(actual) == len(rows)
    assert_columns_preserved(actual)


def test_downweights_declared_language_contradicted_by_crawl(spark, model):
    crawl = [(None, None, page("de", declared="en"))] * 50 + [
        (None, None, page("en", declared="en"))
    ] * 5
    result_df = identify_languages(
        pages(spark, [(1, None, page(None, declared="en")), *crawl]), model
    )
    assert result_df.where("page_id = 1").first().lang == "de"


def test_handles_ties_and_empty_input(spark, model):
    blank_page_df = pages(spark, [(1, None, None)])
    assert model.languages == ["de", "en", "fr"]
    assert identify_languages(blank_page_df, model).first()[2:4] == (
        "de",
        pytest.approx(1 / 3),
    )
    assert identify_languages(pages(spark, []), model).collect() == []
    assert (
        identify_languages(
            blank_page_df,
            fit_language_model(spark.createDataFrame([], LABELLED_SCHEMA)),
        )
        .first()
        .lang
        is None
    )
