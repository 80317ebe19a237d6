"""Tests for near-duplicate grouping against a brute-force all-pairs comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations
from math import comb

import pytest

from statloom.llm import near_duplicates
from statloom.llm.frames import BROADCAST_BYTES_SETTING
from statloom.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from statloom.llm.queries import near_duplicate_groups
from tests.llm.support import (
    assert_columns_preserved,
    create_documents_df,
    replace_random_words,
    generate_text,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, override_spark_conf
from tests.test_components import compute_expected_components


def get_shingles(text: str | None, width: int) -> set[tuple]:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


def deduplicate_brute_force(
    texts: dict[int, str | None], width: int, threshold: Fraction = Fraction(4, 5)
) -> list[tuple]:
    shingles = {doc_id: get_shingles(text, width) for doc_id, text in texts.items()}
    overlaps = (
        (a, b, len(shingles[a] & shingles[b])) for a, b in combinations(shingles, 2)
    )
    edges = [
        (a, b)
        for a, b, overlap in overlaps
        if overlap
        and overlap >= threshold * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    return [
        (doc_id, len(shingles[doc_id]), component_id, doc_id == component_id)
        for doc_id, component_id in compute_expected_components(shingles, edges).items()
    ]


def shuffle_and_assign_ids(texts: list) -> dict[int, str | None]:
    random.Random(0).shuffle(texts)
    return dict(enumerate(texts, start=-5))


def test_sample_document_groups_match_brute_force(spark, sample_dir):
    assert_same_rows(
        near_duplicate_groups(spark, sample_dir),
        deduplicate_brute_force(load_sample_texts(sample_dir), 2),
    )


@pytest.mark.parametrize(
    ("width", "threshold"), [(2, Fraction(4, 5)), (5, Fraction(3, 5))]
)
def test_matches_brute_force_for_borderline_pairs_chains_and_large_groups(
    spark, cluster_like, width, threshold
):
    texts = [
        None,
        "",
        " ",
        "One",
        "one",
        "É",
        "é",
        "a b c d e",
        "a b c d e f",
        "a b c d e f g h",
        "a\tb\nc  d e",
    ]
    texts += [
        replace_random_words(generate_text(seed, 100), seed, num_edits)
        for seed in range(40)
        for num_edits in (0, 4 + seed % 5)
    ]
    chain_words = generate_text(100, 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        replace_random_words(generate_text(101, 120), seed, 1 + seed % 9)
        for seed in range(150)
    ]
    texts += [
        f"{generate_text(102, 100)} {generate_text(seed // 2, 8 + seed // 3)}"
        for seed in range(200, 320)
    ]
    texts += [
        f"{generate_text(103, 100)} {generate_text(seed, 10 + seed % 30)}"
        for seed in range(100)
    ]
    texts += [generate_text(104, 30)] * 50 + [
        generate_text(105, 60_000),
        replace_random_words(generate_text(105, 60_000), 1, 500),
    ]
    corpus = shuffle_and_assign_ids(texts)
    with override_spark_conf(spark, {BROADCAST_BYTES_SETTING: "0"}):
        result_df = find_near_duplicates(
            create_documents_df(spark, corpus.items()), width, float(threshold)
        )
    assert_same_rows(result_df, deduplicate_brute_force(corpus, width, threshold))


def test_large_groups_and_shared_passages_require_few_comparisons(spark, monkeypatch):
    pair_counts = []
    original_confirmed = near_duplicates._NearDuplicateSearch._confirmed

    def confirmed_spy(search, pairs_df):
        pair_counts.append(pairs_df.count())
        return original_confirmed(search, pairs_df)

    monkeypatch.setattr(
        near_duplicates._NearDuplicateSearch, "_confirmed", confirmed_spy
    )
    texts = [
        replace_random_words(generate_text(0, 200), seed, 3) for seed in range(1500)
    ]
    texts += [
        f"{generate_text(1, 100)} {generate_text(seed, 20 + seed % 60)}"
        for seed in range(2, 1502)
    ]
    result_df = find_near_duplicates(
        create_documents_df(spark, enumerate(texts)), shingle_words=2
    )
    assert result_df.where("kept").count() == 1501
    num_intra_group_pairs = 2 * comb(1500, 2)
    assert sum(pair_counts) < num_intra_group_pairs / 100


def test_handles_null_ids_duplicate_ids_and_duplicate_rows(spark):
    text_a, text_b, text_c = (generate_text(seed, 60) for seed in range(3))
    rows = [
        (1, text_a),
        (1, text_a),
        (2, text_a),
        (2, text_b),
        (3, text_b),
        (None, text_a),
        (4, text_c),
        (5, None),
    ]
    assert_same_rows(
        find_near_duplicates(create_documents_df(spark, rows)).select(
            "doc_id", "component_id", "kept"
        ),
        [
            *[(1, 1, True), (2, 1, False)] * 2,
            (3, 1, False),
            (None, None, True),
            (4, 4, True),
            (5, 5, True),
        ],
    )
    deduplicated_rows = drop_near_duplicates(
        with_conflicting_columns(create_documents_df(spark, rows))
    ).collect()
    assert_same_rows(
        [row[:2] for row in deduplicated_rows],
        [(1, text_a), (None, text_a), (4, text_c), (5, None)],
    )
    assert_columns_preserved(deduplicated_rows)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).count() == 0
