"""Tests for detecting and redacting PII and quasi-identifiers. All names, addresses and numbers are fictitious."""

import re
from hashlib import sha256
from math import log

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from statloom.llm.frames import BROADCAST_BYTES_SETTING
from statloom.llm.identifiers import IDENTIFIER_KINDS, find_identifiers
from statloom.llm.queries import personal_data
from statloom.llm.sanitising import RedactionPolicy, disclosure_risks, sanitise
from tests.llm.support import (
    assert_columns_preserved,
    create_documents_df,
    generate_text,
    redact_unique_words,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, override_spark_conf

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"@.-+ (é😀_a",
    "b.c",
    "1",
    "255",
    "256",
    "007",
    "1.2.",
    "4111111111111111",
    "+1 555",
    "0100",
]


def is_valid(kind: str, candidate: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", candidate)]
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(reversed(digits))
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in candidate.split("."))
    return {
        "email": True,
        "card": 14 <= len(digits) <= 19 and luhn_sum % 10 == 0,
        "phone": 10 <= len(digits) <= 15,
    }[kind]


def find_expected_pii_spans(text: str) -> list[tuple]:
    matches = (
        (kind, match)
        for kind, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return sorted(
        ((kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])),
        key=lambda s: s[1],
    )


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
@hypothesis_settings(max_examples=2000, deadline=None)
def test_identifiers_match_reference_regexes(text):
    assert find_identifiers(text) == find_expected_pii_spans(text)


@pytest.mark.parametrize("filler", ["a", "1", "1 ", "@a", "+1", "1.", " @a.b"])
def test_avoids_quadratic_time_on_long_repetitive_input(filler):
    text = f"{filler * 300_000}, ann@example.org"
    assert find_identifiers(text)[-1] == ("email", len(text) - 15, len(text))


def test_detects_and_redacts_pii_in_sample_documents(spark, sample_dir):
    texts = load_sample_texts(sample_dir)
    actual = personal_data(spark, sample_dir).collect()
    assert len(actual) == len(texts)
    for row in actual:
        spans = find_expected_pii_spans(texts[row.doc_id])
        span_strings = [":".join(map(str, span)) for span in spans]
        assert [row[f"n_{kind}"] for kind in IDENTIFIER_KINDS] == [
            sum(span[0] == kind for span in spans) for kind in IDENTIFIER_KINDS
        ]
        assert row.base_sha256 == sha256(",".join(span_strings).encode()).hexdigest()
        assert set(span_strings) <= set(row.spans.split(","))
        assert not find_expected_pii_spans(row.text)
        assert spans or row.text == texts[row.doc_id]


def generate_pii_documents() -> list[tuple]:
    """Return three distinct documents with a person's contact details, one with only their name, and many unrelated ones."""
    texts = [
        f"{generate_text(seed, 3)} write to Quillon in 48213 Elmwick at q@example.org"
        for seed in range(3)
    ]
    return list(
        enumerate(
            [
                *texts,
                "ask quillon",
                *(
                    f"write to us in town at {generate_text(n, 5)}"
                    for n in range(9, 205)
                ),
            ]
        )
    )


def test_disclosure_risk_is_pmi_divided_by_information_content(spark):
    risks = dict(
        disclosure_risks(create_documents_df(spark, generate_pii_documents())).collect()
    )
    information_content = -log(3 / 201)
    assert risks["elmwick"] == pytest.approx(1)
    assert risks["quillon"] == pytest.approx(
        log((3 / 201) / (3 / 201 * 4 / 201)) / information_content
    )
    assert risks["write"] == pytest.approx(0, abs=0.01)


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_generalises_or_redacts_quasi_identifiers_across_corpus(spark, broadcast_bytes):
    policy = RedactionPolicy(taxonomy={"elmwick": "elmshire", "elmshire": "town"})
    with override_spark_conf(spark, {BROADCAST_BYTES_SETTING: broadcast_bytes}):
        actual = {
            row.doc_id: row
            for row in sanitise(
                create_documents_df(spark, generate_pii_documents()), policy
            ).collect()
        }
    assert (
        actual[0].text
        == f"{redact_unique_words(generate_text(0, 3), [])} write to [REDACTED] in [REDACTED] town at [EMAIL]"
    )
    assert [span.kind for span in actual[0].spans] == ["term"] * 6 + ["email"]
    assert (actual[3].text, list(map(tuple, actual[3].spans))) == (
        "ask [REDACTED]",
        [("term", 4, 11)],
    )
    assert all(
        actual[doc_id].text == text for doc_id, text in generate_pii_documents()[4:]
    )


def test_associates_name_and_email_at_opposite_ends_of_document(spark):
    bodies = [generate_text(seed, 40) for seed in range(200)]
    texts = [*(f"Quillon {body} q@example.org" for body in bodies[:5]), *bodies]
    docs_df = create_documents_df(spark, enumerate(texts))
    expected = [*(f"[REDACTED] {body} [EMAIL]" for body in bodies[:5]), *bodies]
    assert_same_rows(
        sanitise(docs_df).select("doc_id", "text"), list(enumerate(expected))
    )
    assert dict(disclosure_risks(docs_df).collect())["quillon"] == pytest.approx(1)


def test_partially_masks_number_when_prefix_is_not_identifying(spark):
    rows = [
        *generate_pii_documents(),
        *((doc_id, f"depot {48000 + doc_id}") for doc_id in range(300, 340)),
    ]
    assert (
        " in 48### "
        in sanitise(create_documents_df(spark, rows)).where("doc_id = 0").first().text
    )


def test_treats_protected_terms_as_entities_and_redacts_names_in_duplicates(spark):
    texts = [
        f"{generate_text(seed, 4)} takes Zorvex for Blue_Fever" for seed in range(3)
    ]
    texts += ["Mira Stone, +1 (555) 010-0199"] * 20 + [
        f"it takes time for {generate_text(seed, 3)}" for seed in range(9, 60)
    ]
    actual = sanitise(
        create_documents_df(spark, enumerate(texts)),
        RedactionPolicy(protected=frozenset({"blue_fever"})),
    ).collect()
    assert (
        actual[0].text
        == f"{redact_unique_words(generate_text(0, 4), texts[3:])} takes [REDACTED] for [PROTECTED]"
    )
    assert {row.text for row in actual[3:23]} == {"[REDACTED] [REDACTED], [PHONE]"}


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_redacts_low_support_name_only_in_documents_containing_its_entity(
    spark, broadcast_bytes
):
    texts = ["call Mira Stone, +1 (555) 010-0199", "a stone", *["call a friend"] * 2000]
    with override_spark_conf(spark, {BROADCAST_BYTES_SETTING: broadcast_bytes}):
        result_df = sanitise(create_documents_df(spark, enumerate(texts))).select(
            "doc_id", "text"
        )
        assert_same_rows(
            result_df,
            list(enumerate(["call [REDACTED] [REDACTED], [PHONE]", *texts[1:]])),
        )


def test_handles_edge_case_rows(spark, cluster_like):
    long_text = generate_text(1, 200_000)
    cases = [
        (1, None, None),
        (2, "", ""),
        (None, "😀 10.0.0.1", "😀 [IP]"),
        *[(3, "4111111111111111@10.0.0.1 x", "[EMAIL] [REDACTED]")] * 2,
        (
            3,
            f"{long_text} 4111 1111 1111 1111",
            f"{redact_unique_words(long_text, [])} [CARD]",
        ),
    ]
    actual = sanitise(
        with_conflicting_columns(
            create_documents_df(spark, [row[:2] for row in cases]), "spans"
        )
    ).collect()
    assert_same_rows(
        [row[:2] for row in actual],
        [(doc_id, expected_text) for doc_id, _, expected_text in cases],
    )
    overlapping_spans = [
        ("email", 0, 25),
        ("card", 0, 16),
        ("ip", 17, 25),
        ("term", 26, 27),
    ]
    assert [list(map(tuple, row.spans)) for row in actual[:4]] == [
        [],
        [],
        [("ip", 2, 10)],
        overlapping_spans,
    ]
    assert_columns_preserved(actual)


def test_empty_input_returns_no_rows(spark):
    assert sanitise(create_documents_df(spark, [])).collect() == []
