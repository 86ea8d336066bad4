"""Test that rule-based spans match reference regexes and the tree model adds only PII spans.

All addresses and numbers in these tests are synthetic.
"""

import random
import re
from collections import Counter

import pytest

from spanwatch.llm import pii
from spanwatch.llm.pii_examples import generate_synthetic_examples
from tests.llm import corpus
from tests.llm.corpus import documents, prose


def extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def is_card(value: str) -> bool:
    luhn_terms = [
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(extract_digits(value)[::-1])
    ]
    return 12 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(spark, enumerate(map(prose, range(50))))
    return pii.train_span_model(generate_synthetic_examples(docs))


def test_rule_based_spans_match_reference_regexes(spark, model):
    fragments = ["a@b.cd", "+1", "(2)", "255", "256", "007", "1.2.3.4", *"_@.- 😀x"]
    fragments += ["4111 1111 1111 1111", "+44 20 7946 0000", "000000", "\n", "9" * 25]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=25)) for seed in range(400)
    ]
    rows = corpus.with_edge_case_rows(texts) + [
        (None, texts[0]),
        (1, texts[1]),
        (1, texts[2]),
    ]
    docs = corpus.with_clashing_columns(
        documents(spark, rows), "spans", "redacted_text", "kind"
    )

    actual = pii.detect_pii(docs, model).collect()

    corpus.assert_columns_passed_through(actual)
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    for row in actual:
        assert [
            (s.kind, s.start, s.end) for s in row.spans if s.certain
        ] == reference_spans(row.text)
        for model_span in (span for span in row.spans if not span.certain):
            assert (
                sum(
                    s.start < model_span.end and model_span.start < s.end
                    for s in row.spans
                )
                == 1
            )


REDACTIONS = {
    "mail jo [at] example [dot] org today": "mail <email> today",
    "ring (212) 555-0147 or 020 7946 0958.": "ring <phone> or <phone>.",
    "😀 from 2001:db8:85a3::7334 and 10.0.0.1": "😀 from <ip> and <ip>",
    "mistyped 4111 1111 1111 1112 there": "mistyped <card> there",
    "tel: 2125550147 for order 2125550147": "tel: <phone> for order 2125550147",
    "+4111 1111 1117 is both": "<phone> is both",
}
CLEAN_TEXTS = [
    "on 2024-03-27 at 09:41:07",
    "version 3.10.2, pages 10-25, from 1998-2004",
    "ISBN 978-3-161-48410-1 costs 1 200 000",
    "tracking 9400111899223817",
    "std::vector at 52.520008",
    "Licensed under version 2.0.",
]


def test_model_redacts_additional_formats_and_preserves_clean_text(spark, model):
    expected = REDACTIONS | {text: text for text in CLEAN_TEXTS} | {None: ""}
    result_df = pii.detect_pii(documents(spark, enumerate(expected)), model)
    assert {row.text: row.redacted_text for row in result_df.collect()} == expected
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_accuracy_on_held_out_examples(spark, model):
    held_out_df = generate_synthetic_examples(
        documents(spark, [(1, prose(99))]), 7000
    ).filter("key >= 6000")
    docs = held_out_df.selectExpr("key doc_id", "text", "spans truth")
    rows = pii.detect_pii(docs, model).collect()
    assert sum(bool(row.spans) == bool(row.truth) for row in rows) >= 0.95 * len(rows)


def test_long_repetitive_text_is_processed_in_linear_time(spark, model):
    text = (
        f"{'a' * 300_000} @ {'1 ' * 100_000}x {'b.' * 100_000} "
        + "me@example.org " * 2000
    )
    (row,) = pii.detect_pii(documents(spark, [(1, text)]), model).collect()
    assert row.redacted_text == text.replace("me@example.org", "<email>")


def test_handles_empty_training_data_and_input(spark):
    empty_df = documents(spark, [])
    untrained_model = pii.train_span_model(generate_synthetic_examples(empty_df, 0))
    assert pii.detect_pii(empty_df, untrained_model).collect() == []
    docs = documents(spark, [(1, "a@b.cd (212) 555-0147")])
    assert (
        pii.detect_pii(docs, untrained_model).first().redacted_text
        == "<email> (212) 555-0147"
    )
