"""Test quality rules against a Python reference and the likelihood ratio on held-out text."""

import math
from collections import Counter

import pytest

from spanwatch.llm import quality, queries
from tests.llm import corpus
from tests.llm.corpus import documents, create_df, prose, split_words

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_metrics(text: str | None) -> list:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_indices = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return [
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_indices),
        len(words) < 50 or 2 * len(repeated_indices) > len(words),
    ]


def test_metrics_match_python_reference(spark):
    texts = [prose(size, size, ["a", "b", "c#", "\n", "d\n"]) for size in range(70)]
    texts += [
        prose(1, 49),
        prose(1, 50),
        prose(2, 200_000),
        "a a a a",
        "x\n \n \nx\nx\r\n",
    ]
    texts += [
        f"{prose(3, 25)} {prose(4, n_unique)} {prose(3, 25)}" for n_unique in (49, 50)
    ]
    rows = corpus.with_edge_case_rows(texts)
    docs = corpus.with_clashing_columns(
        documents(spark, rows), "n_words", "KEPT", "trusted"
    )
    ratios = quality.fit_log_ratios(docs, create_df(spark, [], "doc_id long"))

    actual = quality.evaluate_quality(docs, ratios).collect()

    corpus.assert_columns_passed_through(actual)
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    for row in actual:
        assert [row[name] for name in METRIC_COLUMNS] == reference_metrics(row.text)
        assert (row.log_ratio, row.kept) == (0, not row.base_failed)


def test_log_ratio_matches_manual_calculation(spark):
    docs = documents(spark, [(1, "good"), (2, "bad"), (3, "bad"), (4, "good")])
    trusted_ids = create_df(spark, [(1,), (1,), (None,), (99,)], "doc_id long")
    assert not any(quality.fit_log_ratios(docs, trusted_ids))
    ratios = quality.fit_log_ratios(
        docs, trusted_ids, buckets=1024, smoothing=2 / 1024, noise=0
    )
    actual = {
        row.text: row.log_ratio
        for row in quality.evaluate_quality(docs, ratios).collect()
    }
    # Each of the four n-grams has a raw probability of 0.25, so it gets 0.5 of the 2 pseudo-counts.
    expected = {"good": math.log(1.5 / 4 / 0.25), "bad": math.log(0.5 / 4 / 0.25)}
    assert actual == pytest.approx(expected, abs=1e-5)


def test_predictions_match_held_out_sample_labels(spark, samples):
    docs = spark.read.parquet(f"{samples}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{samples}/sf0.01/labels.parquet")
    ratios = quality.fit_log_ratios(
        docs, labels.filter("quality = 1 AND doc_id % 2 = 0")
    )
    evaluated_df = quality.evaluate_quality(docs, ratios).join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    confusion = Counter(
        evaluated_df.filter("NOT base_failed").select("quality", "kept").collect()
    )
    assert set(confusion) == {(1, True), (0, False)}


def test_plan_has_no_python_udfs_or_shuffles(spark, samples):
    plan = (
        queries.judge_quality(spark, f"{samples}/sf0.001")
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert not any(node in plan.toString() for node in ("Python", "Arrow", "Exchange"))


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    assert (
        quality.evaluate_quality(docs, quality.fit_log_ratios(docs, docs)).collect()
        == []
    )
