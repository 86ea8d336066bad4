"""Test that segment filtering with Myers' edit distance matches a dynamic programming reference."""

import random
from collections import Counter

import pytest

from spanwatch.llm import decontamination, queries
from tests.llm import corpus
from tests.llm.corpus import documents, create_df, prose, split_words

ITEM_SCHEMA = "item_id long, text string"


def reference_edit_distance(pattern: list, text: list) -> int:
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, start=1):
        previous_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    previous_row[j] + (pattern_token != text_token),
                    previous_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = ["other"] * rng.randrange(2)
    return " ".join(words)


def test_bit_parallel_distance_matches_reference():
    rng = random.Random(0)
    for _ in range(200):
        pattern, text = (
            rng.choices(range(3), k=rng.randrange(min_length, 90))
            for min_length in (1, 0)
        )
        assert decontamination.substring_edit_distance(
            pattern, text
        ) == reference_edit_distance(pattern, text)


@pytest.mark.parametrize("block_bytes", [decontamination.BLOCK_BYTES, 300])
def test_finds_items_within_edit_distance_threshold(spark, block_bytes):
    rng = random.Random(1)
    items = [(i, prose(i, 5 + 3 * i, corpus.VOCABULARY[:12])) for i in range(9)]
    texts = [
        f"{prose(i, i % 4)} {apply_random_edits(items[i % 9][1], rng.randrange(5), rng)} {prose(-i, i % 3)}"
        for i in range(200)
    ]
    rows = corpus.with_edge_case_rows(texts) + [(None, texts[8]), (8, texts[8])]
    docs_df = corpus.with_clashing_columns(
        documents(spark, rows), "leaks", "contaminated"
    )
    benchmark_df = create_df(
        spark, [*items, items[0], (20, None), (21, ""), (22, "one")], ITEM_SCHEMA
    )

    results = decontamination.find_leaks(
        docs_df, benchmark_df, block_bytes=block_bytes
    ).collect()

    corpus.assert_columns_passed_through(results)
    assert Counter((row.doc_id, row.text) for row in results) == Counter(rows)
    for row in results:
        distances = [
            (i, reference_edit_distance(text.split(), split_words(row.text)))
            for i, text in items
        ]
        assert row.leaks == [(i, d) for i, d in distances if d <= (5 + 3 * i) // 5]
        assert row.contaminated == bool(row.leaks)
    assert 100 < sum(row.contaminated for row in results) < 200


def test_handles_case_punctuation_single_lines_and_long_texts(spark):
    item = "What is the name of the longest river on the island?\nAnswer: the Velka"
    cases = {
        "«WHAT is the name of the longest river , on the Island» answer - the Velka.": True,
        f"{prose(1, 200_000)} what is the name of the longest river on the island": True,
        "Answer: the Velka. What is the name of": False,
        "the longest river on the island": False,
    }
    docs_df = documents(spark, enumerate(cases))
    benchmark_df = create_df(spark, [(None, item)], ITEM_SCHEMA)
    results = decontamination.find_leaks(docs_df.coalesce(1), benchmark_df).collect()
    assert [row.leaks for row in results] == [
        [(None, 0)] * has_leak for has_leak in cases.values()
    ]


def test_empty_tables(spark):
    docs_df = documents(spark, [(1, prose(1))])
    empty_benchmark_df = create_df(spark, [], ITEM_SCHEMA)
    assert decontamination.find_leaks(docs_df, empty_benchmark_df).first().leaks == []
    assert (
        decontamination.find_leaks(documents(spark, []), empty_benchmark_df).collect()
        == []
    )


def test_finds_exact_matches_in_sample_documents(spark, samples):
    docs, items = (
        spark.read.parquet(f"{samples}/sf0.01/{name}.parquet").collect()
        for name in ("documents", "benchmark")
    )
    leaks_df = queries.find_benchmark_leaks(spark, f"{samples}/sf0.01").filter(
        "min_distance = 0"
    )
    exact_match_ids = {
        doc.doc_id for doc in docs if any(item.text in doc.text for item in items)
    }
    assert exact_match_ids and exact_match_ids <= {
        row.doc_id for row in leaks_df.collect()
    }
