"""Test that lines whose template recurs across documents are dropped and all others are kept."""

import random
from collections import Counter

import pytest

from spanwatch.llm import line_templates
from tests.llm import corpus
from tests.llm.corpus import VOCABULARY, documents, prose

TREE = line_templates.TemplateTree(min_documents=4)


def page(no: int) -> str:
    """Generate a synthetic page with two unique lines and three boilerplate lines."""
    return "\n".join(
        [
            "All rights  reserved." if no % 2 else "All rights reserved.\r",
            prose(no, 12),
            f"Posted by {VOCABULARY[no]} on day {no} in Travel",
            "",
            f"It was {prose(100 + no, 6)}",
            f"{no + 1} readers liked this {VOCABULARY[no]}",
        ]
    )


def test_variable_fields_become_wildcards(spark, many_partitions):
    docs_df = documents(spark, enumerate(map(page, range(6))))
    results = line_templates.find_recurring_lines(docs_df, TREE).collect()
    assert Counter((row.line_no, row.template, row.n_documents) for row in results) == {
        (0, "All rights reserved.", 6): 6,
        (2, "Posted by <*> on day <*> in Travel", 6): 6,
        (5, "<*> readers liked this <*>", 6): 6,
    }


def make_bylines(count: int) -> list[str]:
    """Generate bylines from a single template, sampling from 500 names and 200 categories."""
    choice = random.Random(0).choice
    names = VOCABULARY[:500]
    categories = VOCABULARY[500:700]
    return [
        f"Posted by {choice(names)} in the category {choice(categories)}"
        for _ in range(count)
    ]


@pytest.mark.parametrize("count", [500, 2000, 10_000, 50_000])
def test_two_fields_remain_wildcards_regardless_of_corpus_size(spark, count):
    recurring_df = line_templates.find_recurring_lines(
        documents(spark, enumerate(make_bylines(count)))
    )
    assert recurring_df.groupBy("template").count().collect() == [
        ("Posted by <*> in the category <*>", count)
    ]


def test_finds_templates_in_leaf_dominated_by_unique_lines(spark):
    rare_lines = [f"Posted by staff on day {i} here" for i in range(10)]
    unique_lines = [f"Posted by {prose(i, 5)}" for i in range(60_000)]
    recurring_df = line_templates.find_recurring_lines(
        documents(spark, enumerate(make_bylines(5000) + rare_lines + unique_lines))
    )
    assert sorted(row.key.doc_id for row in recurring_df.collect()) == list(range(5010))


def test_only_boilerplate_is_dropped(spark):
    rare_texts = [f"Three times only\n{prose(i)}" for i in range(50, 53)]
    long_text = "\n".join(prose(i, 9) for i in range(1000, 21_000))
    texts = [
        *map(page, range(6)),
        *rare_texts,
        "chorus line\n" * 9,
        *[prose(60)] * 5,
        long_text,
    ]
    rows = corpus.with_edge_case_rows(texts) + [
        (None, page(7)),
        (0, page(0)),
        (77, f"{long_text}\n{page(8)}"),
    ]
    docs_df = corpus.with_clashing_columns(
        documents(spark, rows), "kept_text", "leaf", "line"
    )

    cleaned = line_templates.drop_recurring_lines(docs_df, TREE).collect()

    corpus.assert_columns_passed_through(cleaned)
    assert Counter((row.doc_id, row.text) for row in cleaned) == Counter(rows)
    for row in cleaned:
        lines = (row.text or "").split("\n")
        expected = [
            line
            for line in lines
            if not any(marker in line for marker in ("rights", "Posted", "readers"))
        ]
        assert row.kept_text == "\n".join(expected)
        assert (row.n_lines, row.n_dropped) == (len(lines), len(lines) - len(expected))


def test_exact_duplicates_have_lower_document_threshold_than_templates(spark):
    notices = ["All rights reserved.", "Licensed under CC BY-NC 4.0."]
    bodies = [
        f"{prose(i)}\nThank you.\nLast changed on day {i} of the year" for i in range(3)
    ]
    below_threshold_texts = [f"{prose(10)}\n{prose(i)}" for i in (11, 12)]
    texts = ["\n".join([text, *notices]) + " " * i for i, text in enumerate(bodies)]
    docs_df = documents(spark, enumerate(texts + below_threshold_texts))

    cleaned = line_templates.drop_recurring_lines(docs_df).orderBy("doc_id").collect()

    assert [row.kept_text for row in cleaned] == bodies + below_threshold_texts


def test_keep_first_preserves_lines_in_first_document(spark):
    docs_df = documents(spark, enumerate(map(page, range(4))))
    cleaned_df = line_templates.drop_recurring_lines(docs_df, TREE, keep_first=True)
    assert [row.n_dropped for row in cleaned_df.orderBy("doc_id").collect()] == [
        0,
        3,
        3,
        3,
    ]


def test_numeric_lines_are_dropped_only_on_exact_match(spark):
    docs_df = documents(spark, [(i, f"{i} {i * i} {i + 7}\n1 2 3 4") for i in range(5)])
    cleaned = line_templates.drop_recurring_lines(docs_df, TREE).collect()
    assert all(row.kept_text == row.text.split("\n")[0] for row in cleaned)


def test_empty_table(spark):
    assert line_templates.drop_recurring_lines(documents(spark, [])).collect() == []
