"""Test suffix-automaton substring deduplication against a brute-force n-gram count."""

import hashlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from spanwatch.llm import queries, substrings
from spanwatch.llm.batches import Words
from spanwatch.llm.suffix_automaton import SuffixAutomaton
from tests.llm import corpus
from tests.llm.corpus import documents, prose, split_words


def reference_retained_words(
    texts: list[str | None], size: int
) -> dict[str | None, list[str]]:
    def extract_ngrams(words: list[str]) -> list[tuple]:
        return [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]

    counts = Counter(
        ngram for text in texts for ngram in extract_ngrams(split_words(text))
    )
    retained_by_text = {}
    for text in texts:
        words = split_words(text)
        starts = [
            i for i, ngram in enumerate(extract_ngrams(words)) if counts[ngram] > 1
        ]
        removed_indices = {start + offset for start in starts for offset in range(size)}
        retained_by_text[text] = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
    return retained_by_text


@pytest.mark.parametrize("seed", range(5))
def test_matching_statistics_agree_with_brute_force_search(seed):
    reference = [prose(10 * seed + i, 5 + 9 * i, list("abc")) for i in range(4)]
    query_texts = [*reference, prose(seed + 99, 40, list("abcd")), ""]
    automaton = SuffixAutomaton(
        Words.of(pa.array(reference)), np.array([0, 1, 0, 0], bool)
    )
    corpus_text = "|".join([*reference, reference[1]]).replace(" ", "")

    def get_repeated_suffix_length(text: str) -> int:
        occurrences = sum(
            corpus_text.startswith(text, i) for i in range(len(corpus_text))
        )
        return len(text) if occurrences > 1 else get_repeated_suffix_length(text[1:])

    sequences = [text.replace(" ", "") for text in query_texts]
    expected = [
        get_repeated_suffix_length(text[: end + 1])
        for text in sequences
        for end in range(len(text))
    ]
    assert (
        automaton.matching_statistics(Words.of(pa.array(query_texts))).tolist()
        == expected
    )


@pytest.mark.parametrize(
    "size, limits",
    [
        (35, {}),
        (35, {"broadcast_words": 0}),
        (35, {"broadcast_words": 0, "shard_words": 400}),
        (1, {}),
        (12, {"shard_words": 400}),
    ],
)
def test_all_execution_strategies_match_reference(spark, many_partitions, size, limits):
    shared = [prose(length, length) for length in (34, 35, 36, 70)]
    texts = [
        f"{prose(100 + i, i)}\n{shared[i % 4]}\t{prose(200 + i, i % 7)}"
        for i in range(60)
    ]
    texts += [
        "x " * 35,
        "y " * 36,
        "p q r " * 100,
        f"{prose(1, 40)} and {prose(1, 40)}",
    ]
    texts += [prose(i, 300, list("aaaaaaaaab")) for i in range(9)]
    texts += [f"{prose(2, 60_000)} {shared[3]}", prose(3, 40), prose(3, 40).upper()]
    rows = corpus.with_edge_case_rows(texts) + [(None, f"{prose(4)} {shared[1]}")]
    docs = corpus.with_clashing_columns(
        documents(spark, rows), "removed", "passages", "anchor"
    )

    deduplicated = substrings.remove_duplicate_substrings(
        docs, size, **limits
    ).collect()

    corpus.assert_columns_passed_through(deduplicated)
    assert Counter((row.doc_id, row.text) for row in deduplicated) == Counter(rows)
    expected = reference_retained_words([text for _, text in rows], size)
    for row in deduplicated:
        assert split_words(row.kept_text) == expected[row.text]
        assert row.n_removed == len(split_words(row.text)) - len(expected[row.text])
        assert all(
            span.end < next_span.start
            for span, next_span in zip(row.removed, row.removed[1:])
        )


def test_preserves_whitespace_in_retained_text(spark):
    docs = documents(spark, [(1, " A\n\nb c  d E\tF"), (2, "b c d")])
    deduplicated = (
        substrings.remove_duplicate_substrings(docs, 3).orderBy("doc_id").collect()
    )
    assert [(r.kept_text, r.removed) for r in deduplicated] == [
        (" A\n\nE\tF", [(1, 4)]),
        ("", [(0, 3)]),
    ]


def test_handles_empty_input(spark):
    assert substrings.remove_duplicate_substrings(documents(spark, [])).collect() == []


def test_sample_documents_match_reference(spark, samples):
    docs = spark.read.parquet(f"{samples}/sf0.01/documents.parquet").collect()
    retained_by_text = reference_retained_words([doc.text for doc in docs], 35)
    expected = set()
    for doc in docs:
        n_words = len(split_words(doc.text))
        retained_words = retained_by_text[doc.text]
        digest = hashlib.sha256(" ".join(retained_words).encode()).hexdigest()
        expected.add((doc.doc_id, n_words, n_words - len(retained_words), digest))
    assert (
        set(queries.remove_repeated_passages(spark, f"{samples}/sf0.01").collect())
        == expected
    )


@pytest.mark.parametrize("shard_words", [substrings.SHARD_WORDS, 400])
def test_documents_are_shuffled_only_once(spark, tmp_path, shard_words):
    texts = [
        f"{prose(i, 20)} {prose(-1, 50)} {prose(100 + i, 20)}" for i in range(2, 40)
    ]
    documents(spark, enumerate(texts)).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    result_df = substrings.remove_duplicate_substrings(
        docs, shard_words=shard_words, broadcast_words=0
    )
    assert min(row.n_removed for row in result_df.collect()) == 50
    final_plan = (
        result_df._jdf.queryExecution().executedPlan().finalPhysicalPlan().toString()
    )
    assert final_plan.count("FileScan parquet") == 1
