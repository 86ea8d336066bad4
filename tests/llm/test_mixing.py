"""Test that source mixing approximates each target using full epochs plus a weighted sample."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from spanwatch.llm import mixing
from spanwatch.llm.queries import assign_source_weights
from tests.llm import corpus
from tests.llm.corpus import create_df, prose, split_words

SCHEMA = "doc_id long, text string, source string"


def test_redistributes_excess_until_no_target_exceeds_cap():
    sizes = {"a": 10, "b": 90, "c": 900, "d": 0}
    weights = {"a": 5, "b": 2, "c": 1, "d": 5}
    assert mixing.allocate_source_targets(sizes, weights, 1000) == {
        "a": 30,
        "b": 270,
        "c": 700,
        "d": 0,
    }
    assert mixing.allocate_source_targets(sizes, weights | {"c": 0}, 1000)["c"] == 0


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    docs = create_df(
        spark, [(1, "", s) for s in (None, "b", "é", "B", "", "b")], SCHEMA
    )
    assert assign_source_weights(docs) == {"": 5, "B": 2, "b": 1, "é": 5, None: 2}


def test_sampled_source_sizes_approximate_targets(spark, many_partitions):
    texts = [prose(i, 20 + i % 30) for i in range(300)]
    sources = ["hot", "hot", "hot", "hot", None, "hot", "", "hot", "hot", "mid", "mid"]
    rows = [
        (*row, sources[(row[0] or 0) % 11]) for row in corpus.with_edge_case_rows(texts)
    ]
    rows += [(9100, prose(5, 30), "tiny"), (9101, None, "silent")]
    weights = {"hot": 1, None: 2, "": 1, "mid": 2, "tiny": 5, "silent": 1}
    docs = corpus.with_clashing_columns(
        create_df(spark, rows, SCHEMA), "size", "Target", "copies"
    )

    plan = mixing.plan_mix(docs, weights).collect()

    corpus.assert_columns_passed_through(plan)
    assert Counter((r.doc_id, r.text, r.source) for r in plan) == Counter(rows)
    by_source = defaultdict(list)
    for row in plan:
        assert (row.size, row.taken) == (
            len(split_words(row.text)),
            row.size * row.copies,
        )
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in mixing.allocate_source_targets(
        sizes, weights, sum(sizes.values())
    ).items():
        source_rows, epochs = by_source[source], target // (sizes[source] or 1)
        assert {(row.source_size, row.target) for row in source_rows} == {
            (sizes[source], float(target))
        }
        assert {row.copies for row in source_rows if row.size} <= {
            epochs,
            min(epochs + 1, 3),
        }
        assert abs(sum(row.taken for row in source_rows) - target) <= 80
    assert [row.copies for row in by_source["tiny"] + by_source["silent"]] == [3, 0]
    assert Counter(mixing.plan_mix(docs.repartition(3), weights).collect()) == Counter(
        plan
    )


def test_samples_documents_in_proportion_to_quality(spark):
    docs = create_df(spark, [(i, "a b", "s") for i in range(6000)], SCHEMA)
    quality = lit([None, 1.0, 4.0])[(col("doc_id") % 3).cast("int")]
    plan = mixing.plan_mix(docs, {"s": 1}, share=0.05, quality=quality)
    sampled_counts = Counter(row.doc_id % 3 for row in mixing.apply_mix(plan).collect())
    assert (sampled_counts.total(), sampled_counts[0]) == (300, 0)
    assert 40 < sampled_counts[1] < 85


def test_upsamples_long_document_without_truncation(spark):
    docs = create_df(spark, [(1, prose(1, 200_000), "s")], SCHEMA).withColumn(
        "epoch", lit("mine")
    )
    mixed = mixing.apply_mix(mixing.plan_mix(docs, {"s": 1}, share=2)).collect()
    assert [(row.size, row.epoch) for row in mixed] == [(200_000, 1), (200_000, 2)]


def test_handles_empty_input_and_rejects_missing_weight(spark):
    assert mixing.plan_mix(create_df(spark, [], SCHEMA), {}).collect() == []
    with pytest.raises(ValueError, match="No weight"):
        mixing.plan_mix(create_df(spark, [(1, "a", "s")], SCHEMA), {"t": 1})
