"""Test that each pipeline stage filters and transforms both typical and edge-case rows."""

from collections import Counter

import pytest

import corpus_pipeline
from spanwatch.llm.tables import SCHEMAS
from tests.llm import corpus
from tests.llm.corpus import create_df, prose

BENCHMARK_ITEM = prose(500, 30)
FOOTER = "Subscribe to our newsletter"


def document(doc_id, text, source="web"):
    return doc_id, text, None, source, text and len(text) or 0


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs = [document(i, f"{prose(i)}\n{FOOTER}") for i in range(20)]
    docs += [
        document(20, "too short"),
        document(21, "again and again " * 40),
        document(22, prose(3).replace("ka", "KA")),
        document(23, f"{prose(23)} {BENCHMARK_ITEM}"),
    ]
    tables = {
        "documents": docs,
        "labels": [(1, 1, 0), (21, 0, 0)],
        "benchmark": [(0, BENCHMARK_ITEM)],
    }
    for name, rows in tables.items():
        create_df(spark, rows, SCHEMAS[name]).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


def test_pipeline_outputs_only_clean_text(spark, data_dir):
    mixed = corpus_pipeline.run(spark, data_dir).orderBy("doc_id").collect()
    texts = [f"{prose(0)}\n{FOOTER}", *map(prose, range(1, 20))]
    assert mixed == [(*document(i, text), 1) for i, text in enumerate(texts)]


EDGE_CASE_ROWS = corpus.with_edge_case_rows([prose(1, 50_000)])
EXPECTED_RETAINED_IDS = {
    "quality_rules": [0, 9000, 9000, 9000, None],
    "line_dedup": [doc_id for doc_id, _ in EDGE_CASE_ROWS],
    "simhash_near_dedup": [0, 1, 4, 5, 6, 9000, 9000, None],
    "benchmark_decontamination": [doc_id for doc_id, _ in EDGE_CASE_ROWS],
    "source_mixing": [0, 4, 5, 6, 9000, 9000, 9000, None],
}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, data_dir, name, stage):
    docs = create_df(
        spark,
        [(*row, None, None, None) for row in EDGE_CASE_ROWS],
        SCHEMAS["documents"],
    )
    docs = corpus.with_clashing_columns(
        docs, "kept", "kept_text", "contaminated", "epoch", "size"
    )
    retained_df = stage(spark, docs, data_dir)
    assert retained_df.columns[:5] == corpus_pipeline.COLUMNS
    assert Counter(row.doc_id for row in retained_df.collect()) == Counter(
        EXPECTED_RETAINED_IDS[name]
    )
    assert stage(spark, docs.limit(0), data_dir).collect() == []
