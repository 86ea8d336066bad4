"""Five-stage pipeline from raw documents to a training mix; each stage feeds the next."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from spanwatch.llm import decontamination, line_templates, mixing, quality, simhash
from spanwatch.llm.queries import assign_source_weights, read_trusted_ids
from spanwatch.llm.tables import read_documents, read_table
from spanwatch.session import get_shared_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty ones.

    Like every stage but the last, it returns only `COLUMNS`, and empty input gives empty output.
    """
    log_ratios = quality.fit_log_ratios(docs, read_trusted_ids(spark, data_dir))
    return quality.evaluate_quality(docs, log_ratios).filter("kept").select(COLUMNS)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove recurring lines from each document. No rows are dropped; null text becomes empty.

    The first document keeps them; otherwise a large near-duplicate group would lose all its text.
    """
    cleaned = line_templates.drop_recurring_lines(docs, keep_first=True)
    updated_columns = {
        "text": col("kept_text"),
        "n_chars": length("kept_text").cast("long"),
    }
    return cleaned.withColumns(updated_columns).select(COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the document with the smallest id."""
    return simhash.drop_near_duplicates(docs.select(COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty documents are kept."""
    flagged = decontamination.find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    return flagged.filter("NOT contaminated").select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Build the training mix: one row each time a document is sampled, with its `epoch`."""
    mix_plan = mixing.plan_mix(docs, assign_source_weights(docs))
    return mixing.apply_mix(mix_plan).select(*COLUMNS, "epoch")


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", drop_boilerplate),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`; each writes Parquet to the shared directory."""
    output_dir = f"{get_shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_dir}/{name}")
    return docs
