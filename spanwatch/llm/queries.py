"""Queries that run each corpus operator on a full table in `data_dir` with production settings."""

import uuid
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    col,
    concat_ws,
    inline,
    lower,
    lpad,
    sha2,
    size,
    struct,
    transform,
)

from spanwatch.llm import (
    decontamination,
    language_model,
    line_templates,
    mixing,
    pii,
    quality,
    simhash,
    substrings,
    toxicity,
    vocabulary,
    warc,
)
from spanwatch.llm.columns import held_out, bind_once, words
from spanwatch.llm.pii_candidates import PII_KINDS
from spanwatch.llm.pii_examples import generate_synthetic_examples
from spanwatch.llm.tables import read_documents, read_table
from spanwatch.session import get_shared_dir

SOURCE_WEIGHTS = (5, 2, 1)
MAX_SOURCES = 1_000_000


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive and return the records read back from it."""
    archive_dir = f"{get_shared_dir(spark)}/archive-{uuid.uuid4().hex}"
    warc.write_archive(read_table(spark, data_dir, "pages"), archive_dir)
    return warc.read_records(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "file"
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix the same size as the corpus."""
    docs = read_documents(spark, data_dir)
    mix_plan = mixing.plan_mix(docs, assign_source_weights(docs))
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def score_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under models trained on 90% of the documents."""
    docs = read_documents(spark, data_dir).withColumn("held_out", held_out(10))
    word_counts = vocabulary.count_words(docs.filter(~held_out(10)))
    vocab = vocabulary.fit_vocabulary(word_counts)
    encoded = vocabulary.encode_documents(docs, vocab)
    model = language_model.train_language_model(
        encoded.filter(~held_out(10)), vocab.lexicon
    )
    return language_model.score_documents(
        docs, encoded, model, word_counts, vocab
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def drop_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template recurs across documents."""
    cleaned = line_templates.drop_recurring_lines(read_documents(spark, data_dir))
    return cleaned.select("doc_id", "n_lines", "n_dropped", "kept_text")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    grouped = simhash.find_near_duplicates(read_documents(spark, data_dir))
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return grouped.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and filter flags, using documents labelled good as the trusted set."""
    docs = read_documents(spark, data_dir)
    log_ratios = quality.fit_log_ratios(docs, read_trusted_ids(spark, data_dir))
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = quality.evaluate_quality(docs, log_ratios)
    return evaluated.select("doc_id", *metric_cols, "base_failed", "kept", "log_ratio")


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of `certain` PII spans, plus all detected spans."""
    docs = read_documents(spark, data_dir)
    detections = pii.detect_pii(
        docs, pii.train_span_model(generate_synthetic_examples(docs))
    )
    certain_spans = F.filter("spans", lambda span: span["certain"])

    def count_certain_spans(kind: str) -> Column:
        return size(F.filter(certain_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def serialize_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return detections.select(
        "doc_id",
        *[count_certain_spans(kind).alias(f"n_{kind}") for kind in PII_KINDS],
        sha2(serialize_spans(certain_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked benchmark items and minimum edit distance."""
    docs = read_documents(spark, data_dir)
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.find_leaks(docs, benchmark).select(
        "doc_id",
        "contaminated",
        size("leaks").cast("long").alias("n_items"),
        col("leaks.item_id").alias("item_ids"),
        array_min("leaks.distance").alias("min_distance"),
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained on 80% of the labels."""
    docs = read_documents(spark, data_dir)
    model = toxicity.train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out(5))
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out(5).alias("held_out"), "score", predicted)


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages, returning per-document word counts and a digest of the rest."""

    def summarize(kept_words: Column) -> Column:
        return struct(
            (size(kept_words) + col("n_removed")).alias("n_words"),
            "n_removed",
            sha2(concat_ws(" ", kept_words), 256).alias("kept_sha256"),
        )

    deduplicated = substrings.remove_duplicate_substrings(
        read_documents(spark, data_dir)
    )
    return deduplicated.select(
        "doc_id", inline(array(bind_once(words("kept_text"), summarize)))
    )


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ids of documents labelled as good quality."""
    return read_table(spark, data_dir, "labels").filter("quality = 1").select("doc_id")


def assign_source_weights(docs: DataFrame) -> dict[str | None, int]:
    """Assign `SOURCE_WEIGHTS` round-robin to the sources, sorted by code point with null last."""
    sources = [
        row.source for row in docs.select("source").distinct().take(MAX_SOURCES + 1)
    ]
    if len(sources) > MAX_SOURCES:
        raise ValueError(f"A mix can have at most {MAX_SOURCES} sources")
    return dict(
        zip(sorted(sources, key=lambda s: (s is None, s)), cycle(SOURCE_WEIGHTS))
    )
