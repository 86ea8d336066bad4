"""Detect and redact email addresses, IP addresses, card numbers and phone numbers.

Generators propose overlapping candidate spans. Those that pass strict validation are always
accepted. Gradient-boosted trees classify the rest by format and context, using per-kind thresholds
calibrated on held-out examples. The trees are compiled into a single SQL expression, so inference
uses only built-in functions.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    greatest,
    inline,
    lead,
    lit,
    row_number,
    sort_array,
    struct,
    substr,
    when,
)

from spanwatch.llm.columns import document_key, null_to_empty, uniform, join_results
from spanwatch.llm.pii_candidates import PII_KINDS, features, generate_candidates
from spanwatch.session import materialize

TARGET_PRECISION = 0.98
_TREES, _DEPTH, _STEP = 12, 5, 0.4
_CALIBRATION_FRACTION = 0.25
_EXAMPLES_PER_TASK = 100_000
_SPANS_TYPE = (
    "array<struct<start: long, rank: long, end: long, kind: string, certain: boolean>>"
)


@dataclass(frozen=True)
class SpanModel:
    """SQL computing a candidate's probability from its `features` array, plus per-kind thresholds."""

    probability_sql: str
    thresholds: Mapping[str, float]


def train_span_model(
    examples: DataFrame, precision: float = TARGET_PRECISION
) -> SpanModel:
    """Train on rows with a unique `key`, a `text` and labeled `spans` (`kind`, `start`, `end`).

    A quarter of the examples is held out for calibration. Each kind's threshold is the lowest whole
    percentage, at least 50, at which its held-out candidates reach `precision`. If there is none,
    only `certain` spans of that kind are accepted.
    """
    labels = (
        examples.select("key", inline("spans")).distinct().withColumn("label", lit(1.0))
    )
    candidates = materialize(
        generate_candidates(examples.select("key", "text"))
        .filter(~col("certain"))
        .join(labels, ["key", "kind", "start", "end"], "left")
        .fillna(0.0, ["label"])
        .coalesce(examples.count() // _EXAMPLES_PER_TASK + 1)
        .sortWithinPartitions("key", "generator", "start")
        .select("key", "kind", "label", array(*features()).alias("features"))
    )
    is_held_out = uniform("key") < _CALIBRATION_FRACTION
    train_set = candidates.filter(~is_held_out).withColumn(
        "features", array_to_vector("features")
    )
    if train_set.isEmpty():
        return SpanModel("0D", {})
    classifier = GBTClassifier(maxIter=_TREES, maxDepth=_DEPTH, stepSize=_STEP, seed=0)
    probability_sql = _model_to_sql(classifier.fit(train_set))

    cumulative_window = Window.partitionBy("kind").orderBy(desc("percent"))
    thresholds = (
        candidates.filter(is_held_out)
        .groupBy("kind", floor(100 * expr(probability_sql)).alias("percent"))
        .agg(F.sum("label").alias("right"), count("*").alias("taken"))
        .withColumn(
            "reached",
            F.sum("right").over(cumulative_window)
            / F.sum("taken").over(cumulative_window),
        )
        .withColumn(
            "lowest", greatest(lead("percent").over(cumulative_window) + 1, lit(50))
        )
        .filter((col("reached") >= precision) & (col("percent") >= 50))
        .groupBy("kind")
        .agg(F.min("lowest") / 100)
    )
    return SpanModel(probability_sql, dict(thresholds.collect()))


def detect_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add `spans` and `redacted_text`, in which each span is replaced by a tag such as `<email>`.

    A span has `start` and `end` (zero-based code point offsets, end exclusive), its `kind`, that
    kind's `rank`, and `certain`, which is true if it passed strict validation. Spans are sorted by
    start and rank. All `certain` spans are kept, even if they overlap. A span accepted by the model
    is kept if it overlaps no `certain` span and has the highest probability in its cluster of
    transitively overlapping spans.

    Null and empty texts have no spans and an empty redacted text. Ids may be null, and duplicate
    rows get the same result. Existing columns with the output names are overwritten.
    """
    is_certain = col("certain")
    rank = array_position(lit(PII_KINDS), col("kind"))
    threshold = lit([model.thresholds.get(kind, 2.0) for kind in PII_KINDS])[
        rank.cast("int") - 1
    ]
    # Use explode to stop Spark from inlining the feature expressions into every tree node.
    candidates = generate_candidates(
        docs.select(document_key().alias("key"), "text")
    ).withColumn("features", explode(array(array(*features()))))
    accepted = candidates.withColumns(
        {"probability": expr(model.probability_sql), "rank": rank}
    ).filter(is_certain | (col("probability") >= threshold))
    span = struct("start", "rank", "end", "kind", "certain")
    doc_spans = (
        _resolve_overlaps(accepted)
        .groupBy("key")
        .agg(collect_list(span).alias("spans"))
    )

    def build_output(result: Column) -> Column:
        spans = sort_array(coalesce(result["spans"], array().cast(_SPANS_TYPE)))
        return struct(spans.alias("spans"))

    annotated = join_results(docs, doc_spans, build_output)
    return annotated.withColumn(
        "redacted_text", _redact_spans(null_to_empty("text"), col("spans"))
    )


def _model_to_sql(model: GBTClassificationModel) -> str:
    def parse_node(lines: Iterator[str]) -> str:
        line = next(lines).strip()
        if not (split := re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line)):
            return line.removeprefix("Predict: ") + "D"
        left = parse_node(lines)
        _ = next(lines)
        right = parse_node(lines)
        return f"if(features[{split[1]}] <= {split[2]}D, {left}, {right})"

    trees = [
        parse_node(iter(tree.toDebugString.splitlines()[1:])) for tree in model.trees
    ]
    terms = ", ".join(
        f"{weight}D * {tree}" for weight, tree in zip(model.treeWeights, trees)
    )
    # Summing an array keeps the trees out of generated code, which would be too long to compile.
    return f"1 / (1 + exp(-2 * aggregate(array({terms}), 0D, (total, term) -> total + term)))"


def _resolve_overlaps(spans: DataFrame) -> DataFrame:
    """Resolve overlaps using window functions over each document's sorted spans."""
    is_certain = col("certain")
    start = col("start")
    end = col("end")
    doc_window = Window.partitionBy("key")
    sort_cols = ["start", "generator"]
    preceding = doc_window.orderBy(*sort_cols).rowsBetween(
        Window.unboundedPreceding, -1
    )
    following = doc_window.orderBy(*map(desc, sort_cols)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    overlaps_certain = (F.max(when(is_certain, end)).over(preceding) > start) | (
        F.min(when(is_certain, start)).over(following) < end
    )
    priority_order = [desc("probability"), start - end, *sort_cols]
    cluster_window = Window.partitionBy("key", "cluster").orderBy(*priority_order)
    return (
        spans.withColumn("blocked", overlaps_certain)
        .filter("certain OR blocked IS NOT TRUE")
        .withColumn("opens", F.max(end).over(preceding) <= start)
        .withColumn("cluster", count_if("opens").over(doc_window.orderBy(*sort_cols)))
        .withColumn("place", row_number().over(cluster_window))
        .filter("certain OR place = 1")
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    def redact_span(acc: Column, span: Column) -> Column:
        gap = substr(text, acc["end"] + 1, span["start"] - acc["end"])
        redacted = concat(acc["text"], gap, lit("<"), span["kind"], lit(">"))
        return struct(
            when(span["start"] >= acc["end"], redacted)
            .otherwise(acc["text"])
            .alias("text"),
            greatest(acc["end"], span["end"]).alias("end"),
        )

    def append_remainder(acc: Column) -> Column:
        return concat(acc["text"], substr(text, acc["end"] + 1))

    initial_acc = struct(lit("").alias("text"), lit(0).cast("long").alias("end"))
    return aggregate(spans, initial_acc, redact_span, append_remainder)
