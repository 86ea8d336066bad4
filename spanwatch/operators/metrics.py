"""Classification metrics for a small, known set of classes."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
)

_SCORE_COLUMNS = ["precision_score", "recall_score", "f1_score"]


def confusion_matrix(
    df: DataFrame,
    label_col: str,
    pred_col: str,
    classes: Sequence,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Count `entries` for every (actual, predicted) class pair per group, including zero counts."""
    cells = [
        struct(
            lit(actual).alias(label_col),
            lit(pred).alias(pred_col),
            count_if((col(label_col) == actual) & (col(pred_col) == pred)).alias(
                "entries"
            ),
        )
        for actual, pred in product(classes, repeat=2)
    ]
    return (
        df.groupBy(*group_cols)
        .agg(array(*cells).alias("cells"))
        .select(*group_cols, inline("cells"))
    )


def accuracy_aggs(label_col: str, pred_col: str) -> list[Column]:
    """Return aggregates for `entries`, `errors`, `accuracy` and `error_rate`; 0 for empty input."""
    total = count("*")
    errors = count_if(col(label_col) != col(pred_col))
    return [
        total.alias("entries"),
        errors.alias("errors"),
        accuracy(label_col, pred_col).alias("accuracy"),
        _share(errors, total).alias("error_rate"),
    ]


def accuracy(label_col: str, pred_col: str) -> Column:
    """Return an aggregate for the fraction of correct predictions; 0 for empty input."""
    return _share(count_if(col(label_col) == col(pred_col)), count("*"))


def f1_score(label_col: str, pred_col: str, label, undefined: float = 0.0) -> Column:
    """Return an aggregate for one class's F1 score, the harmonic mean of precision and recall."""
    is_actual = col(label_col) == label
    is_predicted = col(pred_col) == label
    denominator = count_if(is_actual) + count_if(is_predicted)
    return _share(2 * count_if(is_actual & is_predicted), denominator, undefined)


def weighted_f1(label_col: str, pred_col: str, classes: Sequence) -> Column:
    """Return an aggregate for the mean of the per-class F1 scores, weighted by support."""
    weighted = [
        f1_score(label_col, pred_col, c) * count_if(col(label_col) == c)
        for c in classes
    ]
    return _share(sum(weighted), count("*"))


def classification_report(
    df: DataFrame,
    label_col: str,
    pred_col: str,
    classes: Sequence,
    undefined: float = 0.0,
) -> DataFrame:
    """Compute precision, recall, F1 and support per class, plus 'macro avg' and 'weighted avg'.

    Per-class scores with a zero denominator are set to `undefined`. Every row also includes the
    overall `accuracy`.
    """
    totals = df.agg(
        array(
            *[
                _class_metrics_struct(label_col, pred_col, label, undefined)
                for label in classes
            ]
        ).alias("lines"),
        count("*").alias("entries"),
        accuracy(label_col, pred_col).alias("accuracy"),
    )

    def build_average_sql(label: str, weight: str, total_weight: str) -> str:
        means = [
            f"zeroifnull(try_divide(aggregate(lines, 0D, (sum, line) -> "
            f"sum + line.{score} * {weight}), {total_weight})) AS {score}"
            for score in _SCORE_COLUMNS
        ]
        return f"struct('{label}' AS label, {', '.join(means)}, entries AS support)"

    macro = build_average_sql("macro avg", "1", "size(lines)")
    weighted = build_average_sql("weighted avg", "line.support", "entries")
    return totals.selectExpr(
        f"inline(concat(lines, array({macro}, {weighted})))", "accuracy"
    )


def threshold_scores(
    df: DataFrame, label_col: str, prob_col: str, steps: int = 20
) -> DataFrame:
    """Compute positive-class precision, recall and F1 at each decision `threshold` in one pass.

    The thresholds divide [0, 1] into `steps` equal intervals. A row is predicted positive if its
    probability exceeds the threshold.
    """
    is_actual = col(label_col) == 1

    def build_metrics_struct(threshold: float) -> Column:
        is_predicted = col(prob_col) > threshold
        true_pos, pred_pos, support = map(
            count_if, (is_actual & is_predicted, is_predicted, is_actual)
        )
        return struct(
            lit(threshold).alias("threshold"),
            pred_pos.alias("predicted"),
            _share(true_pos, pred_pos).alias("precision_score"),
            _share(true_pos, support).alias("recall_score"),
            _share(2 * true_pos, pred_pos + support).alias("f1_score"),
        )

    metrics = array(*[build_metrics_struct(step / steps) for step in range(1, steps)])
    return df.agg(metrics.alias("lines")).select(inline("lines"))


def _class_metrics_struct(
    label_col: str, pred_col: str, label, undefined: float
) -> Column:
    is_actual = col(label_col) == label
    is_predicted = col(pred_col) == label
    true_pos = count_if(is_actual & is_predicted)
    support = count_if(is_actual)
    return struct(
        lit(str(label)).alias("label"),
        _share(true_pos, count_if(is_predicted), undefined).alias("precision_score"),
        _share(true_pos, support, undefined).alias("recall_score"),
        f1_score(label_col, pred_col, label, undefined).alias("f1_score"),
        support.alias("support"),
    )


def _share(numerator: Column, denominator: Column, undefined: float = 0.0) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(undefined))
