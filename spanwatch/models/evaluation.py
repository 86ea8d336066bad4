"""Evaluate the classifier with cross-validation, a time-based holdout and walk-forward testing."""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce
from itertools import product, starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, col, lit

from spanwatch.functions.times import TimeGrid
from spanwatch.models import classifier, splits
from spanwatch.models.classifier import DEFAULT_SETTINGS, ClassifierSettings
from spanwatch.models.small_fits import MAX_FIT_ROWS
from spanwatch.models.trials import Trial, fit_trials, validation_f1
from spanwatch.operators.labels import HORIZON
from spanwatch.schemas import LABEL, LONG, build_schema
from spanwatch.session import create_local_df

FOLDS = 5
RETRAINING_PERIOD = timedelta(hours=12)
_RETRAINING_SCHEMA = build_schema(period=LONG, train_rows=LONG, positives=LONG)

# Hyperparameter values for the grid search.
LEARNING_RATES = [0.001, 0.01, 0.1]
MAX_DEPTHS = [1, 3, 5, 7]
POSITIVE_WEIGHTS = [8, 9, 10, 15]
SEARCH_GRID = tuple(
    starmap(ClassifierSettings, product(LEARNING_RATES, MAX_DEPTHS, POSITIVE_WEIGHTS))
)


def cross_validate(
    df: DataFrame,
    candidates: Sequence[ClassifierSettings],
    num_folds: int = FOLDS,
    fit_rows: int = MAX_FIT_ROWS,
) -> dict[ClassifierSettings, list[float]]:
    """Return each candidate's positive-class F1 score on every `fold` of `df`."""
    trials = list(starmap(Trial, product(candidates, range(num_folds))))
    scores = iter(validation_f1(df, trials, fit_trials(df, trials, fit_rows)))
    return {
        settings: [next(scores) for _ in range(num_folds)] for settings in candidates
    }


def time_holdout(
    df: DataFrame, settings: ClassifierSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit on the earlier rows and score the last 20% of the time range.

    `probability` and `prediction` are null outside the test set, and for all rows if the training
    set does not contain both classes.
    """
    split_df = splits.with_time_split(df)
    train_df = split_df.filter("subset = 'train'")
    null_scores = _null_score_columns()
    if train_df.select(LABEL).distinct().count() < 2:
        return split_df.withColumns(null_scores)
    scored_df = classifier.score(
        classifier.fit(train_df, settings), split_df.filter("subset = 'test'")
    )
    return scored_df.unionByName(
        split_df.filter("subset != 'test'").withColumns(null_scores)
    )


def walk_forward(
    df: DataFrame,
    settings: ClassifierSettings = DEFAULT_SETTINGS,
    period: timedelta = RETRAINING_PERIOD,
) -> DataFrame:
    """Score each row with a model fitted on the labels available at the start of its period.

    Adds `trained_at`, `train_rows`, `probability` and `prediction`. The last two are null until
    the training data contains both classes.
    """
    grid = TimeGrid(period)
    known_from = grid.floor(col("time") + lit(HORIZON)) + 1
    bucketed_df = df.withColumns(
        {"period": grid.floor(col("time")), "known_from": known_from}
    )
    schedule = _get_retraining_schedule(bucketed_df)
    trainable_periods = [
        period_id
        for period_id, train_rows, positives in schedule
        if 0 < positives < train_rows
    ]
    models = classifier.fit_each(
        df, [known_from <= period_id for period_id in trainable_periods], settings
    )

    def filter_to_period(period_id: int) -> DataFrame:
        start = grid.start(lit(period_id))
        end = grid.start(lit(period_id + 1))
        return bucketed_df.filter((col("time") >= start) & (col("time") < end))

    unscored_df = bucketed_df.filter(
        ~col("period").isin(trainable_periods)
    ).withColumns(_null_score_columns())
    scored_dfs = map(classifier.score, models, map(filter_to_period, trainable_periods))
    trained_at = grid.start(col("period")).alias("trained_at")
    return (
        reduce(DataFrame.unionByName, scored_dfs, unscored_df)
        .join(
            broadcast(create_local_df(df.sparkSession, schedule, _RETRAINING_SCHEMA)),
            "period",
        )
        .select(*df.columns, trained_at, "train_rows", "probability", "prediction")
    )


def _null_score_columns() -> dict[str, Column]:
    return {
        "probability": lit(None).cast("double"),
        "prediction": lit(None).cast("int"),
    }


def _get_retraining_schedule(bucketed_df: DataFrame) -> list[tuple[int, int, int]]:
    """Return each non-empty period with the training row and positive counts known at its start.

    The collected result is small: two periods per day by default.
    """
    deltas_df = bucketed_df.selectExpr(
        f"stack(2, period, true, 0, 0, known_from, false, 1, {LABEL})"
        " AS (period, has_rows, new_rows, new_positives)"
    )
    period_counts_df = deltas_df.groupBy("period").agg(
        bool_or("has_rows"), F.sum("new_rows"), F.sum("new_positives")
    )
    schedule, train_rows, positives = [], 0, 0
    for period_id, has_rows, new_rows, new_positives in sorted(
        period_counts_df.collect()
    ):
        train_rows = train_rows + new_rows
        positives = positives + new_positives
        if has_rows:
            schedule.append((period_id, train_rows, positives))
    return schedule
