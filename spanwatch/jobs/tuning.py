"""Tune classifier hyperparameters by cross-validation, then refit and evaluate the best model."""

from collections.abc import Sequence
from dataclasses import astuple

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType

from spanwatch.jobs.training import LABELS
from spanwatch.models import classifier, evaluation, trials
from spanwatch.models.classifier import ClassifierSettings
from spanwatch.models.small_fits import MAX_FIT_ROWS
from spanwatch.models.splits import with_fold, with_random_split
from spanwatch.operators import metrics
from spanwatch.operators.labels import class_balance_aggs
from spanwatch.schemas import BOOLEAN, DOUBLE, INT, LABEL, build_schema
from spanwatch.session import materialize, create_local_df
from spanwatch.storage.warehouse import Warehouse

_RESULT_SCHEMA = build_schema(
    learning_rate=DOUBLE,
    max_depth=INT,
    positive_weight=INT,
    fold_f1=ArrayType(DOUBLE),
    mean_f1=DOUBLE,
    is_best=BOOLEAN,
    test_accuracy=DOUBLE,
    test_f1=DOUBLE,
)


def tune(
    warehouse: Warehouse,
    feature_rows: DataFrame,
    candidates: Sequence[ClassifierSettings] = evaluation.SEARCH_GRID,
    fit_rows: int = MAX_FIT_ROWS,
) -> DataFrame:
    """Return one row per candidate with its per-fold F1, plus test metrics for the best candidate.

    A random 20% of the rows is held out first. The best candidate has the highest mean F1, with
    ties broken by lowest learning rate, then depth, then weight. The search and the refit share an
    estimator and a random sample of at most `fit_rows` rows; validation and testing are unsampled.
    """
    split_rows = materialize(with_random_split(feature_rows))
    train_rows = materialize(
        with_fold(split_rows.filter("subset = 'train'"), evaluation.FOLDS)
    )
    test_rows = split_rows.filter("subset = 'test'")
    fold_scores = evaluation.cross_validate(train_rows, candidates, fit_rows=fit_rows)
    mean_f1 = {
        settings: sum(scores) / len(scores) for settings, scores in fold_scores.items()
    }
    best_settings = min(
        candidates, key=lambda settings: (-mean_f1[settings], astuple(settings))
    )

    (forest,) = trials.fit_trials(train_rows, [trials.Trial(best_settings)], fit_rows)
    importances = forest.gain_shares(len(classifier.INPUTS))
    test_predictions = materialize(
        trials.score(forest, test_rows).select(LABEL, "prediction")
    )
    test_metrics = test_predictions.agg(
        metrics.accuracy(LABEL, "prediction"), metrics.f1_score(LABEL, "prediction", 1)
    ).first()

    def build_result_row(settings: ClassifierSettings) -> tuple:
        params = (settings.learning_rate, settings.max_depth, settings.positive_weight)
        test_values = test_metrics if settings == best_settings else (None, None)
        return (
            *params,
            fold_scores[settings],
            mean_f1[settings],
            settings == best_settings,
            *test_values,
        )

    results = create_local_df(
        warehouse.spark, map(build_result_row, candidates), _RESULT_SCHEMA
    )
    report = metrics.classification_report(
        test_predictions, LABEL, "prediction", LABELS, undefined=1.0
    )
    warehouse.write_reports(
        {
            "tuning_results": results,
            "tuning_class_balance": split_rows.agg(*class_balance_aggs()),
            "tuning_scores": report,
            "tuning_importances": classifier.rank_feature_importances(
                warehouse.spark, importances
            ),
        }
    )
    return results
