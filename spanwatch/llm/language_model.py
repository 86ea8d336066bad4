"""Score documents with a causal self-attention model and a word unigram baseline.

Training uses parameter mixing. After a warm-up on a sample, each task trains for one epoch on its
own partition of the corpus, and Spark averages the resulting weights element-wise. Training and
scoring both read the output of `encode_documents`, so texts are tokenized only once.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    log10,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from spanwatch.llm.attention import (
    BATCH_WINDOWS,
    Lexicon,
    Network,
    initialize_weights,
    build_windows,
)
from spanwatch.llm.batches import slice_texts
from spanwatch.llm.columns import uniform, join_results
from spanwatch.llm.vocabulary import (
    PSEUDO_COUNT,
    Vocabulary,
    compute_rare_word_shares,
    unpack_subwords,
)
from spanwatch.session import distribute_package

WARM_UP_STEPS = 600
_WARM_UP_WORDS = 300_000
_WARM_UP_RATE, _RATE = 0.02, 0.005
_MAX_CHUNK_BYTES = 1_000_000
# Sum weights as fixed-point integers so the result doesn't depend on summation order.
_FIXED_POINT_SCALE = 2**16
_KEY_COLUMNS = ["doc_id", "variant"]


@dataclass(frozen=True)
class LanguageModel:
    """A fixed-size model holding the network's subword classes and weights."""

    lexicon: Lexicon
    weights: np.ndarray


def train_language_model(
    encoded: DataFrame, lexicon: Lexicon, warm_up_steps: int = WARM_UP_STEPS
) -> LanguageModel:
    """Train on all rows from `encode_documents`. Empty input keeps the initial weights."""
    distribute_package(encoded.sparkSession)
    model = LanguageModel(lexicon, initialize_weights())
    (total_tokens,) = encoded.agg(F.sum("n_tokens")).first()
    sample = encoded.filter(
        uniform(*_KEY_COLUMNS) < _WARM_UP_WORDS / (total_tokens or 1)
    ).select("subwords")
    sample = sample.repartition(1).sortWithinPartitions(xxhash64("subwords"))
    return _train_and_average(
        encoded, _train_and_average(sample, model, _WARM_UP_RATE, warm_up_steps), _RATE
    )


def score_documents(
    docs: DataFrame,
    encoded: DataFrame,
    model: LanguageModel,
    word_counts: DataFrame,
    vocabulary: Vocabulary,
) -> DataFrame:
    """Add `score` and `base_score`, each text's log10 probability under the model and the baseline.

    `encoded` is the `encode_documents` output for `docs`, using the `vocabulary` built from
    `word_counts`.

    Both models lowercase A-Z and append an end-of-text token, so a null or empty text consists of
    that token alone. Also adds `n_tokens` (words plus the end token), `n_known` (tokens present in
    `word_counts`) and `train_tokens`. Ids may be null, duplicate rows get the same result, and
    existing columns with the output names are overwritten.
    """
    total_tokens, n_distinct = word_counts.agg(
        zeroifnull(F.sum("count")), count("*")
    ).first()
    metric_cols = ["n_tokens", "n_known", "log_counts"]
    scored = (
        _with_score(
            encoded.select(*_KEY_COLUMNS, *metric_cols, "log_shares", "subwords"), model
        )
        .groupBy(*_KEY_COLUMNS)
        .agg(
            count("*").alias("copies"),
            *[F.min(c).alias(c) for c in [*metric_cols, "score"]],
        )
    )
    log_count = log10(zeroifnull("count") + PSEUDO_COUNT)
    # The end-of-text token is stored as the empty word and has no spelling to score.
    log_share = when(col("word") != "", col("log_share"))
    rare_stats = (
        encoded.select(*_KEY_COLUMNS, explode("rare").alias("word"))
        .join(word_counts.hint("merge"), "word", "left")
        .join(
            compute_rare_word_shares(encoded, vocabulary).hint("merge"), "word", "left"
        )
        .groupBy(*_KEY_COLUMNS)
        .agg(
            count("count").alias("known"),
            F.sum(log_count).alias("logs"),
            F.sum(log_share).alias("shares"),
        )
    )

    def build_output(result: Column) -> Column:
        log_normalizer = math.log10(total_tokens + PSEUDO_COUNT * (n_distinct + 1))
        n_rare_known, rare_log_counts, rare_log_shares = (
            zeroifnull(result[name]) / result["copies"]
            for name in ("known", "logs", "shares")
        )
        return struct(
            result["n_tokens"].alias("n_tokens"),
            (result["n_known"] + n_rare_known.cast("long")).alias("n_known"),
            lit(total_tokens).cast("long").alias("train_tokens"),
            (
                result["log_counts"]
                + rare_log_counts
                - result["n_tokens"] * log_normalizer
            ).alias("base_score"),
            (result["score"] + rare_log_shares / math.log(10)).alias("score"),
        )

    # A struct join key makes the join null-safe for ids.
    scored, rare_stats = (
        df.withColumn("key", struct(*_KEY_COLUMNS)).drop(*_KEY_COLUMNS)
        for df in (scored, rare_stats)
    )
    return join_results(
        docs, scored.join(rare_stats.hint("merge"), "key", "left"), build_output
    )


def _with_score(encoded: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each row, replacing the `subwords` column with `score`."""
    distribute_package(encoded.sparkSession)
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(model)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = Network(broadcast_model.value.lexicon, broadcast_model.value.weights)
        for rows, windows, targets, row_indices in _iter_window_chunks(
            batches, network.lexicon
        ):
            window_log_probs = network.log_probabilities(windows, targets).sum(
                axis=1, dtype=float
            )
            log_probs = (
                np.bincount(row_indices, window_log_probs)
                + rows["log_shares"].to_numpy()
            )
            yield rows.drop_columns("subwords").append_column(
                "score", log_probs / math.log(10)
            )

    output_template = encoded.drop("subwords").withColumn("score", col("log_shares"))
    return encoded.mapInArrow(score_partition, output_template.schema)


def _iter_window_chunks(
    batches: Iterable[pa.RecordBatch], lexicon: Lexicon
) -> Iterator[tuple]:
    """Yield chunks of encoded rows, each with the `build_windows` output for its texts."""
    for batch in batches:
        for chunk in slice_texts(batch["subwords"], _MAX_CHUNK_BYTES):
            yield batch[chunk], *build_windows(
                *unpack_subwords(batch["subwords"][chunk], lexicon), lexicon.end
            )


def _split_into_batches(indices: np.ndarray) -> list[np.ndarray]:
    return np.split(indices, range(BATCH_WINDOWS, len(indices), BATCH_WINDOWS))


def _train_and_average(
    encoded: DataFrame,
    model: LanguageModel,
    learning_rate: float,
    steps: int | None = None,
) -> LanguageModel:
    """Train one model replica per partition and average the replicas, weighted by step count.

    Each replica trains for one epoch or, if `steps` is set, repeats its data as needed to run that
    many steps.
    """
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(model)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        initial_model = broadcast_model.value
        rng = np.random.default_rng(0)
        minibatches = (
            (windows[indices], targets[indices])
            for _, windows, targets, _ in _iter_window_chunks(
                batches, initial_model.lexicon
            )
            for indices in _split_into_batches(rng.permutation(len(windows)))
        )
        if steps is not None:
            cached = list(islice(minibatches, steps))
            minibatches = [
                cached[step % len(cached)] for step in rng.permutation(steps) if cached
            ]
        network = Network(initial_model.lexicon, initial_model.weights)
        if completed_steps := network.train(minibatches, learning_rate):
            deltas = np.rint(
                (network.weights - initial_model.weights) * _FIXED_POINT_SCALE
            ).astype(np.int64)
            sums_and_steps = np.append(deltas, 1) * completed_steps
            nonzero = np.flatnonzero(sums_and_steps)
            yield pa.record_batch(
                {"position": nonzero, "value": sums_and_steps[nonzero]}
            )

    partial_sums = encoded.select("subwords").mapInArrow(
        train_partition, "position long, value long"
    )
    positions, values = partial_sums.groupBy("position").sum("value").toArrow().columns
    totals = np.zeros(len(model.weights) + 1)
    totals[positions.to_numpy()] = values.to_numpy()
    mean_delta = totals[:-1] / max(totals[-1], 1) / _FIXED_POINT_SCALE
    return replace(model, weights=model.weights + mean_delta.astype(np.float32))
