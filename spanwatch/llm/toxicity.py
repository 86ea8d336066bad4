"""Toxicity scoring on deobfuscated text.

Obfuscated words are restored first. A sparse logistic regression then uses binary presence features
for words and stems, so that an insult has the same weight regardless of text length.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, log, try_divide, zeroifnull

from spanwatch.llm.batches import Words, sliced_udf, slice_texts
from spanwatch.llm.columns import uniform, with_struct_fields
from spanwatch.llm.deobfuscation import Decoder, count_char_ngrams
from spanwatch.operators.joins import lookup_join
from spanwatch.session import materialize, distribute_package

MAX_LABELLED_ROWS = 40_000
MAX_FEATURES = 1000
_STEM_LENGTHS = (4, 5, 6)
_MIN_TOXIC_TEXTS = 2
# L1 regularization strength, in units of one text's log loss.
_PENALTY = 0.5
_ROWS_PER_TASK = 10_000


@dataclass(frozen=True)
class ToxicityModel:
    """A decoder and a log-odds weight per feature in `cues`. Stem features end with a space."""

    decoder: Decoder
    cues: list[str]
    weights: np.ndarray
    intercept: float


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_labelled_rows: int = MAX_LABELLED_ROWS
) -> ToxicityModel:
    """Train the character model on all texts and the classifier on the labelled ones.

    `labels` has `doc_id` and `toxic` (0 or 1); rows with a null in either are ignored. The
    classifier is fitted on a hash-based sample of at most `max_labelled_rows` rows, deduplicated by
    text and label. If either class is missing, the model predicts the smoothed toxic class prior.
    """
    spark = docs.sparkSession
    decoder = Decoder(count_char_ngrams(docs))
    decoder_bc = spark.sparkContext.broadcast(decoder)
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).dropna().distinct()
    sample = valid_labels.orderBy(uniform("doc_id"), "doc_id", "toxic").limit(
        max_labelled_rows
    )
    labelled = lookup_join(docs.select("doc_id", "text"), sample, ["doc_id"], ["text"])
    labelled = materialize(labelled.select("text", "toxic").distinct())
    num_texts, num_toxic = labelled.agg(
        F.count("*"), count_if(col("toxic") == 1)
    ).first()

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[part] for batch in batches for part in slice_texts(batch["text"])
        ):
            for names, text_indices, feature_ids in _extract_features(
                decoder_bc.value.restore(rows["text"])
            ):
                toxic_ids = feature_ids[rows["toxic"].to_numpy()[text_indices] == 1]
                doc_freq, toxic_freq = (
                    np.bincount(x, minlength=len(names))
                    for x in (feature_ids, toxic_ids)
                )
                counts = pa.record_batch(
                    {"cue": names, "texts": doc_freq, "toxic": toxic_freq}
                )
                yield counts.filter(doc_freq > 0)

    partial_counts = labelled.mapInArrow(
        count_features, "cue string, texts long, toxic long"
    )
    features = (
        _select_top_features(partial_counts, num_texts, num_toxic)
        if 0 < num_toxic < num_texts
        else []
    )
    if not features:
        return ToxicityModel(
            decoder,
            [],
            np.zeros(0),
            np.log((num_toxic + 1) / (num_texts - num_toxic + 1)),
        )

    def featurize(texts: pa.Array) -> pa.Array:
        text_indices, feature_ids = _match_known_features(
            decoder_bc.value.restore(texts), features
        )
        offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, pa.array(features).take(feature_ids))

    examples = labelled.select(
        sliced_udf(featurize, "array<string>")("text").alias("cues"), "toxic"
    )
    examples = materialize(
        examples.groupBy("cues", "toxic")
        .count()
        .coalesce(num_texts // _ROWS_PER_TASK + 1)
    )
    vectors = CountVectorizerModel.from_vocabulary(
        features, "cues", "features"
    ).transform(examples)
    classifier = LogisticRegression(
        labelCol="toxic",
        weightCol="count",
        regParam=_PENALTY / num_texts,
        elasticNetParam=1.0,
        standardization=False,
        maxIter=60,
    ).fit(vectors)
    weights = classifier.coefficients.toArray()
    nonzero = np.flatnonzero(weights)
    return ToxicityModel(
        decoder, [features[i] for i in nonzero], weights[nonzero], classifier.intercept
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, with_text: bool = False
) -> DataFrame:
    """Add `score`, the probability that a text is toxic, and `restored_text` if `with_text` is set.

    Restored words are joined by single spaces. Null and empty texts are scored as having no
    features. Scores depend only on each row's text and need no shuffle, so duplicate rows get the
    same score. Existing columns with the output names are replaced.
    """
    distribute_package(docs.sparkSession)
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        local_model = model_bc.value
        words = local_model.decoder.restore(texts)
        text_indices, feature_ids = _match_known_features(words, local_model.cues)
        log_odds = local_model.intercept + np.bincount(
            text_indices, local_model.weights[feature_ids], len(texts)
        )
        fields = {"score": pa.array(np.exp(-np.logaddexp(0, -log_odds)))}
        if with_text:
            tokens = words.vocabulary.take(words.ids)
            token_lists = pa.ListArray.from_arrays(
                words.offsets.astype(np.int32), tokens
            )
            fields["restored_text"] = pc.binary_join(
                token_lists, pa.scalar(" ", tokens.type)
            )
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    result_schema = (
        "score double, restored_text string" if with_text else "score double"
    )
    return with_struct_fields(docs, sliced_udf(score, result_schema)("text"))


def _iter_word_forms(vocabulary: pa.Array) -> Iterator[pa.Array]:
    """Yield the full words, then their stems of each length (null where a word is too short)."""
    yield vocabulary
    for stem_length in _STEM_LENGTHS:
        stems = pc.utf8_rpad(
            pc.utf8_slice_codeunits(vocabulary, 0, stem_length), stem_length + 1
        )
        yield pc.if_else(
            pc.greater_equal(pc.utf8_length(vocabulary), stem_length), stems, None
        )


def _pack_text_feature_pairs(words: Words, feature_id_by_word: pa.Array) -> np.ndarray:
    """Pack distinct (text index, feature id) pairs into int64s, text index in the high 32 bits."""
    feature_ids = feature_id_by_word.fill_null(-1).to_numpy()[words.ids]
    positions = np.flatnonzero(feature_ids >= 0)
    pairs = np.sort(words.owners(positions) << 32 | feature_ids[positions])
    return pairs[np.diff(pairs, prepend=-1) > 0]


def _extract_features(
    restored: Words,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """For each word form, yield the feature names and the paired text indices and feature ids."""
    words = restored.bare()
    for form in _iter_word_forms(words.vocabulary):
        encoded = form.dictionary_encode()
        yield encoded.dictionary, *np.divmod(
            _pack_text_feature_pairs(words, encoded.indices), 2**32
        )


def _match_known_features(
    restored: Words, features: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return paired text indices and feature ids for the `features` present, sorted by text."""
    words = restored.bare()
    value_set = pa.array(features, words.vocabulary.type)
    pairs = [
        _pack_text_feature_pairs(words, pc.index_in(form, value_set))
        for form in _iter_word_forms(words.vocabulary)
    ]
    return np.divmod(np.sort(np.concatenate(pairs)), 2**32)


def _select_top_features(
    partial_counts: DataFrame, num_texts: int, num_toxic: int
) -> list[str]:
    """Select the top features by information gain among those overrepresented in toxic texts."""

    def weighted_entropy(positives: Column, total: Column) -> Column:
        class_counts = (positives, total - positives)
        return -sum(
            zeroifnull(count * log(try_divide(count, total))) for count in class_counts
        )

    toxic_freq = col("toxic")
    doc_freq = col("texts")
    ranked = (
        partial_counts.groupBy("cue")
        .agg(F.sum(doc_freq).alias("texts"), F.sum(toxic_freq).alias("toxic"))
        .filter(
            (toxic_freq >= _MIN_TOXIC_TEXTS)
            & (toxic_freq * num_texts > doc_freq * num_toxic)
        )
        .orderBy(
            weighted_entropy(toxic_freq, doc_freq)
            + weighted_entropy(num_toxic - toxic_freq, num_texts - doc_freq),
            "cue",
        )
    )
    return [row.cue for row in ranked.limit(MAX_FEATURES).collect()]
