"""Quality filtering using heuristic rules and the likelihood ratio between trusted and raw text.

Unigrams and bigrams are hashed into a fixed number of buckets. One pass counts them in the whole
corpus and in its trusted subset, giving two multinomials. A second, shuffle-free pass scores each
document by the mean log ratio of its n-grams. Only built-in Spark functions are used.
"""

import json
import math
import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bitwise_not,
    col,
    concat,
    concat_ws,
    explode,
    flatten,
    from_json,
    get,
    greatest,
    length,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from spanwatch.llm.columns import (
    WHITESPACE_CHARS,
    WORD_PATTERN,
    bind_once,
    extract_matches,
    null_to_empty,
    with_struct_fields,
    words,
)
from spanwatch.operators.joins import lookup_join

NUM_BUCKETS = 2**14
THRESHOLD = -0.2
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
_SYMBOL_PATTERN = "[#*$%&|<>]"
# Tokenize runs of ASCII punctuation separately, so junk is detected regardless of the adjacent word.
_PUNCTUATION = re.escape(string.punctuation)
_TOKEN_PATTERN = f"[^{WHITESPACE_CHARS}{_PUNCTUATION}]+|[{_PUNCTUATION}]+"


def fit_log_ratios(
    docs: DataFrame,
    trusted_ids: DataFrame,
    buckets: int = NUM_BUCKETS,
    smoothing: float = 1.0,
    noise: float = 2.0,
) -> list[float]:
    """Return each bucket's log probability ratio between trusted documents and all documents.

    The trusted multinomial gets `smoothing` pseudo-counts per bucket, allocated in proportion to
    the raw distribution. Its counts are also shrunk towards the raw proportions by up to `noise`
    standard deviations, so sampling noise doesn't penalize a language with little trusted text.
    Unseen buckets have a log ratio of 0, as do all buckets if there is no trusted text.
    """
    trusted_flags = trusted_ids.select("doc_id", lit(True).alias("trusted")).distinct()
    flagged_docs = lookup_join(
        docs.select("doc_id", "text"), trusted_flags, ["doc_id"], ["text"], "left"
    )
    counts = (
        flagged_docs.select(
            "trusted", explode(_hash_ngrams_to_buckets("text", buckets)).alias("bucket")
        )
        .groupBy("bucket")
        .agg(F.count("*").alias("raw"), F.count("trusted").alias("target"))
        .collect()
    )
    raw_total = sum(row.raw for row in counts)
    target_total = sum(row.target for row in counts)
    prior = smoothing * buckets
    log_ratios = [0.0] * buckets
    for bucket, raw, target in counts:
        expected = raw * target_total / raw_total
        noise_margin = noise * math.sqrt(expected)
        target = min(max(expected, target - noise_margin), target + noise_margin)
        log_ratios[bucket] = math.log(
            (target * raw_total / raw + prior) / (target_total + prior)
        )
    return log_ratios


def evaluate_quality(
    docs: DataFrame, log_ratios: Sequence[float], threshold: float = THRESHOLD
) -> DataFrame:
    """Add the heuristic metrics, `log_ratio`, and the `base_failed` and `kept` flags.

    The metrics are `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank lines that
    duplicate an earlier line) and `n_repeat_words` (words covered by a repeated trigram).
    Short or repetitive texts fail the rules. Other texts are kept if their mean log ratio per
    n-gram is at least `threshold`. Null or empty texts get all-zero metrics and fail. Rows are
    evaluated independently, so ids are ignored and duplicate rows get the same result. Existing
    columns with these names are overwritten.
    """
    # Use one literal, which Spark parses once; a literal per bucket would overload the planner.
    ratio_lookup = from_json(
        lit(json.dumps([round(x, 6) for x in log_ratios])), "array<double>"
    )

    def mean_log_ratio(ngram_buckets: Column) -> Column:
        total = aggregate(
            ngram_buckets, lit(0.0), lambda acc, bucket: acc + ratio_lookup[bucket]
        )
        return total / greatest(size(ngram_buckets), lit(1))

    def compute_metrics(doc_words: Column) -> Column:
        lines = F.filter(
            split(null_to_empty("text"), "\n"), lambda line: line.rlike(WORD_PATTERN)
        )
        counts = {
            "n_words": size(doc_words),
            "word_chars": length(concat_ws("", doc_words)),
            "n_symbols": size(extract_matches("text", _SYMBOL_PATTERN)),
            "n_dup_lines": bind_once(
                lines, lambda arr: size(arr) - size(array_distinct(arr))
            ),
            "n_repeat_words": _count_repeated_words(doc_words),
        }
        log_ratio = bind_once(
            _hash_ngrams_to_buckets("text", len(log_ratios)), mean_log_ratio
        ).alias("log_ratio")
        return struct(
            *[count.cast("long").alias(name) for name, count in counts.items()],
            log_ratio,
        )

    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    fails_rules = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words
    )
    return with_struct_fields(
        docs, bind_once(words("text"), compute_metrics)
    ).withColumns(
        {
            "base_failed": fails_rules,
            "kept": ~fails_rules & (col("log_ratio") >= threshold),
        }
    )


def _hash_ngrams_to_buckets(text_col: str, buckets: int) -> Column:
    """Return the hash bucket of every unigram and bigram (a token and its predecessor)."""

    def to_buckets(token_hashes: Column) -> Column:
        unigrams = transform(token_hashes, lambda token: pmod(token, buckets))
        bigrams = transform(
            token_hashes,
            lambda token, i: pmod(F.hash(get(token_hashes, i - 1), token), buckets),
        )
        return concat(unigrams, bigrams)

    return bind_once(
        transform(
            extract_matches(text_col, _TOKEN_PATTERN), lambda token: F.hash(token)
        ),
        to_buckets,
    )


def _count_repeated_words(doc_words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Each trigram is packed into one integer, with its hash in the high bits and its start index in
    the low bits. Sorting makes equal trigrams adjacent; neighbours are then compared word by word.
    """

    def count_covered_words(index_mask: Column) -> Column:
        def encode_trigram(start: Column) -> Column:
            trigram_hash = xxhash64(
                doc_words[start], doc_words[start + 1], doc_words[start + 2]
            )
            return trigram_hash.bitwiseAND(bitwise_not(index_mask)).bitwiseOR(start)

        def decode_trigram(code: Column) -> Column:
            return F.slice(doc_words, code.bitwiseAND(index_mask).cast("int") + 1, 3)

        def is_match(left: Column, right: Column) -> Column:
            same_hash = left.bitwiseOR(index_mask) == right.bitwiseOR(index_mask)
            return same_hash & (decode_trigram(left) == decode_trigram(right))

        def filter_repeated(codes: Column) -> Column:
            return F.filter(
                codes,
                lambda code, i: is_match(code, get(codes, i - 1))
                | is_match(code, get(codes, i + 1)),
            )

        def get_word_indices(code: Column) -> Column:
            return array(*[code.bitwiseAND(index_mask) + offset for offset in range(3)])

        codes = sort_array(
            transform(sequence(lit(0), size(doc_words) - 3), encode_trigram)
        )
        return size(
            array_distinct(
                flatten(transform(bind_once(codes, filter_repeated), get_word_indices))
            )
        )

    mask = F.pow(lit(2), length(F.bin(size(doc_words)))).cast("long") - 1
    return when(size(doc_words) > 3, bind_once(mask, count_covered_words)).otherwise(0)
