"""The second factor of the network's class-factored softmax: a subword's probability in its class.

Within a word, this depends mostly on the word's prefix. The probability is estimated from all words
with the same prefix and backs off to the subword's corpus-wide probability within its class.
For any prefix, the probabilities in a class sum to 1 and do not depend on later subwords.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    exp,
    lit,
    log,
    map_from_entries,
    monotonically_increasing_id,
    size,
    struct,
    try_element_at,
    zeroifnull,
)

from spanwatch.llm.attention import Lexicon
from spanwatch.session import distribute_package, write_out

# Absolute discount: subtracted from every count and redistributed by corpus-wide probability.
DISCOUNT = 0.75
# The multipliers of the SplitMix64 hash.
_HASH_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


@dataclass(frozen=True)
class Spelling:
    """Counts per (prefix, class) pair (`fork`), broken down by next subword (`step_counts`).

    The table grows with the corpus, so it is joined and never collected. Each fork has at most one
    count per subword in its class. These are stored in the fork's row, so a single join retrieves
    both the total and the subword count.
    """

    lexicon: Lexicon
    forks: DataFrame

    @classmethod
    def of(cls, lexicon: Lexicon, words: DataFrame) -> "Spelling":
        """Build the count table from each word's `subwords` and `count`."""
        steps = _explode_subword_steps(words.select("subwords", "count"), lexicon)
        step_counts = steps.groupBy("fork", "subword").agg(
            F.sum("count").alias("count")
        )
        counts_by_subword = map_from_entries(collect_list(struct("subword", "count")))
        agg_exprs = F.sum("count").alias("fork_count"), counts_by_subword.alias(
            "step_counts"
        )
        # Most forks have one subword, and a plain row is cheaper to shuffle than a one-element list.
        return cls(
            lexicon,
            write_out(step_counts.repartition("fork").groupBy("fork").agg(*agg_exprs)),
        )

    def with_log_share(self, words: DataFrame) -> DataFrame:
        """Add `log_share`, the sum of the natural logs of the `subwords`' in-class probabilities."""
        log_probs = self.lexicon.log_shares
        backoff_table = pa.table(
            {"subword": np.arange(len(log_probs), dtype=np.int32), "overall": log_probs}
        )
        backoff_table = broadcast(words.sparkSession.createDataFrame(backoff_table))
        # Use a surrogate key, as a long word would otherwise be copied once per subword.
        words_with_id = write_out(
            words.withColumn("word_no", monotonically_increasing_id())
        )

        discounted_count = zeroifnull(
            try_element_at("step_counts", "subword") - DISCOUNT
        )
        backoff_count = DISCOUNT * size("step_counts") * exp("overall")
        log_prob = coalesce(
            log((discounted_count + backoff_count) / col("fork_count")), "overall"
        )
        continuation_scores = (
            _explode_subword_steps(
                words_with_id.select("subwords", "word_no"), self.lexicon
            )
            .join(self.forks.hint("merge"), "fork", "left")
            .join(backoff_table, "subword")
            .groupBy("word_no")
            .agg(F.sum(log_prob).alias("inner"))
        )
        # Look up the first subword before the shuffle, so the other subwords need not be shuffled.
        return (
            words_with_id.join(backoff_table, col("subwords")[0] == col("subword"))
            .join(continuation_scores.hint("merge"), "word_no", "left")
            .select(
                *words.columns,
                (col("overall") + zeroifnull("inner")).alias("log_share")
            )
        )


def _explode_subword_steps(words: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Explode `subwords` into one row per non-initial `subword`, with its hashed `fork`.

    Subwords in singleton classes are skipped, as their in-class probability is 1 for any prefix.
    """
    distribute_package(words.sparkSession)
    broadcast_classes = words.sparkSession.sparkContext.broadcast(lexicon.classes)

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            subwords = batch["subwords"]
            indices, fork_hashes = _find_branch_points(
                subwords, broadcast_classes.value
            )
            rows = batch.drop_columns("subwords").take(
                subwords.value_parent_indices().take(indices)
            )
            rows = rows.append_column("fork", pa.array(fork_hashes.view(np.int64)))
            yield rows.append_column("subword", subwords.flatten().take(indices))

    added_cols = {"fork": lit(0).cast("long"), "subword": lit(0)}
    return words.mapInArrow(
        explode_batches, words.drop("subwords").withColumns(added_cols).schema
    )


def _find_branch_points(
    subwords: pa.ListArray, classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat indices and fork hashes of non-initial subwords in non-singleton classes."""
    ids = subwords.flatten().to_numpy()
    word_starts = np.repeat(
        subwords.offsets.to_numpy()[:-1], subwords.value_lengths().to_numpy()
    )
    positions = np.arange(len(ids)) - word_starts
    indices = np.flatnonzero((positions > 0) & (np.bincount(classes) > 1)[classes[ids]])
    subword_hashes = _mix_hash_bits((positions + 1 << 32) + ids)
    prefix_sums = np.cumsum(subword_hashes) - subword_hashes
    prefix_hashes = prefix_sums[indices] - prefix_sums[word_starts[indices]]
    return indices, prefix_hashes + _mix_hash_bits(classes[ids[indices]])


def _mix_hash_bits(values: np.ndarray) -> np.ndarray:
    bits = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _HASH_MULTIPLIERS):
        bits = (bits ^ bits >> shift) * multiplier
    return bits ^ bits >> 31
