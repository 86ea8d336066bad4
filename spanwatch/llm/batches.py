"""Tokenized text batches stored as flat arrays, so tasks avoid per-word Python loops."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from spanwatch.session import distribute_package

SLICE_BYTES = 4 * 1024 * 1024


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words, where text `i` is `vocabulary[ids[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize texts on ASCII whitespace."""
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = tokens.values.dictionary_encode()
        words = cls(
            encoded.dictionary, encoded.indices.to_numpy(), tokens.offsets.to_numpy()
        )
        return words._without_empty()

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets).astype(np.int64)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def bare(self) -> "Words":
        """Lowercase words, strip leading and trailing punctuation, and drop any left empty."""
        lowercased = pc.utf8_lower(self.vocabulary)
        has_punctuation = pc.invert(pc.utf8_is_alnum(lowercased))
        punctuation = "".join(
            c
            for c in set(concat_texts(lowercased.filter(has_punctuation), ""))
            if not c.isalnum()
        )
        encoded = pc.utf8_trim(lowercased, punctuation).dictionary_encode()
        ids = encoded.indices.to_numpy()[self.ids]
        return Words(encoded.dictionary, ids, self.offsets)._without_empty()

    def _without_empty(self) -> "Words":
        empty_positions = np.flatnonzero(
            self.ids == pc.index(self.vocabulary, "").as_py()
        )
        if not len(empty_positions):
            return self
        offsets = self.offsets - np.searchsorted(empty_positions, self.offsets)
        return Words(self.vocabulary, np.delete(self.ids, empty_positions), offsets)


def concat_texts(texts: pa.Array, separator: str) -> str:
    """Join all texts into one string with `separator`."""
    text_list = pa.ListArray.from_arrays([0, len(texts)], texts)
    return pc.binary_join(text_list, pa.scalar(separator, texts.type))[0].as_py()


def compute_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments of these lengths, plus the end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = compute_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between consecutive offsets. The offsets must cover all values."""
    totals = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    is_nonempty = np.diff(offsets) > 0
    totals[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=totals.dtype
    )
    return totals


def chunk_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into contiguous chunks that may exceed `target_size` by less than one item."""
    starts = np.flatnonzero(
        np.diff(compute_offsets(sizes)[:-1] // target_size, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def slice_texts(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return slices of roughly `target_bytes` each, without splitting any text."""
    return chunk_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, target_bytes
    )


def sliced_udf(
    func: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Build an Arrow UDF that runs `func` on a few megabytes at a time. Pass the text first."""

    def apply(*columns: pa.Array) -> pa.Array:
        chunks = slice_texts(columns[0])
        return pa.concat_arrays(
            [func(*[c[chunk] for c in columns]) for chunk in chunks]
        )

    return arrow_udf(apply, result_type)


def word_counts(docs: DataFrame) -> DataFrame:
    """Return each distinct `word` and its `count`, after lowercasing ASCII letters."""
    distribute_package(docs.sparkSession)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_texts(batch["text"], 2 * SLICE_BYTES):
                words = Words.of(pc.ascii_lower(batch["text"][chunk]))
                counts = np.bincount(words.ids, minlength=len(words.vocabulary))
                counts_batch = pa.record_batch(
                    {"word": words.vocabulary, "count": counts}
                )
                yield counts_batch.filter(counts > 0)
        pa.default_memory_pool().release_unused()

    partial_counts = docs.select("text").mapInArrow(
        count_words, "word string, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
