"""Corpus vocabulary statistics for the language model, and single-pass subword encoding."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    length,
    lit,
    octet_length,
    when,
)

from spanwatch.llm.attention import Lexicon
from spanwatch.llm.batches import Words, sum_segments, slice_texts, word_counts
from spanwatch.llm.columns import document_key
from spanwatch.llm.spelling import Spelling
from spanwatch.llm.subwords import SubwordTokenizer, read_ranks, subwords_of
from spanwatch.session import materialize, distribute_package, write_out

PSEUDO_COUNT = 0.1
BROADCAST_WORDS = 500_000
_MAX_BROADCAST_WORD_LENGTH = 32
_ENCODED_SCHEMA = (
    "doc_id long, variant int, subwords binary, log_shares double, n_tokens long, n_known long,"
    " log_counts double, rare array<string>"
)


@dataclass(frozen=True)
class Vocabulary:
    """A fitted corpus vocabulary.

    `frequent` holds the `count`, `subwords` and `log_share` of each `word` that is broadcast
    instead of joined.
    """

    ranks_file: bytes
    lexicon: Lexicon
    spelling: Spelling
    frequent: pa.Table


def count_words(docs: DataFrame) -> DataFrame:
    """Return the `count` of each `word`, using the empty string as the end-of-text (EOS) token."""
    eos_count = docs.agg(lit("").alias("word"), count("*").alias("count")).filter(
        "count > 0"
    )
    return materialize(word_counts(docs).union(eos_count))


def fit_vocabulary(
    counts: DataFrame,
    ranks_path: str | None = None,
    broadcast_words: int = BROADCAST_WORDS,
) -> Vocabulary:
    """Fit the subword classes and spelling model on the output of `count_words`.

    At most `broadcast_words` words are collected for broadcast. This affects speed, not scores.
    """
    distribute_package(counts.sparkSession)
    ranks_file = read_ranks(ranks_path)
    tokenizer = subwords_of(ranks_file)
    # Write to storage, because each additional Python step in a task would need its own worker
    # process, which holds on to its memory while idle during later stages.
    tokenized = write_out(_with_subwords(counts, ranks_file))
    lexicon = Lexicon.of(
        _count_subwords(tokenized, tokenizer.end), tokenizer.opens_word
    )
    spelling = Spelling.of(lexicon, tokenized)
    frequent = _select_frequent_words(tokenized, broadcast_words)
    frequent = spelling.with_log_share(frequent).toArrow().combine_chunks()
    return Vocabulary(ranks_file, lexicon, spelling, frequent)


def compute_rare_word_shares(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Compute the `log_share` of each distinct `word` that `encode_documents` listed as rare."""
    words = encoded.select(explode("rare").alias("word")).distinct()
    tokenized = _with_subwords(words, vocabulary.ranks_file)
    # Write to storage so that Spark can release upstream shuffle files while the texts are scored.
    return write_out(vocabulary.spelling.with_log_share(tokenized).drop("subwords"))


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode `docs` to a table in shared storage, one row per input row, keyed by `document_key`.

    `subwords` holds the packed subword ids of the ASCII-lowercased text (empty for a null text).
    `n_tokens` counts the words plus EOS. `n_known` and `log_counts` cover the frequent tokens, and
    `rare` lists the rest. `log_shares` sums the `log_share` of the frequent words.
    """
    distribute_package(docs.sparkSession)
    lookup_data = vocabulary.frequent, vocabulary.ranks_file
    lookup_bc = docs.sparkSession.sparkContext.broadcast(lookup_data)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slice_texts(batch["text"]):
                key_columns = {
                    name: batch[name][part] for name in ("doc_id", "variant")
                }
                words = Words.of(pc.ascii_lower(batch["text"][part]))
                yield pa.record_batch(
                    key_columns | _encode_batch(words, *lookup_bc.value)
                )
        pa.default_memory_pool().release_unused()

    keyed_docs = docs.select(document_key().alias("key"), "text").select(
        "key.*", "text"
    )
    return write_out(keyed_docs.mapInArrow(encode, _ENCODED_SCHEMA))


def unpack_subwords(
    subwords: pa.Array, lexicon: Lexicon
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack encoded texts into a flat array of subword ids and the number of ids per text."""
    ids = np.frombuffer(b"".join(subwords.to_pylist()), np.min_scalar_type(lexicon.end))
    return ids, pc.binary_length(subwords).to_numpy().astype(np.int64) // ids.itemsize


def _encode_batch(
    words: Words, frequent: pa.Table, ranks_file: bytes
) -> dict[str, np.ndarray | pa.Array]:
    tokenizer = subwords_of(ranks_file)
    tokens = pa.concat_arrays([words.vocabulary, pa.array([""], words.vocabulary.type)])
    entries = _lookup_word_entries(tokens, frequent, tokenizer)
    subword_lists = entries["subwords"].combine_chunks().take(words.ids)
    packed = subword_lists.values.to_numpy().astype(np.min_scalar_type(tokenizer.end))
    encoded_texts = np.split(
        packed, subword_lists.offsets.to_numpy()[words.offsets[1:-1]]
    )

    ids = np.insert(words.ids, words.offsets[1:], pc.index(tokens, "").as_py())
    offsets = words.offsets + np.arange(len(words.offsets))
    counts = entries["count"].to_numpy()
    log_counts = np.where(counts > 0, np.log10(counts + PSEUDO_COUNT), 0)
    rare_positions = np.flatnonzero((counts == 0).take(ids))
    rare_offsets = np.searchsorted(rare_positions, offsets)
    return {
        "subwords": pa.array([text.tobytes() for text in encoded_texts], pa.binary()),
        "log_shares": sum_segments(
            entries["log_share"].to_numpy().take(words.ids), words.offsets
        ),
        "n_tokens": words.lengths + 1,
        "n_known": words.lengths + 1 - np.diff(rare_offsets),
        "log_counts": sum_segments(log_counts.take(ids), offsets),
        "rare": pa.ListArray.from_arrays(
            rare_offsets.astype(np.int32), tokens.take(ids[rare_positions])
        ),
    }


def _lookup_word_entries(
    words: pa.Array, frequent: pa.Table, tokenizer: SubwordTokenizer
) -> pa.Table:
    """Look up each distinct word in `frequent`. Missing words are tokenized and get zeroed stats."""
    # Arrow rebuilds the hash table for the second argument on every call, so pass the shorter array.
    word_indices = pc.index_in(frequent["word"], words).fill_null(len(words)).to_numpy()
    row_indices = np.full(len(words) + 1, -1)
    row_indices[word_indices] = np.arange(len(frequent))
    missing = np.flatnonzero(row_indices[:-1] < 0)
    row_indices[missing] = len(frequent) + np.arange(len(missing))
    subwords = tokenizer.encode(words.take(missing))
    missing_entries = [
        np.zeros(len(missing), np.int64),
        subwords,
        np.zeros(len(missing)),
    ]
    entries = frequent.drop_columns("word")
    return pa.concat_tables(
        [entries, pa.table(missing_entries, schema=entries.schema)]
    ).take(row_indices[:-1])


def _with_subwords(words: DataFrame, ranks_file: bytes) -> DataFrame:
    ranks_bc = words.sparkSession.sparkContext.broadcast(ranks_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = subwords_of(ranks_bc.value)
        for batch in batches:
            for part in slice_texts(batch["word"]):
                yield batch[part].append_column(
                    "subwords", tokenizer.encode(batch["word"][part])
                )

    output_template = words.withColumn("subwords", lit(None).cast("array<int>"))
    return words.mapInArrow(encode, output_template.schema)


def _select_frequent_words(counts: DataFrame, max_words: int) -> DataFrame:
    """Select short words by the lowest power-of-two count threshold that keeps at most `max_words`."""
    short_words = counts.filter(octet_length("word") <= _MAX_BROADCAST_WORD_LENGTH)
    bit_length = length(F.bin("count"))
    min_bits, cumulative_words = 65, 0
    for num_bits, num_words in sorted(
        short_words.groupBy(bit_length).count().collect(), reverse=True
    ):
        cumulative_words += num_words
        if cumulative_words <= max_words:
            min_bits = num_bits
    return short_words.filter(bit_length >= min_bits)


def _count_subwords(tokenized: DataFrame, eos_id: int) -> np.ndarray:
    ids = when(col("word") == "", array(lit(eos_id))).otherwise(col("subwords"))
    exploded = tokenized.select(explode(ids).alias("id"), "count")
    subword_ids, totals = exploded.groupBy("id").sum("count").toArrow().columns
    frequencies = np.zeros(eos_id + 1, np.int64)
    frequencies[subword_ids.to_numpy()] = totals.to_numpy()
    return frequencies
