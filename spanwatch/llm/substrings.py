"""Exact substring deduplication using suffix automata over a sharded reference set.

Matching every document against every shard of the corpus would take quadratic time. Instead, each
sliding window of words gets an *anchor* (a minimizer: the smallest hash of its short n-grams), and
consecutive windows with the same anchor form a *passage*. Identical windows have identical anchors,
so the reference set needs only the distinct passages whose anchor repeats, and each passage is
matched only against its anchor's shard. Anchors are used only for routing: the matching statistics
of the automata determine what is removed.

The strategy depends on the size of the reference set. If it is small enough, its automata are
broadcast and the documents are matched map-side. Otherwise each automaton stays in the task that
builds it, and the passages are shuffled to that task. Both strategies give the same result.
"""

import pickle
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    crc32,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from spanwatch.llm.batches import (
    Words,
    compute_offsets,
    ranges,
    sliced_udf,
    sum_segments,
    slice_texts,
)
from spanwatch.llm.columns import (
    WHITESPACE_CHARS,
    document_key,
    bind_once,
    with_struct_fields,
    join_results,
    words,
)
from spanwatch.llm.suffix_automaton import SuffixAutomaton
from spanwatch.operators.joins import lookup_join
from spanwatch.session import materialize, distribute_package, get_shuffle_partitions

MIN_WORDS = 35
SHARD_WORDS = 100_000
BROADCAST_WORDS = 2_000_000
_ANCHOR_WORDS = 8
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_WORD_AND_SPACE = re.compile(f"[^{WHITESPACE_CHARS}]+[{WHITESPACE_CHARS}]*")
_PASSAGE_KEY = ["anchor", "fingerprint"]
_RESULT_TYPE = "struct<kept_text: string, removed: array<struct<start: int, end: int>>, n_removed: long>"
_SPANS_ARROW_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))


class Passages(NamedTuple):
    """Word spans within a batch. `periodic` flags those that contain their anchor more than once."""

    starts: np.ndarray
    lengths: np.ndarray
    anchors: np.ndarray
    fingerprints: np.ndarray
    periodic: np.ndarray


def remove_duplicate_substrings(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    shard_words: int = SHARD_WORDS,
    broadcast_words: int = BROADCAST_WORDS,
) -> DataFrame:
    """Remove every sequence of `min_words` words that occurs at more than one corpus position.

    Adds or replaces `kept_text`, `removed` (maximal word spans, zero-based, end exclusive) and
    `n_removed`. All occurrences are removed, including each word's trailing whitespace. Null texts
    become empty strings. Duplicate rows count as separate occurrences, and ids may be null.
    """
    distribute_package(docs.sparkSession)
    candidates = materialize(_find_candidate_passages(docs, min_words))
    first_occurrence = F.min(struct("key", "start", "length")).alias("place")
    reference = materialize(
        candidates.groupBy(*_PASSAGE_KEY)
        .agg(count("*").alias("copies"), first_occurrence)
        .select(*_PASSAGE_KEY, "copies", "place.*")
    )
    (total_words,) = reference.agg(zeroifnull(F.sum("length"))).first()
    num_shards = total_words // shard_words + 1
    if total_words <= broadcast_words:
        return _match_with_broadcast(
            docs, _with_text(reference, docs), num_shards, min_words
        )

    matches = _match_in_shards(docs, reference, num_shards, shard_words, min_words)
    span = struct(
        *[(col("start") + col(bound)).alias(bound) for bound in ("first", "after")]
    )
    spans = (
        candidates.join(matches, _PASSAGE_KEY)
        .groupBy("key")
        .agg(collect_list(span).alias("spans"))
    )

    def remove_matches(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        flat_spans = span_lists.flatten()
        counts = span_lists.value_lengths().fill_null(0).to_numpy()
        text_indices = np.repeat(np.arange(len(texts)), counts)
        return _remove_spans(
            texts, text_indices, *[field.to_numpy() for field in flat_spans.flatten()]
        )

    remove_matches_udf = sliced_udf(remove_matches, _RESULT_TYPE)
    return join_results(
        docs, spans, lambda result: remove_matches_udf("text", result["spans"])
    )


def split_into_passages(batch: Words, min_words: int) -> Passages:
    """Group sliding windows of `min_words` words into passages shorter than twice that length."""
    windows = ranges(batch.offsets[:-1], np.maximum(batch.lengths - min_words + 1, 0))
    if not len(windows):
        return Passages(*[windows] * 4, windows.astype(bool))
    vocabulary = batch.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        batch.ids
    ]
    powers, inverses = (
        np.cumprod(np.full(len(hashes), base, np.uint64))
        for base in (_HASH_MULTIPLIER, pow(_HASH_MULTIPLIER, -1, 2**64))
    )
    prefix_hashes = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])

    ngram_size = min(_ANCHOR_WORDS, min_words)
    ngrams_per_window = min_words - ngram_size + 1
    ngram_hashes = prefix_hashes[ngram_size:] - prefix_hashes[:-ngram_size]
    min_hashes = ngram_hashes = (ngram_hashes * inverses[: len(ngram_hashes)]).view(
        np.int64
    )
    covered = 1
    while step := min(covered, ngrams_per_window - covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step

    anchors = min_hashes[windows]
    runs = np.flatnonzero(
        np.r_[True, (anchors[1:] != anchors[:-1]) | (np.diff(windows) > 1)]
    )
    runs = np.union1d(
        runs, np.searchsorted(windows, batch.offsets[batch.offsets <= windows[-1]])
    )
    # Periodic text can keep the same anchor indefinitely, so split long runs.
    num_chunks = -(-np.diff(runs, append=len(windows)) // ngrams_per_window)
    first_windows = np.repeat(runs, num_chunks) + ngrams_per_window * ranges(
        np.zeros_like(num_chunks), num_chunks
    )
    starts = windows[first_windows]
    anchors = anchors[first_windows]
    lengths = np.diff(first_windows, append=len(windows)) + min_words - 1
    fingerprints = (prefix_hashes[starts + lengths] - prefix_hashes[starts]) * inverses[
        starts
    ]

    ngram_counts = lengths - ngram_size + 1
    is_anchor = ngram_hashes[ranges(starts, ngram_counts)] == np.repeat(
        anchors, ngram_counts
    )
    periodic = sum_segments(is_anchor, compute_offsets(ngram_counts)) > 1
    return Passages(starts, lengths, anchors, fingerprints.view(np.int64), periodic)


def _find_candidate_passages(docs: DataFrame, min_words: int) -> DataFrame:
    """Return the document `key`, `start` and `length` of each passage whose anchor repeats."""

    def locate_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[part] for batch in batches for part in slice_texts(batch["text"])
        ):
            batch = Words.of(rows["text"])
            passages = split_into_passages(batch, min_words)
            text_indices = batch.owners(passages.starts)
            _, first_indices, group_ids, counts = np.unique_all(passages.anchors)
            columns = {
                name: rows[name].take(text_indices) for name in ("doc_id", "variant")
            } | {
                "start": (passages.starts - batch.offsets[text_indices]).astype(
                    np.int32
                ),
                "length": passages.lengths.astype(np.int32),
                "anchor": passages.anchors,
                "fingerprint": passages.fingerprints,
                "recurs": passages.periodic | (counts[group_ids] > 1),
                "is_witness": first_indices[group_ids] == np.arange(len(group_ids)),
            }
            yield pa.record_batch(columns)

    occurrences = (
        docs.select(document_key().alias("key"), "text")
        .select("key.*", "text")
        .mapInArrow(
            locate_passages,
            "doc_id long, variant int, start int, length int, anchor long, fingerprint long,"
            " recurs boolean, is_witness boolean",
        )
    )
    # Only one row per anchor and slice (`is_witness`) must be co-located with those of other slices.
    # The rest are already known to repeat and can go to any partition, which avoids hot-key skew.
    salt = xxhash64("doc_id", "start")
    anchor_window = Window.partitionBy(
        when(col("is_witness"), col("anchor")).otherwise(salt)
    )
    return (
        occurrences.withColumn("met", count("*").over(anchor_window))
        .filter("recurs OR met > 1")
        .select(
            struct("doc_id", "variant").alias("key"), "start", "length", *_PASSAGE_KEY
        )
    )


def _with_text(passages: DataFrame, docs: DataFrame) -> DataFrame:
    """Add each passage's `text`. All joins in a query plan share one shuffle of the documents."""
    passages_by_doc = passages.groupBy("key").agg(
        collect_list(struct(*_PASSAGE_KEY, "copies", "start", "length")).alias(
            "passages"
        )
    )

    def extract_passages(result: Column) -> Column:
        def slice_passages(doc_words: Column) -> Column:
            def with_text(passage: Column) -> Column:
                passage_words = F.slice(
                    doc_words, passage["start"] + 1, passage["length"]
                )
                return passage.withField("text", concat_ws(" ", passage_words))

            return transform(result["passages"], with_text)

        # Referencing `doc_id` gives this join the final join's columns, so Spark reuses the shuffle.
        is_matched = result.isNotNull() & result["key"]["doc_id"].eqNullSafe(
            col("doc_id")
        )
        return struct(
            when(is_matched, bind_once(words("text"), slice_passages)).alias("passages")
        )

    return join_results(
        docs.select("doc_id", "text"), passages_by_doc, extract_passages
    ).select(inline("passages"))


def _repartition_by_shard(passages: DataFrame, num_shards: int):
    """Group by shard, assigning shards round-robin to partitions that AQE won't coalesce by size."""
    sharded = passages.withColumn("shard", pmod("anchor", lit(num_shards)).cast("int"))
    num_partitions = get_shuffle_partitions(passages.sparkSession)
    return sharded.repartitionById(num_partitions, "shard").groupBy("shard")


def _build_shard_automaton(shard: pa.Table) -> tuple[pa.Table, Words, SuffixAutomaton]:
    # Deduplicate, because duplicate document rows emit the same passages more than once.
    shard = shard.group_by(
        [*_PASSAGE_KEY, "copies", "text"], use_threads=False
    ).aggregate([])
    passages = Words.of(shard["text"].combine_chunks())
    return shard, passages, SuffixAutomaton(passages, shard["copies"].to_numpy() > 1)


def _find_long_matches(
    automaton: SuffixAutomaton, passages: Words, min_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the passage index, start and end of each maximal repeat of at least `min_words`."""
    match_lengths = automaton.matching_statistics(passages)
    is_maximal = np.diff(match_lengths, append=0) <= 0
    last_positions = np.flatnonzero(is_maximal & (match_lengths >= min_words))
    passage_indices = passages.owners(last_positions)
    ends = last_positions + 1 - passages.offsets[passage_indices]
    return passage_indices, ends - match_lengths[last_positions], ends


def _match_with_broadcast(
    docs: DataFrame, reference: DataFrame, num_shards: int, min_words: int
) -> DataFrame:
    """Build the automata on executors, broadcast them, and remove repeated spans map-side."""

    def build_automaton(shard: pa.Table) -> pa.Table:
        anchors = np.unique(shard["anchor"].to_numpy())
        return pa.table(
            {"shard": [pickle.dumps((anchors, _build_shard_automaton(shard)[2]))]}
        )

    shard_rows = (
        _repartition_by_shard(reference, num_shards)
        .applyInArrow(build_automaton, "shard binary")
        .collect()
    )
    automata_bc = docs.sparkSession.sparkContext.broadcast(
        [pickle.loads(row.shard) for row in shard_rows]
    )

    def match_and_remove(texts: pa.Array) -> pa.Array:
        batch = Words.of(texts)
        passages = split_into_passages(batch, min_words)
        spans = [np.zeros((2, 0), np.int64)]
        for anchors, automaton in automata_bc.value:
            in_shard = np.isin(passages.anchors, anchors)
            starts = passages.starts[in_shard]
            lengths = passages.lengths[in_shard]
            unique_ids, ids = np.unique(
                batch.ids[ranges(starts, lengths)], return_inverse=True
            )
            passage_words = Words(
                batch.vocabulary.take(unique_ids), ids, compute_offsets(lengths)
            )
            passage_indices, *bounds = _find_long_matches(
                automaton, passage_words, min_words
            )
            spans.append(starts[passage_indices] + np.array(bounds))
        spans = np.hstack(spans)
        text_indices = batch.owners(spans[0])
        return _remove_spans(
            texts, text_indices, *(spans - batch.offsets[text_indices])
        )

    return with_struct_fields(docs, sliced_udf(match_and_remove, _RESULT_TYPE)("text"))


def _match_in_shards(
    docs: DataFrame,
    reference: DataFrame,
    num_shards: int,
    shard_words: int,
    min_words: int,
) -> DataFrame:
    """Return the repeated spans of each passage as word ranges [`first`, `after`).

    Boilerplate that appears in many contexts creates a hot anchor with more passages than a shard
    can hold. These are split into individual windows, keyed by their own hash to spread evenly.
    """

    def match_shard(shard: pa.Table) -> pa.Table:
        shard, passages, automaton = _build_shard_automaton(shard)
        passage_indices, starts, ends = _find_long_matches(
            automaton, passages, min_words
        )
        key_columns = {name: shard[name].take(passage_indices) for name in _PASSAGE_KEY}
        return pa.table(key_columns | {"first": starts, "after": ends})

    def match_passages(passages: DataFrame, shard_count: int) -> DataFrame:
        shard_count = max(shard_count, get_shuffle_partitions(docs.sparkSession))
        grouped = _repartition_by_shard(
            passages.select(*_PASSAGE_KEY, "copies", "text"), shard_count
        )
        return grouped.applyInArrow(
            match_shard, "anchor long, fingerprint long, first long, after long"
        )

    anchor_sizes = reference.groupBy("anchor").agg(F.sum("length").alias("load"))
    hot_anchors = materialize(anchor_sizes.filter(col("load") > shard_words))
    (hot_word_count,) = hot_anchors.agg(F.sum("load")).first()
    if not hot_word_count:
        return match_passages(_with_text(reference, docs), num_shards)

    flagged = lookup_join(reference, hot_anchors, ["anchor"], ["fingerprint"], "left")
    offsets = explode(sequence(lit(0), col("length") - min_words))
    window_text = concat_ws(
        " ", F.slice(split("text", " "), col("offset") + 1, min_words)
    )
    windows = (
        _with_text(flagged.filter("load IS NOT NULL"), docs)
        .distinct()
        .select(
            struct(*_PASSAGE_KEY).alias("passage"),
            "copies",
            "text",
            offsets.alias("offset"),
        )
        .withColumn("text", window_text)
        .withColumns({"anchor": xxhash64("text"), "fingerprint": crc32("text")})
    )
    distinct_windows = windows.groupBy(*_PASSAGE_KEY, "text").agg(
        F.sum("copies").alias("copies")
    )
    repeated_windows = match_passages(
        distinct_windows, hot_word_count * min_words // (2 * shard_words) + 1
    )
    hot_matches = windows.join(repeated_windows, _PASSAGE_KEY, "semi").select(
        "passage.*", "offset", col("offset") + min_words
    )
    return match_passages(
        _with_text(flagged.filter("load IS NULL"), docs), num_shards
    ).union(hot_matches)


def _remove_spans(
    texts: pa.Array, text_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Merge overlapping or adjacent spans in each text and remove the words they cover."""
    merged = [[] for _ in range(len(texts))]
    order = np.lexsort((starts, text_indices))
    for text_index, start, end in zip(
        *[values[order].tolist() for values in (text_indices, starts, ends)]
    ):
        spans = merged[text_index]
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
        else:
            spans.append((start, end))

    kept_texts = texts.fill_null("").to_pylist()
    for row, spans in enumerate(merged):
        if spans:
            tokens = _WORD_AND_SPACE.findall(kept_texts[row])
            leading_whitespace = kept_texts[row][: kept_texts[row].index(tokens[0])]
            for start, end in spans:
                tokens[start:end] = [""] * (end - start)
            kept_texts[row] = leading_whitespace + "".join(tokens)
    counts = [sum(end - start for start, end in spans) for spans in merged]
    return pa.StructArray.from_arrays(
        [
            pa.array(kept_texts, texts.type),
            pa.array(merged, _SPANS_ARROW_TYPE),
            pa.array(counts, pa.int64()),
        ],
        ["kept_text", "removed", "n_removed"],
    )
