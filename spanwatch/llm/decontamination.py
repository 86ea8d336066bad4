"""Detect benchmark contamination in documents using approximate word-level matching.

An item allowed `k` edits is split into `k + 1` pieces, so any match contains at least one piece
unchanged. Exact piece matches are found for a whole batch of documents, and only the surrounding
windows are verified with Myers' bit-parallel edit distance. An edit inserts, deletes or substitutes
one word. Case and punctuation around words are ignored.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    collect_set,
    explode,
    floor,
    octet_length,
    struct,
    zeroifnull,
)

from spanwatch.llm.batches import Words, sliced_udf
from spanwatch.llm.columns import (
    document_key,
    bind_once,
    with_struct_fields,
    join_results,
)
from spanwatch.operators.ordered import with_running_totals
from spanwatch.session import materialize, distribute_package

BLOCK_BYTES = 4 * 1024 * 1024
_LEAKS_TYPE = "array<struct<item_id: bigint, distance: bigint>>"
_LEAKS_ARROW_TYPE = pa.list_(pa.struct({"item_id": pa.int64(), "distance": pa.int64()}))
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SEED_WORDS = 4


@dataclass(frozen=True)
class MatchTolerance:
    """Thresholds for matching a benchmark item."""

    error_percent: int = 20
    # Shorter items are ignored because they match by chance.
    min_item_words: int = 5
    # A single line with at least this many words counts as a match without the rest of the item.
    min_line_words: int = 8


def substring_edit_distance(pattern: Sequence[int], text: Iterable[int]) -> int:
    """Return the minimum edit distance from `pattern` to any substring of `text` (Myers, 1999)."""
    match_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        match_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    # Bit vectors of deltas: vertical +1/-1 (vp, vn), horizontal +1/-1 (hp, hn), diagonal 0 (d0).
    vp, vn = full_mask, 0
    min_distance = distance = len(pattern)
    for symbol in text:
        eq = match_masks.get(symbol, 0)
        d0 = (((eq & vp) + vp) ^ vp) | eq | vn
        hp, hn = vn | ~(d0 | vp), vp & d0
        distance += bool(hp & high_bit) - bool(hn & high_bit)
        min_distance = min(min_distance, distance)
        vn = hp << 1 & d0 & full_mask
        vp = (hn << 1 | ~(hp << 1 | d0)) & full_mask
    return min_distance


class PieceIndex:
    """Index of the pieces in a block of benchmark items, keyed by a hash of their leading words."""

    def __init__(
        self, items: Sequence[tuple[int | None, str]], tolerance: MatchTolerance
    ):
        passages = [
            (item_id, text, tolerance.min_item_words) for item_id, text in items
        ]
        for item_id, text in items:
            if "\n" in text:
                passages += [
                    (item_id, line, tolerance.min_line_words)
                    for line in text.split("\n")
                ]
        words = Words.of(
            pa.array([text for _, text, _ in passages], pa.string())
        ).bare()
        self._vocabulary = words.vocabulary
        self._passages: list[tuple[int | None, list[int], int]] = []
        # Seed length -> seed hash -> [(passage index, piece start, piece end)].
        self._pieces: dict[int, dict[int, list[tuple[int, int, int]]]] = {}

        seeds = [hashes.tolist() for hashes in _seed_hashes(words.ids)]
        sizes = words.lengths.tolist()
        for (item_id, _, min_words), offset, size in zip(
            passages, words.offsets, sizes
        ):
            if size < max(min_words, 1):
                continue
            max_edits = min(size * tolerance.error_percent // 100, size - 1)
            for piece in range(max_edits + 1):
                start = size * piece // (max_edits + 1)
                end = size * (piece + 1) // (max_edits + 1)
                length = min(end - start, _SEED_WORDS)
                pieces_by_hash = self._pieces.setdefault(length, {})
                entries = pieces_by_hash.setdefault(
                    seeds[length - 1][offset + start], []
                )
                entries.append((len(self._passages), start, end))
            self._passages.append(
                (item_id, words.ids[offset : offset + size].tolist(), max_edits)
            )
        self._seeds = {
            n: pa.array(list(hashes), pa.uint64()) for n, hashes in self._pieces.items()
        }

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the items matched in each text, with the minimum distance over their passages."""
        words = Words.of(texts).bare()
        vocab_ids = (
            pc.index_in(words.vocabulary, self._vocabulary).fill_null(-1).to_numpy()
        )
        ids = vocab_ids[words.ids]
        leaks = [{} for _ in range(len(texts))]
        seen = set()
        for text_idx, passage_idx, match_start in self._hits(ids, words):
            item_id, pattern, max_edits = self._passages[passage_idx]
            if (
                leaks[text_idx].get(item_id) == 0
                or (text_idx, passage_idx, match_start) in seen
            ):
                continue
            seen.add((text_idx, passage_idx, match_start))
            start = max(match_start - max_edits, words.offsets[text_idx])
            end = min(
                match_start + len(pattern) + max_edits, words.offsets[text_idx + 1]
            )
            distance = substring_edit_distance(pattern, ids[start:end].tolist())
            if distance <= max_edits:
                leaks[text_idx][item_id] = min(
                    distance, leaks[text_idx].get(item_id, distance)
                )
        return pa.array([list(matches.items()) for matches in leaks], _LEAKS_ARROW_TYPE)

    def _hits(self, ids: np.ndarray, words: Words) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, passage index, passage start if unedited) per exact piece match."""
        for length, hashes in enumerate(_seed_hashes(ids), start=1):
            if length not in self._seeds:
                continue
            positions = np.flatnonzero(pc.is_in(hashes, self._seeds[length]))
            text_indices = words.owners(positions).tolist()
            seeds = hashes[positions].tolist()
            for position, text_idx, seed in zip(
                positions.tolist(), text_indices, seeds
            ):
                for passage_idx, start, end in self._pieces[length][seed]:
                    piece = self._passages[passage_idx][1][start:end]
                    if ids[position : position + len(piece)].tolist() == piece:
                        yield text_idx, passage_idx, position - start


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add `leaks` (sorted `item_id` and `distance` of matched items) and a `contaminated` flag.

    `benchmark` has `item_id` and `text` columns. Its size is computed first. If it fits in
    `block_bytes`, it is broadcast and the documents are not shuffled; otherwise it is searched
    block by block. Null, empty and very short items never match, nor do null or empty documents.
    Null item ids are reported as null. Rows are searched independently, so duplicate rows get the
    same result. Existing columns with the output names are overwritten.
    """
    spark = docs.sparkSession
    distribute_package(spark)
    items = benchmark.select("item_id", "text").filter("text IS NOT NULL").distinct()
    items = items.withColumn("bytes", octet_length("text") + 8)
    (total_bytes,) = items.agg(zeroifnull(F.sum("bytes"))).first()

    def search_block(block: DataFrame) -> Column:
        index = PieceIndex(block.select("item_id", "text").collect(), tolerance)
        broadcast_index = spark.sparkContext.broadcast(index)
        return sliced_udf(
            lambda texts: broadcast_index.value.search(texts), _LEAKS_TYPE
        )("text")

    def build_output(leaks: Column) -> Column:
        leaks = array_sort(coalesce(leaks, array().cast(_LEAKS_TYPE)))
        return struct(leaks.alias("leaks"), (F.size(leaks) > 0).alias("contaminated"))

    if total_bytes <= block_bytes:
        return with_struct_fields(docs, bind_once(search_block(items), build_output))

    items = materialize(
        with_running_totals(items, [], ["item_id", "text"], {"bytes": F.sum})
    )
    block_id = floor(zeroifnull("bytes_before") / block_bytes)
    block_leaks = []
    for i in range(total_bytes // block_bytes + 1):
        leak = explode(search_block(items.filter(block_id == i))).alias("leak")
        block_leaks.append(materialize(docs.select(document_key().alias("key"), leak)))
    doc_leaks = (
        reduce(DataFrame.union, block_leaks)
        .groupBy("key")
        .agg(collect_set("leak").alias("all"))
    )
    return join_results(docs, doc_leaks, lambda result: build_output(result["all"]))


def _seed_hashes(ids: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the hashes of the word n-grams at each position, for n from 1 to `_SEED_WORDS`."""
    hashes = symbols = ids.astype(np.uint64)
    for length in range(1, _SEED_WORDS + 1):
        yield hashes
        hashes = hashes[:-1] * _HASH_MULTIPLIER + symbols[length:]
