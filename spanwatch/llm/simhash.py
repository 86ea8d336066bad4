"""Near-duplicate detection using SimHash fingerprints and pivot-based filtering.

A fingerprint's distance table holds its Hamming distances to fixed pivot fingerprints. By the
triangle inequality, two fingerprints within `r` bits differ by at most `r` in every coordinate.
Pairs with a larger difference are pruned, and the rest are verified by exact Hamming distance.

Pivot distances also provide the blocking keys for candidate pairs. The *local* pivots are zero and
the 32 fingerprints with one pair of adjacent bits set. Relative to the distance to zero, flipping
one bit changes the distance to only one of these, so near fingerprints differ in at most `r` such
coordinates. A cell fixes some coordinates and leaves the others free, such that every near pair
shares a cell. Oversized cells are recursively split on their free coordinates.
"""

import json
from functools import reduce
from itertools import combinations
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    bitwise_not,
    coalesce,
    col,
    concat_ws,
    explode,
    explode_outer,
    from_json,
    get,
    greatest,
    lit,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from spanwatch.llm.columns import (
    document_key,
    bind_once,
    lower_ascii,
    join_results,
    words,
)
from spanwatch.llm.components import connected_components
from spanwatch.operators.joins import lookup_join, salted_join
from spanwatch.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
CELL_SIZE = 256
_LOCAL_PIVOTS = [0b11 << shift for shift in range(0, 64, 2)]
# Walsh functions: any two differ in 32 bits, so each pivot prunes pairs that the others miss.
_SPREAD_PIVOTS = [
    sum(((bit & row).bit_count() & 1) << bit for bit in range(64))
    for row in range(1, 64, 2)
]


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Compute the 64-bit SimHash `fingerprint` for each document `key`.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles. A text
    shorter than `shingle_words` forms a single shingle; a text with no words has fingerprint 0.
    """

    def hash_shingles(doc_words: Column) -> Column:
        def hash_shingle(start: Column) -> Column:
            shingle = [
                get(doc_words, start + offset) for offset in range(shingle_words)
            ]
            return xxhash64(concat_ws(" ", *shingle))

        starts = sequence(lit(0), greatest(size(doc_words) - shingle_words, lit(0)))
        return when(size(doc_words) > 0, transform(starts, hash_shingle))

    exploded_hash = explode_outer(
        bind_once(words(lower_ascii("text")), hash_shingles)
    ).alias("hash")
    keyed_docs = docs.select(document_key().alias("key"), "text").select(
        "key.*", "text"
    )
    # Each sum counts two bit positions at once, one in each 32-bit half.
    packed_counts = [
        F.sum(shiftrightunsigned("hash", bit).bitwiseAND(1 << 32 | 1))
        for bit in range(32)
    ]
    bit_counts = [c.bitwiseAND(2**32 - 1) for c in packed_counts] + [
        shiftright(c, 32) for c in packed_counts
    ]
    bits = array(
        *[(2 * count > F.count("hash")).cast("long") for count in reversed(bit_counts)]
    )
    fingerprint = aggregate(
        bits, lit(0).cast("long"), lambda acc, bit: shiftleft(acc, 1) + zeroifnull(bit)
    )
    return (
        keyed_docs.select("doc_id", "variant", exploded_hash)
        .groupBy("doc_id", "variant")
        .agg(fingerprint.alias("fingerprint"))
        .select(struct("doc_id", "variant").alias("key"), "fingerprint")
    )


def find_near_pairs(
    unique_fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Find all pairs `one` < `other` of distinct `fingerprint` values within `max_distance` bits."""
    cell_keys = ["free", "fixed"]
    pivot_distances = array(*[_hamming_distance(pivot) for pivot in _SPREAD_PIVOTS])
    members = _assign_cells(unique_fingerprints, max_distance, cell_size).repartition(
        *cell_keys
    )
    left, right = (
        members.select(
            *cell_keys,
            col("fingerprint").alias(name),
            pivot_distances.alias(f"{name}_table"),
        )
        for name in ("one", "other")
    )
    differences = [col("one_table")[i] - col("other_table")[i] for i in range(32)]
    passes_pivot_filter = reduce(
        and_, [F.abs(difference) <= max_distance for difference in differences]
    )
    within_distance = bit_count(col("one").bitwiseXOR(col("other"))) <= max_distance
    return (
        left.join(right.hint("merge"), cell_keys)
        .filter((col("one") < col("other")) & passes_pivot_filter & within_distance)
        .select("one", "other")
        .distinct()
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Add `fingerprint`, `component_id` and `is_first`.

    Documents are grouped into connected components of near fingerprints. `component_id` is the
    smallest id in the component (nulls last), and `is_first` flags that document. Null and empty
    texts have fingerprint 0, which is matched like any other. Duplicate rows get the same result.
    Fingerprints are deduplicated before the search. Existing output columns are overwritten.
    """

    def build_output_fields(result: Column) -> Column:
        return struct(
            result["fingerprint"].alias("fingerprint"),
            result["first"]["doc_id"].alias("component_id"),
            (result["first"] == result["key"]).alias("is_first"),
        )

    return join_results(
        docs,
        _assign_representatives(docs, shingle_words, max_distance),
        build_output_fields,
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per `find_near_duplicates` component, preserving the columns of `docs`."""
    representatives = _assign_representatives(docs, shingle_words, max_distance).filter(
        col("key") == col("first")
    )
    keyed_rows = docs.select(document_key().alias("key"), struct("*").alias("row"))
    # The join already partitions by key, so dropping duplicate rows needs no extra shuffle.
    return (
        keyed_rows.join(representatives.hint("merge"), "key", "semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )


def _assign_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each document's `key`, `fingerprint` and component representative's key (`first`)."""
    doc_fingerprints = materialize(fingerprints(docs, shingle_words))
    sort_key = struct(col("key.doc_id").isNull().alias("unnamed"), "key")
    unique_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    roots = connected_components(
        find_near_pairs(unique_fingerprints, max_distance)
    ).toDF("fingerprint", "root")
    with_roots = unique_fingerprints.join(roots, "fingerprint", "left")
    with_roots = materialize(
        with_roots.withColumn("root", coalesce("root", "fingerprint"))
    )
    representatives = with_roots.groupBy("root").agg(
        F.min("first")["key"].alias("first")
    )
    assignments = salted_join(
        with_roots.drop("first"), representatives, ["root"], ["fingerprint"]
    ).drop("root")
    return salted_join(doc_fingerprints, assignments, ["fingerprint"], ["key"])


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def _hamming_distance(pivot: int) -> Column:
    return bit_count(
        col("fingerprint").bitwiseXOR(lit(_to_signed_int64(pivot)).cast("long"))
    )


def _split_free_coordinates(free_mask: int, max_distance: int) -> list[int]:
    """Return submasks such that any `max_distance` free coordinates share at least one submask."""
    coordinates = [pivot for pivot in _LOCAL_PIVOTS if pivot & free_mask]
    if len(coordinates) <= max_distance:
        return []
    num_groups = min(max_distance + 2, len(coordinates))
    groups = [sum(coordinates[start::num_groups]) for start in range(num_groups)]
    return [
        _to_signed_int64(sum(subset)) for subset in combinations(groups, max_distance)
    ]


def _assign_cells(
    unique_fingerprints: DataFrame, max_distance: int, cell_size: int
) -> DataFrame:
    """Assign fingerprints to cells, keyed by the `free` coordinate mask and the `fixed` values.

    A cell has at most `cell_size` members, unless it has no coordinates left to split on.
    """
    # Each relative distance is 0, 1 or 2, and is packed into the two bits of its pivot.
    relative_distances = [
        shiftright(_hamming_distance(pivot) - _hamming_distance(0) + 2, 1)
        for pivot in _LOCAL_PIVOTS
    ]
    packed = reduce(
        add,
        [shiftleft(c.cast("long"), 2 * i) for i, c in enumerate(relative_distances)],
    )
    pending = unique_fingerprints.select(
        "fingerprint", packed.alias("local"), lit(-1).alias("wider")
    )
    masks, assignments, cell_keys = [-1], [], ["free", "fixed"]
    while any(
        (
            submasks := {
                mask: _split_free_coordinates(mask, max_distance) for mask in masks
            }
        ).values()
    ):
        submask_lookup = from_json(
            lit(json.dumps(submasks)), "map<string, array<bigint>>"
        )
        members = pending.withColumn(
            "free", explode(submask_lookup[col("wider").cast("string")])
        )
        members = members.withColumn(
            "fixed", col("local").bitwiseAND(bitwise_not("free"))
        )
        can_split = bit_count("free") > 2 * max_distance
        oversized_cells = (
            members.groupBy(*cell_keys)
            .count()
            .filter((col("count") > cell_size) & can_split)
        )
        oversized_cells = materialize(oversized_cells)
        # Safe to collect: the number of possible masks depends on max_distance, not on the data.
        masks = [
            row.free for row in oversized_cells.select("free").distinct().collect()
        ]
        if masks:
            members = lookup_join(
                members, oversized_cells, cell_keys, ["fingerprint"], "left"
            )
            pending = members.filter("count IS NOT NULL")
            pending = materialize(
                pending.selectExpr("fingerprint", "local", "free AS wider")
            )
            members = members.filter("count IS NULL")
        assignments.append(members.select(*cell_keys, "fingerprint"))
    if not assignments:
        raise ValueError(f"max_distance must be below {len(_LOCAL_PIVOTS)}")
    return reduce(DataFrame.union, assignments)
