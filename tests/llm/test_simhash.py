"""Test SimHash fingerprints, near-duplicate pairs and components against brute-force references."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from spanwatch.llm import queries, simhash
from spanwatch.llm.components import connected_components
from tests.llm import corpus
from tests.llm.corpus import documents, create_df, split_lowercase_words, prose


def reference_fingerprint(text: str | None) -> int:
    words = split_lowercase_words(text)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_roots(edges) -> dict:
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def reference_components(rows) -> list[int | None]:
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    roots = reference_roots(
        p for p in combinations(set(fingerprints), 2) if (p[0] ^ p[1]).bit_count() <= 2
    )
    doc_roots = sorted(
        (i, roots.get(fp, fp))
        for (i, _), fp in zip(rows, fingerprints)
        if i is not None
    )
    min_id_by_root = {root: doc_id for doc_id, root in reversed(doc_roots)}
    return [min_id_by_root.get(roots.get(fp, fp)) for fp in fingerprints]


@pytest.mark.parametrize(
    "distance, cell_size", [(0, 256), (1, 2), (2, 256), (2, 3), (3, 40)]
)
def test_finds_all_near_pairs_in_skewed_buckets(spark, distance, cell_size):
    rng = random.Random(distance)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(3))]
    flip_masks = [
        sum(1 << b for b in rng.sample(range(64), rng.randrange(4))) for _ in range(400)
    ]
    fingerprints = sorted({(rng.choice(centres) ^ mask) - 2**63 for mask in flip_masks})
    fingerprints_df = create_df(
        spark, [(fp,) for fp in fingerprints], "fingerprint long"
    )
    actual = simhash.find_near_pairs(fingerprints_df, distance, cell_size).collect()
    pairs = combinations(fingerprints, 2)
    assert sorted(actual) == [
        (a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= distance
    ]


def test_connected_components_of_chain_star_and_random_graphs(spark, many_partitions):
    rng = random.Random(1)
    chain = rng.sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), *[(199, i) for i in range(100, 199)], (7, 7)]
    edges += [
        (rng.randrange(-90, 0), rng.randrange(-90, 0)) for _ in range(60)
    ] + edges[:5]
    actual = connected_components(create_df(spark, edges, "a long, b long")).collect()
    roots = reference_roots(edges).items()
    assert sorted(actual) == sorted(
        (node, root) for node, root in roots if node != root
    )


def test_groups_and_drops_near_duplicates_with_edge_cases(spark):
    long_text = prose(1, 100_000)
    variants = [f"{prose(2, 1500)} {suffix}" for suffix in "abcdefgh"]
    texts = [
        prose(3),
        long_text,
        long_text.replace("ka", "KA") + " x",
        *variants,
        prose(3),
    ]
    rows = corpus.with_edge_case_rows(texts)
    docs = corpus.with_clashing_columns(
        documents(spark, rows), "fingerprint", "component_id"
    )

    grouped = simhash.find_near_duplicates(docs).collect()

    corpus.assert_columns_passed_through(grouped)
    expected = [(*row, root) for row, root in zip(rows, reference_components(rows))]
    assert Counter(
        (row.doc_id, row.text, row.component_id) for row in grouped
    ) == Counter(expected)
    assert all(
        row.fingerprint % 2**64 == reference_fingerprint(row.text) for row in grouped
    )
    assert expected[2][2] == 1

    deduplicated = simhash.drop_near_duplicates(docs).collect()
    corpus.assert_columns_passed_through(deduplicated)
    representatives = {
        (doc_id, text) for doc_id, text, root in expected if doc_id == root
    }
    assert Counter((row.doc_id, row.text) for row in deduplicated) == Counter(
        representatives
    )


def test_handles_empty_input(spark):
    assert simhash.find_near_duplicates(documents(spark, [])).collect() == []


def test_sample_documents_match_reference(spark, samples):
    docs = spark.read.parquet(f"{samples}/sf0.01/documents.parquet")
    rows = docs.select("doc_id", "text").collect()
    actual = queries.group_near_duplicates(spark, f"{samples}/sf0.01").collect()
    expected = zip(rows, reference_components(rows))
    assert set(actual) == {
        (i, f"{reference_fingerprint(t):016x}", root) for (i, t), root in expected
    }
