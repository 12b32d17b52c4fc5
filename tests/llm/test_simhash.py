"""Test SimHash fingerprints and connected components against per-shingle hashing and all-pairs comparison."""

from __future__ import annotations

from itertools import combinations
from random import Random

import pytest
from xxhash import xxh64_intdigest

from ridgecast.llm.queries import simhash_components
from ridgecast.llm.simhash import (
    AnchorSearch,
    drop_near_duplicates,
    find_near_duplicates,
    find_spanning_edges,
)
from tests.llm.corpus import (
    create_documents_df,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_prose,
)
from tests.support import create_df


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(shingle_hash >> bit & 1 for shingle_hash in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def reference_groups(fingerprints, max_distance=3):
    pairs = combinations(set(fingerprints), 2)
    return reference_components(
        fingerprints,
        ((a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance),
    )


def make_near_duplicates():
    return [
        (n, generate_prose(n % 4, 300) + " changed" * (n // 4)) for n in range(24)
    ] + make_edge_case_rows()


@pytest.mark.parametrize(
    ("search", "walks"),
    [
        (AnchorSearch(), 40),
        (AnchorSearch(tile_rows=16), 10),
        (AnchorSearch(2, parts=1), 4),
        (AnchorSearch(5, 4), 10),
    ],
)
def test_anchor_search_preserves_connected_components(spark, search, walks):
    rng, fingerprints = Random(3), set()
    for _ in range(walks):
        fingerprint = rng.getrandbits(64)
        for _ in range(25):
            fingerprint ^= sum(
                1 << bit
                for bit in rng.sample(
                    range(64), rng.randint(1, search.max_distance + 1)
                )
            )
            fingerprints.add(fingerprint)
    fingerprints |= {fingerprint ^ rng.getrandbits(16) << 48 for _ in range(200)}
    signed_fingerprints = [fingerprint - 2**63 for fingerprint in fingerprints]

    edges = find_spanning_edges(
        create_df(
            spark,
            "fingerprint bigint",
            [(fingerprint,) for fingerprint in signed_fingerprints],
        ),
        search,
    ).collect()
    assert reference_components(signed_fingerprints, edges) == reference_groups(
        signed_fingerprints, search.max_distance
    )


def test_edge_count_is_linear_for_dense_cluster(spark):
    cluster_df = spark.range(512).selectExpr("id * 2 AS fingerprint")
    assert find_spanning_edges(cluster_df, AnchorSearch()).distinct().count() < 4 * 512


def test_components_match_all_pairs_reference(spark, tmp_path, no_broadcasts):
    rows = [
        (doc_id, reference_fingerprint(text)) for doc_id, text in make_near_duplicates()
    ]
    groups = reference_groups([fingerprint for _, fingerprint in rows])
    rows_with_id = [
        (doc_id, fingerprint) for doc_id, fingerprint in rows if doc_id is not None
    ]
    min_doc_ids = {
        node: min(
            (
                doc_id
                for doc_id, fingerprint in rows_with_id
                if fingerprint in groups[node]
            ),
            default=None,
        )
        for node in groups
    }
    assert any(len(group) > 2 for group in groups.values())

    create_documents_df(spark, make_near_duplicates()).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", min_doc_ids[fingerprint])
        for doc_id, fingerprint in rows
    ]
    assert to_sorted_tuples(
        simhash_components(spark, str(tmp_path)).collect()
    ) == to_sorted_tuples(expected)

    docs_df = create_documents_df(spark, make_near_duplicates())
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    representatives = [
        (row.doc_id, min(groups[reference_fingerprint(row.text)]))
        for row in deduplicated_df.collect()
    ]
    assert to_sorted_tuples(representatives) == to_sorted_tuples(
        {(min_doc_ids[fingerprint], min(groups[fingerprint])) for fingerprint in groups}
    )


def test_empty_input_returns_no_components(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_rejects_too_few_parts_for_max_distance():
    with pytest.raises(ValueError, match="more than 1 parts"):
        AnchorSearch(max_distance=6, parts=1)
