"""Test SimHash fingerprints and near-duplicate groups against a brute-force reference."""

import random
import re

import numpy as np
import pytest
import xxhash

from tests.compare import assert_rows, executed_plan
from tests.llm.corpus import edge_case_documents, read_rows
from tests.shop import create_df
from tillstar.llm import queries
from tillstar.llm.pivot_search import find_spanning_edges, candidate_pairs
from tillstar.llm.simhash import drop_near_duplicates


def fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_hamming_groups(fingerprints, distance: int = 3) -> dict[int, frozenset]:
    pairs = (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= distance
    )
    return reference_components(fingerprints, pairs)


def expected_rows(docs: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text, *_ in docs]
    groups = reference_hamming_groups({fp for _, fp in fingerprints})
    rows_with_id = [(doc_id, fp) for doc_id, fp in fingerprints if doc_id is not None]

    def get_min_doc_id(fp: int) -> int | None:
        return min(
            (doc_id for doc_id, other_fp in rows_with_id if other_fp in groups[fp]),
            default=None,
        )

    return [(doc_id, f"{fp:016x}", get_min_doc_id(fp)) for doc_id, fp in fingerprints]


def test_query_matches_brute_force(spark, data_dir):
    assert_rows(
        queries.near_copies(spark, data_dir), expected_rows(read_rows(data_dir))
    )


@pytest.mark.parametrize(
    ("distance", "cell_rows"), [(0, 1024), (3, 1024), (3, 60), (7, 250)]
)
def test_splitting_oversized_cells_preserves_components(
    spark, configure, distance, cell_rows
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    rng = random.Random(distance)

    def flip_random_bits(value: int, num_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(63), num_bits))

    chain = [-(2**63)]
    while len(chain) < 100:
        chain.append(
            flip_random_bits(chain[-1], rng.choice([distance, distance, distance + 1]))
        )
    cluster = [flip_random_bits(12345, rng.randint(1, 6)) for _ in range(500)]
    fingerprints = {
        *chain,
        *cluster,
        *(rng.getrandbits(64) - 2**63 for _ in range(200)),
    }
    df = create_df(spark, [(fp,) for fp in fingerprints], "fingerprint long")
    edges = find_spanning_edges(df, distance, cell_rows=cell_rows)
    assert reference_components(
        fingerprints, edges.collect()
    ) == reference_hamming_groups(fingerprints, distance)
    assert not re.search("NestedLoop|Cartesian", executed_plan(edges))


def test_candidate_pairs_are_pruned_by_pivot_distance():
    pivot_distances = np.array([[1, 9], [2, 5], [4, 6], [5, 9], [5, 9]], np.int8)
    batches = candidate_pairs(
        np.array([7, 7, 7, 7, 8]), pivot_distances, max_distance=3
    )
    assert {pair for batch in batches for pair in zip(*batch)} == {
        (0, 2),
        (1, 2),
        (2, 3),
    }


def test_drop_near_duplicates_keeps_one_full_row_per_group(clashing, at_scale):
    deduplicated = drop_near_duplicates(clashing)
    assert (
        deduplicated.dtypes == clashing.dtypes
        and deduplicated.exceptAll(clashing).isEmpty()
    )
    canonical_ids = {
        int(fp, 16): canonical_id
        for _, fp, canonical_id in expected_rows(edge_case_documents())
    }
    groups = set(reference_hamming_groups(canonical_ids).values())
    assert_rows(
        deduplicated.select("doc_id"),
        [(canonical_ids[min(group)],) for group in groups],
    )
