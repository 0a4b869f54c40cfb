"""Check SimHash groups against bit-by-bit fingerprints and a brute-force pairwise comparison."""

import random
import re

import numpy as np
import pandas as pd
import pytest
import xxhash

from farelens.llm import simhash
from farelens.llm.gray_index import GrayIndex, gray_rank
from farelens.llm.queries import simhash_groups
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, make_edge_case_rows
from tests.support import dense
from tests.support.compare import assert_same_rows, to_tuples


def compute_reference_simhash(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall("[^\x20\x09-\x0d]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], dtype=np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_pairs_within_distance(hashes, max_distance: int) -> set[tuple[int, int]]:
    hashes = np.array(hashes, dtype=np.uint64)
    within_distance = np.triu(
        np.bitwise_count(hashes[:, None] ^ hashes) <= max_distance, 1
    )
    return set(map(tuple, np.argwhere(within_distance).tolist()))


def find_connected_components(edges) -> dict[int, frozenset]:
    components = {}
    for left, right in edges:
        if left not in components.get(right, ()):
            merged = components.get(left, frozenset([left])) | components.get(
                right, frozenset([right])
            )
            components.update(dict.fromkeys(merged, merged))
    return components


def make_clustered_hashes(count: int) -> list[int]:
    """Generate distinct hashes by repeatedly flipping a few bits of an earlier hash."""
    rng = random.Random(1)
    hashes = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(6))]
    while len(hashes) < count:
        flipped_bits = rng.sample(range(64), rng.randint(1, 4))
        hashes.append(rng.choice(hashes) ^ sum(1 << bit for bit in flipped_bits))
    return list(dict.fromkeys(hashes[:count]))


def test_gray_rank_inverts_gray_code():
    ranks = np.random.default_rng(1).integers(0, 2**64, 100, dtype=np.uint64)
    assert (gray_rank(ranks ^ ranks >> 1) == ranks).all()


@pytest.mark.parametrize(
    "count, distance", [(0, 2), (1, 2), (2, 64), (777, 2), (1500, 5)]
)
def test_index_finds_exactly_the_pairs_within_hamming_distance(count, distance):
    index = GrayIndex(np.array(make_clustered_hashes(count), dtype=np.uint64))
    pairs = [pair for batch in index.pairs_within(distance) for pair in zip(*batch)]
    assert sorted(pairs) == sorted(find_pairs_within_distance(index.codes, distance))


@pytest.mark.parametrize("distance, max_shard_rows", [(3, 10_000), (2, 60)])
def test_hamming_edges_yield_same_components_as_brute_force(
    table, monkeypatch, distance, max_shard_rows
):
    monkeypatch.setattr(simhash, "SHARD_ROWS", 30)
    monkeypatch.setattr(simhash, "MAX_SHARD_ROWS", max_shard_rows)
    hashes = make_clustered_hashes(900)
    signed_hashes = np.array(hashes, dtype=np.uint64).view(np.int64).tolist()
    edges_df = simhash.find_hamming_edges(
        table(zip(signed_hashes), "fingerprint BIGINT"), distance
    )
    expected = find_connected_components(
        (signed_hashes[i], signed_hashes[j])
        for i, j in find_pairs_within_distance(hashes, distance)
    )
    assert find_connected_components(to_tuples(edges_df)) == expected


def test_groups_match_brute_force_on_sample_with_near_duplicates(
    spark, datasets, tmp_path
):
    docs = dense.load(datasets["small"], "documents")
    docs = pd.concat(
        [docs, docs.assign(doc_id=~docs.doc_id, text=docs.text + " One more word")]
    )
    docs.to_parquet(tmp_path / "documents.parquet", index=False)
    ids = docs.doc_id.tolist()
    hashes = [compute_reference_simhash(text) for text in docs.text]
    components = find_connected_components(
        (ids[i], ids[j]) for i, j in find_pairs_within_distance(hashes, 2)
    )
    expected = [
        (i, f"{fingerprint:016x}", min(components.get(i, [i])))
        for i, fingerprint in zip(ids, hashes)
    ]
    assert len({component for *_, component in expected}) < len(set(hashes))
    assert_same_rows(simhash_groups(spark, str(tmp_path)), expected)


def test_groups_edge_case_rows(odd_docs, no_docs):
    component_ids = [1, 1, 1, 4, 5, 6, 6, 7, 7, 8, -(2**63), None, 1]
    expected = [
        (
            doc_id,
            int(np.uint64(compute_reference_simhash(text)).view(np.int64)),
            component,
        )
        for (doc_id, text), component in zip(make_edge_case_rows(), component_ids)
    ]
    assert_same_rows(simhash.near_duplicate_groups(odd_docs), expected)
    assert simhash.near_duplicate_groups(no_docs).isEmpty()


def test_keeps_one_row_per_group_and_shuffles_text_once(odd_docs, many_tasks, capsys):
    deduped_df = simhash.drop_near_duplicates(odd_docs)
    deduped_df.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 3
    assert deduped_df.columns == odd_docs.columns
    passthrough_values = ["mine"] * len(CONFLICTING_COLUMN_NAMES)
    assert_same_rows(
        deduped_df,
        [
            (*make_edge_case_rows()[i], *passthrough_values)
            for i in (0, 3, 4, 5, 7, 9, 10, 11)
        ],
    )
