"""Tests for SimHash near-duplicate groups, Hamming pairs and connected components against brute-force references."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from rentscope.llm.components import connected_components
from rentscope.llm.queries import near_duplicates
from rentscope.llm.simhash import (
    drop_near_duplicates,
    find_hamming_pairs,
    find_near_duplicate_groups,
    simhash,
)
from tests.llm.corpora import (
    NO_BROADCAST_OR_COALESCE_CONF,
    collect_by_id,
    make_documents_df,
    random_text,
    with_extra_columns,
)
from tests.support import create_df, settings


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_near_duplicate_pairs(fingerprints, max_distance):
    return {
        (a, b)
        for a, b in combinations(sorted(fingerprints), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    }


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return {node: min(component) for node, component in components.items()}


@pytest.mark.parametrize(
    "text",
    ["", " \n", "One", "two\x0bWORDS", "É b\xa0c d\x1ce", "a b c d", "a a a a a b"],
)
def test_short_text_fingerprints_match_reference(text):
    assert simhash(text.encode(), 3) == reference_simhash(text)


def test_chunked_text_fingerprints_match_reference():
    for text in (
        random_text(0, 100_000),
        (" " * 300_000).join("abcd"),
        "x" * 600_000 + " y",
    ):
        assert simhash(text.encode(), 3) == reference_simhash(text)


def test_sample_documents_with_near_duplicates_match_reference(
    spark, sample_texts, tmp_path
):
    texts = sample_texts | {
        -doc_id: f"{sample_texts[doc_id]} appended" for doc_id in range(1, 100)
    }
    make_documents_df(spark, list(texts.items())).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    component_ids = reference_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 2)
    )
    assert any(
        fingerprints[doc_id] != fingerprints[component_id]
        for doc_id, component_id in component_ids.items()
    )
    expected = {
        doc_id: (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in fingerprints
    }
    assert collect_by_id(near_duplicates(spark, str(tmp_path))) == expected


@pytest.mark.parametrize(
    ("distance", "crowded_size"),
    [(0, None), (1, 2), (2, None), (2, 3), (3, 8), (4, None)],
)
def test_finds_all_hamming_pairs_in_skewed_buckets(spark, distance, crowded_size):
    rng = random.Random(distance)
    base_fingerprint = rng.getrandbits(64)
    flip_masks = [1 << bit for bit in (0, 1, 7, 20, 31, 32, 33, 50, 62, 63)]
    variants = {
        base_fingerprint ^ sum(rng.sample(flip_masks, rng.randrange(7)))
        for _ in range(300)
    }
    fingerprints = dict(
        enumerate([*variants, *(rng.getrandbits(64) for _ in range(50))])
    )
    signed_rows = [
        (node, value - (value >> 63 << 64)) for node, value in fingerprints.items()
    ]
    pairs_df = find_hamming_pairs(
        create_df(spark, "node bigint, fingerprint bigint", signed_rows),
        distance,
        crowded_size,
    )
    assert {
        tuple(sorted(pair)) for pair in pairs_df.collect()
    } == find_near_duplicate_pairs(fingerprints, distance)


def test_connected_components_of_chain_and_star_graphs_across_partitions(spark):
    nodes = random.Random(0).sample(range(-500, 500), 1000)
    edges = [
        *zip(nodes[:299], nodes[1:300], strict=True),
        *((node, nodes[300]) for node in nodes[300:700]),
    ]
    edges += [*zip(nodes[700::2], nodes[701::2], strict=True), *edges[:20]]
    with settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        actual = connected_components(
            create_df(spark, "a bigint, b bigint", edges).repartition(8)
        ).collect()
    assert sorted(actual) == sorted(
        pair
        for pair in reference_connected_components(nodes, edges).items()
        if pair[0] != pair[1]
    )


def test_handles_edge_case_rows_and_large_duplicate_group(spark):
    text = random_text(0, 20_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "\t"),
        (4, text),
        (5, text.upper() + " more"),
        (6, "alone"),
        (6, "alone"),
    ]
    rows += [
        (None, "no id"),
        *((doc_id, "the same few words") for doc_id in range(100, 1100)),
    ]
    docs_df = with_extra_columns(
        make_documents_df(spark, rows),
        "fingerprint",
        "component_id",
        "node",
        "chosen",
        "repeats",
    )
    component_ids = {
        doc_id: row.component_id
        for doc_id, row in collect_by_id(find_near_duplicate_groups(docs_df)).items()
    }
    assert component_ids == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 6} | dict.fromkeys(
        range(100, 1100), 100
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and sorted(
        collect_by_id(deduplicated_df)
    ) == [1, 4, 6, 100]
    assert drop_near_duplicates(docs_df.limit(0)).collect() == []
