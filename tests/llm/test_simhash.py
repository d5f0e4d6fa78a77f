"""Test SimHash clustering and connected components against brute-force reference implementations."""

import random

import pytest
from xxhash import xxh64_intdigest

from tallymill.llm import queries, simhash
from tallymill.llm.components import EDGE_SCHEMA, connected_components
from tallymill.llm.tables import read_corpus_table
from tallymill.session import overridden
from tallymill.sources.tables import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    bit_columns = zip(*(f"{xxh64_intdigest(shingle, 42):064b}" for shingle in shingles))
    return int(
        "0"
        + "".join("01"[2 * bits.count("1") > len(shingles)] for bits in bit_columns),
        2,
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_simhash_groups(fingerprints, radius=2):
    edges = (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    )
    return reference_connected_components(fingerprints, edges)


def signed(value):
    return value - (value >> 63 << 64)


def test_groups_match_reference_on_edge_case_long_and_duplicate_texts(spark):
    text = prose(random.Random(2), 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "A  B",
        "É",
        "a b c d",
        text,
        text.swapcase(),
        text + " more",
    ]
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    docs = add_conflicting_columns(
        make_documents(spark, texts), "fingerprint", "component_id", "node"
    )
    expected = [
        (doc_id, signed(fingerprints[doc_id]), component_id)
        for doc_id, component_id in reference_simhash_groups(fingerprints).items()
    ]
    assert collect_sorted_rows(simhash.near_duplicate_groups(docs)) == expected


@pytest.mark.parametrize(
    ("radius", "tile_size", "segments"),
    [(2, 7, 1), (2, 3, 5), (2, 512, 16), (3, 5, 3), (0, 4, None)],
)
def test_clustering_matches_reference_across_tile_layouts(
    spark, radius, tile_size, segments
):
    rng = random.Random(radius)
    fingerprints = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(60))]
    for _ in range(400):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        )
    rng.shuffle(fingerprints)
    fingerprints_df = create_local_df(
        spark,
        list(enumerate(map(signed, fingerprints))),
        "doc_id bigint, fingerprint bigint",
    )
    groups_df = simhash.cluster_fingerprints(
        fingerprints_df, radius, tile_size, segments
    )
    assert dict(
        collect_sorted_rows(groups_df, "doc_id", "component_id")
    ) == reference_simhash_groups(dict(enumerate(fingerprints)), radius)


@pytest.mark.usefixtures("many_partitions")
def test_connected_components_of_path_and_star_graphs_with_small_batches(spark):
    nodes = random.Random(3).sample(range(-300, 300), 600)
    edges = [
        *zip(nodes[:299], nodes[1:300]),
        *((max(nodes[300:]), node) for node in sorted(nodes[300:])[:-1]),
    ]
    edges_df = create_local_df(
        spark, [(max(edge), min(edge)) for edge in edges * 2], EDGE_SCHEMA
    )
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        actual = collect_sorted_rows(connected_components(edges_df))
    assert actual == sorted(
        (node, root)
        for node, root in reference_connected_components(nodes, edges).items()
        if node != root
    )


def test_keeps_one_document_per_near_duplicate_group(spark):
    text_a = prose(random.Random(4), 3000)
    text_b = prose(random.Random(5), 3000)
    docs = make_documents(
        spark,
        [text_a, text_a + " x", text_a, text_b, text_b, text_b, None, ""],
        [9, 3, 4, 7, 7, None, 1, 2],
    )
    docs = add_conflicting_columns(docs, "row", "copy", "fingerprint")
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        collect_sorted_rows(deduplicated_df, "doc_id", "text"),
        [(3, text_a + " x"), (7, text_b), (None, text_b), (1, None)],
    )


def test_handles_empty_input(spark):
    assert (
        collect_sorted_rows(simhash.drop_near_duplicates(make_documents(spark, [])))
        == []
    )


def test_simhash_query_on_sample_corpus(spark, data_dir):
    rows = collect_sorted_rows(
        read_corpus_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    fingerprints = {doc_id: plain_fingerprint(text) for doc_id, text in rows}
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in reference_simhash_groups(fingerprints).items()
    ]
    assert collect_sorted_rows(queries.simhash_groups(spark, data_dir)) == expected
