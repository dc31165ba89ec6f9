from __future__ import annotations

import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from gainboard.llm.buckets import build_tiles
from gainboard.llm.components import connected_components
from gainboard.llm.embedding_dedup import find_near_duplicate_vectors
from gainboard.llm.near_dedup import find_near_duplicate_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    apply_random_edits,
    tokenize_lowercase,
    generate_text,
    compute_connected_components,
)


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = tokenize_lowercase(text)
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def make_embeddings_df(spark, rows):
    schema = pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
    )
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    return spark.createDataFrame(table).withColumns(
        {"id": F.lit("x"), "payload": F.lit("x")}
    )


def test_connected_components_on_long_chains_and_star_graph(spark):
    chain = random.Random(0).sample(range(-100, 100), 200)
    edges = [
        *pairwise(chain),
        *pairwise(range(200, 260)),
        *((999, n) for n in range(300, 400)),
        (7, 7),
    ]
    actual = connected_components(spark.createDataFrame(edges, "left long, right long"))
    assert dict(actual.collect()) == compute_connected_components(
        {node for edge in edges for node in edge}, edges
    )


def test_tiles_cover_cross_class_pairs_and_limit_replication_of_skewed_class(at_scale):
    members = at_scale.range(400).selectExpr(
        "0 AS bucket", "id", "if(id < 20, id, -1) AS class", "1 AS weight"
    )
    tiles = build_tiles(
        members, ["bucket"], members.selectExpr("id", "array(id) AS payload"), 10
    ).collect()
    candidate_pairs = [
        (left.id, right.id)
        for tile in tiles
        for left, right in combinations(sorted(tile.members), 2)
        if left["class"] != right["class"] and left.side == -right.side
    ]
    assert sorted(candidate_pairs) == [
        pair for pair in combinations(range(400), 2) if pair[0] < 20
    ]
    assert max(len(tile.members) for tile in tiles) < 40
    assert sum(member.id == 399 for tile in tiles for member in tile.members) == 2


def test_document_clusters_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "a b c",
        "a  B\nc",
        "c b a",
        *(generate_text(n, 60) for n in range(30)),
    ]
    # Add many near-duplicates on both sides of the Jaccard threshold, and a chain with dissimilar endpoints.
    texts += [apply_random_edits(generate_text(100, 200), n, n % 6) for n in range(90)][
        ::-1
    ]
    texts.append(generate_text(101, 200))
    for step in range(8):
        texts.append(apply_random_edits(texts[-1], step, 2))
    # The first pair shares 17 of 20 shingles, which is exactly at the threshold.
    texts += [
        generate_text(102, 24),
        generate_text(102, 21),
        generate_text(103, 24),
        generate_text(103, 20),
    ]
    shingle_sets = list(map(shingles, texts))
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if left and 100 * len(left & right) >= 85 * len(left | right)
    ]
    expected = compute_connected_components(range(len(texts)), edges)
    actual = collect_by_id(
        find_near_duplicate_documents(
            documents(spark, texts), 0.85, chunk_shingles=8000
        )
    )
    assert {n: tuple(row) for n, row in actual.items()} == {
        n: (n, len(shingle_sets[n]), root, n == root) for n, root in expected.items()
    }
    assert [actual[n].kept for n in range(len(texts) - 4, len(texts))] == [
        True,
        False,
        True,
        True,
    ]


def test_null_ids_are_kept_and_duplicate_ids_share_edges(spark):
    docs = documents(
        spark,
        [generate_text(0, 30)] * 5 + [generate_text(1, 30)] * 2,
        [None, None, 1, 1, 2, 2, 3],
    )
    actual = (
        find_near_duplicate_documents(docs)
        .select("doc_id", "component_id", "kept")
        .orderBy("doc_id")
    )
    assert list(map(tuple, actual.collect())) == [
        *[(None, None, True)] * 2,
        *[(1, 1, True)] * 2,
        *[(2, 1, False)] * 2,
        (3, 1, False),
    ]


def test_near_duplicate_vectors_match_brute_force(spark):
    rng = np.random.default_rng(0)
    centroids = rng.standard_normal((4, 16))
    std_devs = [0.0, 0.03, 0.2, 0.35]
    vectors = [
        c + s * rng.standard_normal(16)
        for c, s in zip(centroids, std_devs, strict=True)
        for _ in range(60)
    ]
    vectors = rng.permutation(np.vstack([vectors, rng.standard_normal((100, 16))]))
    labels = np.arange(len(vectors)) % 3 // 2
    normalised = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (normalised @ normalised.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(normalised), dtype=bool)
    )
    roots = compute_connected_components(
        range(len(normalised)), np.argwhere(adjacency).tolist()
    )
    expected = [(n, adjacency[n].sum(), root, n == root) for n, root in roots.items()]

    rows = [(n, vector.tolist(), int(labels[n])) for n, vector in enumerate(vectors)]
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    rows += [(1000 + n, vector, 0) for n, vector in enumerate(invalid)] + [
        (1012, [1.0], None),
        (1013, [1.0], None),
    ]
    expected += [(n, 0, n, True) for n in range(1000, 1014)]
    rows += [
        (2000, [1e200, 1e200], 0),
        *[(2001, [1e-200, 1e-200], 0)] * 2,
        (None, [1.0, 1.0], 0),
    ]
    expected += [
        (2000, 1, 2000, True),
        *[(2001, 1, 2000, False)] * 2,
        (None, 0, None, True),
    ]

    actual = find_near_duplicate_vectors(
        make_embeddings_df(spark, rows), miss_rate=1e-7, chunk_size=12
    )
    assert (
        list(map(tuple, actual.orderBy(F.asc_nulls_last("vec_id")).collect()))
        == expected
    )


def test_handles_empty_input(spark):
    assert find_near_duplicate_vectors(make_embeddings_df(spark, [])).collect() == []
    assert find_near_duplicate_documents(documents(spark, [])).collect() == []
