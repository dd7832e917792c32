from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from lmfeed.llm import columns, embedding_dedup, link_counts, queries
from lmfeed.llm.embedding_dedup import ProjectionSettings, near_duplicate_vectors
from tests.helpers import assert_rows, make_df, collect_sorted
from tests.llm.samples import reference_connected_components, add_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_with_similarity(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def reference_duplicate_clusters(vectors: np.ndarray) -> list[tuple]:
    adjacency = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9
    component_ids = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (n, int(adjacency[n].sum()) - 1, component_ids[n], component_ids[n] == n)
        for n in range(len(vectors))
    ]


def test_finds_all_links_in_clusters_much_larger_than_window(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(link_counts, "BLOCK_VECTORS", 64)
    monkeypatch.setattr(columns, "MAX_BROADCAST_NUMBERS", 0)
    rng = np.random.default_rng(0)
    base = normalize_vectors(rng.normal(size=(300, 32)))
    cluster = make_vectors_with_similarity(base[[0] * 300], 0.95, rng)
    chain = [base[1:2]]
    for _ in range(8):
        chain.append(make_vectors_with_similarity(chain[-1], 0.93, rng))
    above_threshold = make_vectors_with_similarity(base[2:30], 0.9001, rng)
    below_threshold = make_vectors_with_similarity(base[30:60], 0.8999, rng)
    vectors = rng.permutation(
        np.vstack(
            [
                base,
                cluster,
                *chain,
                above_threshold,
                below_threshold,
                cluster[[0] * 200],
            ]
        )
    )
    vectors_df = make_df(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist()))
    result_df = near_duplicate_vectors(
        vectors_df, ProjectionSettings(window=16, miss_rate=1e-4)
    )
    assert_rows(result_df, reference_duplicate_clusters(vectors))


def test_link_counts_are_exact_for_dense_clusters_with_and_without_outliers(
    spark, monkeypatch
):
    monkeypatch.setattr(link_counts, "BLOCK_VECTORS", 32)
    rng = np.random.default_rng(3)
    centroids = normalize_vectors(rng.normal(size=(3, 32)))
    cluster_specs = [
        (0, 200, 0.99),
        (1, 150, 0.98),
        (1, 60, 0.975),
        (1, 70, 0.92),
        (2, 3, 0.99),
    ]
    vectors = np.vstack(
        [
            make_vectors_with_similarity(centroids[[n] * size], cosine, rng)
            for n, size, cosine in cluster_specs
        ]
    )
    vectors = rng.permutation(np.vstack([vectors, vectors[::7]]))
    result_df = near_duplicate_vectors(
        make_df(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist()))
    )
    assert_rows(result_df, reference_duplicate_clusters(vectors))


def test_recall_of_isolated_pairs_just_above_threshold(spark):
    rng = np.random.default_rng(1)
    base = normalize_vectors(rng.normal(size=(20_000, 64)))
    vectors = np.vstack([base, make_vectors_with_similarity(base[:2000], 0.901, rng)])
    result_df = near_duplicate_vectors(
        make_df(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist()))
    )
    duplicates = collect_sorted(
        result_df.filter("NOT kept").select("vec_id", "component_id")
    )
    assert len(duplicates) >= 0.99 * 2000 and all(
        a - b == 20_000 for a, b in duplicates
    )


def test_recall_of_isolated_pairs_within_large_cluster(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(embedding_dedup, "BUCKET_BLOCK_VECTORS", 1500)
    rng = np.random.default_rng(4)
    uniform = normalize_vectors(rng.normal(size=(8001, 128)))
    cluster = make_vectors_with_similarity(uniform[[0] * 3000], math.sqrt(0.78), rng)
    vectors = np.vstack(
        [cluster, make_vectors_with_similarity(cluster[:1000], 0.901, rng), uniform[1:]]
    )
    path = str(tmp_path / "vectors.parquet")
    pq.write_table(
        pa.table({"vec_id": range(len(vectors)), "embedding": list(vectors)}), path
    )
    result_df = near_duplicate_vectors(
        spark.read.parquet(path), ProjectionSettings(window=64)
    )
    duplicates = collect_sorted(
        result_df.filter("NOT kept").select("vec_id", "component_id")
    )
    assert len(duplicates) >= 0.99 * 1000 and all(a - b == 3000 for a, b in duplicates)


def test_vector_linked_to_single_member_is_assigned_to_cluster(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BUCKET_BLOCK_VECTORS", 100)
    rng = np.random.default_rng(5)
    centroid = normalize_vectors(rng.normal(size=(1, 64)))
    cluster = make_vectors_with_similarity(centroid[[0] * 600], 0.999, rng)
    angle = math.acos(0.999) + math.acos(0.901)
    outliers = math.cos(angle) * centroid + math.sin(angle) * normalize_vectors(
        cluster[:40] - 0.999 * centroid
    )
    vectors = np.vstack([cluster, outliers])
    vectors_df = make_df(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist()))
    result_df = near_duplicate_vectors(
        vectors_df, ProjectionSettings(window=16, miss_rate=1e-4)
    )
    assert_rows(result_df, reference_duplicate_clusters(vectors))


def test_quantization_does_not_add_or_drop_links(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(200, 300))
    base[range(100), range(100)] = (
        60  # One large value leaves few quantization levels for the rest
    )
    base = normalize_vectors(base)
    above_threshold, below_threshold = (
        make_vectors_with_similarity(base[n::2], 0.9 + delta, rng)
        for n, delta in enumerate([1e-9, -1e-9])
    )
    vectors = np.vstack([base, above_threshold, below_threshold])
    result_df = near_duplicate_vectors(
        make_df(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist()))
    )
    assert_rows(result_df, reference_duplicate_clusters(vectors))


def test_query_matches_brute_force_on_table_with_near_duplicates(spark, tmp_path):
    rng = np.random.default_rng(6)
    base = normalize_vectors(rng.normal(size=(200, 16)))
    neighbors = [
        make_vectors_with_similarity(base[:60], cosine, rng)
        for cosine in (0.99, 0.95, 0.85)
    ]
    vectors = np.vstack([base, *neighbors, base[:5]]).astype(np.float32)
    table = pa.table({"vec_id": range(len(vectors)), "embedding": list(vectors)})
    pq.write_table(table, tmp_path / "embeddings.parquet")
    assert_rows(
        queries.embedding_dedup(spark, str(tmp_path)),
        reference_duplicate_clusters(vectors.astype(float)),
    )


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        *[
            (20, [1e200, 1e200]),
            (21, [1e-200, 1e-200]),
            (21, [1e-200, 1e-200]),
            (None, [1.0, 1.0]),
        ],
        *[(22, [1.0, 1.0, 0.0]), (23, [-1.0, -1.0])],
    ]
    expected = [
        *((n, 0, n, True) for n in [*range(len(invalid_vectors)), 22, 23]),
        *[
            (20, 3, 20, True),
            (21, 3, 20, False),
            (21, 3, 20, False),
            (None, 3, 20, False),
        ],
    ]
    assert_rows(
        near_duplicate_vectors(
            add_conflicting_columns(make_df(spark, EMBEDDINGS_SCHEMA, rows))
        ),
        expected,
    )


def test_prefix_length_grows_with_count_and_density_to_limit_candidate_pairs():
    rng = np.random.default_rng(7)
    settings = ProjectionSettings()
    uniform = normalize_vectors(rng.normal(size=(300, 64)))
    dense = make_vectors_with_similarity(uniform[[0] * 300], math.sqrt(0.7), rng)
    small_input_bits, large_input_bits, dense_input_bits = (
        settings.cheapest_bits(sample, count)
        for sample, count in ((uniform, 10**6), (uniform, 10**9), (dense, 10**9))
    )
    assert (
        settings.passes(small_input_bits)
        < settings.passes(large_input_bits)
        < settings.passes(dense_input_bits)
    )
    keys_per_pass = (
        settings.keys(dense, 0, pass_index) >> 63 - dense_input_bits
        for pass_index in range(400)
    )
    collision_rate = (
        np.mean([(keys[:, None] == keys).sum() - len(keys) for keys in keys_per_pass])
        / len(dense) ** 2
    )
    assert settings.passes(dense_input_bits) * collision_rate < 0.15


def test_counts_links_in_long_chain_without_comparing_all_pairs(
    spark, monkeypatch, tmp_path
):
    rng = np.random.default_rng(8)
    chain = [normalize_vectors(np.ones((1, 64)))]
    while len(chain) < 6000:
        chain.append(make_vectors_with_similarity(chain[-1], 0.98, rng))
    vectors = np.vstack(chain)
    path = str(tmp_path / "vectors.parquet")
    pq.write_table(
        pa.table({"vec_id": range(len(vectors)), "embedding": list(vectors)}), path
    )
    monkeypatch.setattr(link_counts, "BLOCK_VECTORS", 64)
    block_counts = []
    original_block_pairs = link_counts.block_pairs

    def block_pairs_spy(blocked_df, *args):
        block_counts.append(blocked_df.selectExpr("sum(rim_blocks)").first()[0])
        return original_block_pairs(blocked_df, *args)

    monkeypatch.setattr(link_counts, "block_pairs", block_pairs_spy)
    result_df = near_duplicate_vectors(
        spark.read.parquet(path), ProjectionSettings(window=64)
    )
    _, actual_counts, component_ids, _ = map(np.array, zip(*collect_sorted(result_df)))
    exact_counts = (vectors @ vectors.T >= 0.9).sum(axis=1) - 1
    assert (
        not component_ids.any()
        and (actual_counts <= exact_counts).all()
        and actual_counts.sum() >= 0.99 * exact_counts.sum()
    )
    assert block_counts[0] < len(vectors) * (len(vectors) / 64) / 4


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted(near_duplicate_vectors(make_df(spark, EMBEDDINGS_SCHEMA, [])))
        == []
    )
