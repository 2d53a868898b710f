import numpy as np
import pytest

from listinglab.llm import embedding_dedup
from listinglab.llm.embedding_dedup import LshConfig, cluster_embeddings
from tests.llm.corpus import reference_connected_components, with_conflicting_columns
from tests.support import INF, NAN, make_df, collect_by_key

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"


def collect_duplicate_groups(spark, rows, config=LshConfig()):
    embeddings_df = with_conflicting_columns(
        make_df(spark, EMBEDDINGS_SCHEMA, list(rows))
    )
    rows_by_id = collect_by_key(cluster_embeddings(embeddings_df, config), "vec_id")
    assert all(
        row["kept"] == (row["component_id"] == vec_id)
        for vec_id, row in rows_by_id.items()
    )
    return {
        vec_id: (row["n_links"], row["component_id"])
        for vec_id, row in rows_by_id.items()
    }


def brute_force_groups(vectors):
    rounded = vectors.astype(np.float32).astype(np.float64)
    unit_vectors = rounded / np.linalg.norm(rounded, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    component_ids = reference_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return {
        vec_id: (adjacency[vec_id].sum() - 1, component_ids[vec_id])
        for vec_id in component_ids
    }


@pytest.mark.parametrize(
    "chunk_rows", [1_000, 25], ids=["whole buckets", "tiles and cliques"]
)
def test_degrees_and_clusters_match_brute_force(spark, chunk_rows):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(30, 16))
    noise_scale = rng.choice([0, 0.02, 0.2, 0.35, 0.5], size=(500, 1))
    vectors = centroids[rng.zipf(1.6, 500) % 30] + noise_scale * rng.normal(
        size=(500, 16)
    )
    config = LshConfig(recall=1 - 1e-9, bucket_rows=40, chunk_rows=chunk_rows)
    assert collect_duplicate_groups(
        spark, enumerate(vectors.tolist()), config
    ) == brute_force_groups(vectors)


def test_high_recall_just_above_threshold_and_no_matches_just_below(spark):
    bases, _ = np.linalg.qr(np.random.default_rng(2).normal(size=(3_000, 64, 2)))
    cosine = np.repeat([0.9001, 0.8999], 1_500)[:, None]
    rotated = cosine * bases[..., 0] + np.sqrt(1 - cosine**2) * bases[..., 1]
    actual = collect_duplicate_groups(
        spark, enumerate(np.vstack([bases[..., 0], 7 * rotated]).tolist())
    )
    assert np.mean([actual[vec_id][0] for vec_id in range(1_500)]) > 0.98
    assert not any(actual[vec_id][0] for vec_id in range(1_500, 3_000))


def test_large_near_duplicate_cluster_is_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    row_counts = []
    original_tiles = embedding_dedup._tiles

    def tiles_spy(*args):
        row_counts.append((result := original_tiles(*args))[0].count())
        return result

    monkeypatch.setattr(embedding_dedup, "_tiles", tiles_spy)
    near_duplicates = np.arange(1, 9) + np.random.default_rng(3).normal(
        0, 1e-4, (3_000, 8)
    )
    actual = collect_duplicate_groups(
        spark, enumerate(near_duplicates.tolist()), LshConfig(chunk_rows=50)
    )
    assert set(actual.values()) == {(2_999, 0)}
    assert row_counts[0] < 3_000


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, NAN],
        [INF, 1.0],
        [-INF, 1.0],
    ] * 2
    rows = [
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (21, [1e38, 2e38]),
        (22, [1e-44, 2e-44]),
    ]
    rows += [
        (23, [1.0, 2.0, 0.0]),
        (24, [-1.0, -2.0]),
        (None, [1.0, 2.0]),
        *enumerate(invalid_vectors),
    ]
    singletons = {
        vec_id: (0, vec_id) for vec_id in [*range(len(invalid_vectors)), 23, 24, None]
    }
    assert collect_duplicate_groups(spark, rows) == singletons | dict.fromkeys(
        [20, 21, 22], (2, 20)
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_duplicate_groups(spark, []) == {}
