import math

import numpy as np
import pytest

from blackspot.llm import embedding_duplicates, queries
from blackspot.llm.embedding_duplicates import (
    StableHashing,
    find_embedding_duplicate_groups,
)
from blackspot.llm.neighbours import InvertedFile, PermutationIndex, recall
from tests.building import make_dataframe
from tests.comparing import assert_same_rows, reference_connected_components
from tests.llm.corpora import with_conflicting_columns

INVALID_VECTORS = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]]


def embeddings(spark, rows):
    return with_conflicting_columns(
        make_dataframe(
            spark, list(rows), "vec_id bigint, embedding array<double>, label int"
        )
    )


def units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_to_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Return random unit vectors with exactly the given cosine similarity to the input unit vectors."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = units(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=-1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize("n_vectors", [10, 100_000])
def test_lsh_false_negative_rate_at_threshold_is_within_bound(n_vectors):
    rng = np.random.default_rng(1)
    lsh = StableHashing.sized(64, n_vectors, 0.93, miss_chance=0.02)
    vectors = units(rng.standard_normal((3000, 64)))
    buckets = lsh.buckets(vectors)
    assert (buckets == lsh.buckets(rotate_to_cosine(vectors, 0.93, rng))).any(
        axis=1
    ).mean() > 0.97
    assert (buckets[1:] == buckets[:-1]).mean() < 2 / n_vectors


def assert_groups_match_brute_force(
    spark, vectors: np.ndarray, labels: np.ndarray
) -> None:
    adjacency = (units(vectors) @ units(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    groups = reference_connected_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    df = embeddings(spark, zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    expected = [
        (vec_id, int(adjacency[vec_id].sum()) - 1, group_id, vec_id == group_id)
        for vec_id, group_id in groups.items()
    ]
    assert_same_rows(
        find_embedding_duplicate_groups(df, miss_chance=1e-7, block_size=16), expected
    )


def test_dense_cluster_is_counted_without_pairwise_comparison(spark, monkeypatch):
    row_counts = []
    original_compare = embedding_duplicates._compare

    def compare_spy(tiles_df, *args):
        row_counts.append(tiles_df.count())
        return original_compare(tiles_df, *args)

    monkeypatch.setattr(embedding_duplicates, "_compare", compare_spy)
    rng = np.random.default_rng(5)
    centres = np.repeat(units(rng.standard_normal((1, 64))), 1000, axis=0)
    cluster = rotate_to_cosine(centres, 0.997, rng)
    near_threshold = rotate_to_cosine(centres[:5], 0.933, rng)
    vectors = np.vstack(
        [near_threshold, cluster, cluster[:10], rng.standard_normal((300, 64))]
    )
    assert_groups_match_brute_force(spark, vectors, np.zeros(len(vectors), dtype=int))
    assert (
        row_counts[0]
        < len(vectors) * StableHashing.sized(64, len(vectors), 0.93, 1e-7).n_tables
    )


def test_duplicate_counts_and_groups_match_brute_force(spark):
    rng = np.random.default_rng(2)
    base = units(rng.standard_normal((100, 32)))
    cluster = rotate_to_cosine(np.repeat(base[:1], 150, axis=0), 0.962, rng)
    vectors = np.vstack(
        [
            base,
            rotate_to_cosine(base[:30], 0.9301, rng),
            rotate_to_cosine(base[30:60], 0.9299, rng),
            cluster,
        ]
    )
    vectors = np.vstack(
        [
            vectors * rng.uniform(0.1, 9, (len(vectors), 1)),
            np.repeat(base[1:2], 40, axis=0),
        ]
    )
    assert_groups_match_brute_force(
        spark, vectors, (rng.random(len(vectors)) < 0.2).astype(int)
    )


def test_duplicate_groups_handle_edge_case_rows(spark):
    singletons = [(vector, 1) for vector in INVALID_VECTORS] * 2 + [
        ([1.0, 1.0], None)
    ] * 2
    rows = [(vec_id, *row) for vec_id, row in enumerate(singletons, 10)]
    expected = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows]
    rows += [
        (1, [1.0, 1.0], 1),
        (1, [1.0, 1.0], 1),
        (2, [1e300, 1e300, 0.0], 1),
        (None, [1e-300, 1e-300], 1),
    ]
    expected += [
        (1, 3, 1, True),
        (1, 3, 1, True),
        (2, 3, 1, False),
        (None, 3, 1, False),
    ]
    assert_same_rows(find_embedding_duplicate_groups(embeddings(spark, rows)), expected)
    assert find_embedding_duplicate_groups(embeddings(spark, [])).collect() == []


def test_inverted_file_score_is_consistent_with_footrule_distance():
    permutations = np.random.default_rng(3).random((50, 30)).argsort(axis=1)[:, :8]
    ranks = np.full((50, 30), 8)
    np.put_along_axis(ranks, permutations, np.arange(8), axis=1)
    footrule = np.abs(ranks - ranks[0]).sum(axis=1)
    assert (
        InvertedFile(permutations, 30).closeness(permutations[0]) == 8 * 9 - footrule
    ).all()


def brute_force_nearest_neighbours(
    vectors: np.ndarray, step: int, k: int
) -> list[tuple]:
    neighbours = []
    for query_id in range(0, len(vectors), step):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        top_k = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[: k + 1].tolist()
            if vec_id != query_id
        ][:k]
        neighbours += [
            (query_id, rank, vec_id, float(scores[vec_id]))
            for rank, vec_id in enumerate(top_k, 1)
        ]
    return neighbours


def test_recall_with_varying_norms_and_duplicates_across_shards_and_blocks(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((9000, 32)) * rng.lognormal(0, 0.3, (9000, 1))
    vectors[::3] = vectors[0]
    df = embeddings(
        spark,
        ((vec_id, vector, None) for vec_id, vector in enumerate(vectors.tolist())),
    )
    index = PermutationIndex.build(df, shard_size=3000)
    query_df = df.filter("vec_id % 50 = 0")
    exact_df = index.search_exactly(query_df, 10)
    approx_df = index.search(query_df, 10, candidates=190, block_size=70)
    assert_same_rows(exact_df, brute_force_nearest_neighbours(vectors, 50, 10))
    assert recall(approx_df, exact_df) >= 0.9
    assert all(
        row.score == (vectors[row.query_id] * vectors[row.vec_id]).sum()
        for row in approx_df.collect()
    )


def test_tuned_search_of_clustered_vectors_probes_few_shards(spark):
    rng = np.random.default_rng(5)
    vectors = units(
        rng.standard_normal((60, 32)).repeat(200, axis=0)
        + 0.4 * rng.standard_normal((12_000, 32))
    )
    df = embeddings(
        spark,
        ((vec_id, vector, None) for vec_id, vector in enumerate(vectors.tolist())),
    )
    index = PermutationIndex.build(df, shard_size=300)
    query_df = df.filter("vec_id % 10 = 0")
    search_params = index.tune(query_df, 10)
    assert index.route(query_df).filter("size(shards) != 40").isEmpty()
    assert (
        index.route(query_df, search_params.n_probes)
        .selectExpr("avg(size(shards))")
        .first()[0]
        < 4
    )
    result_df = index.search(
        query_df, 10, search_params.candidates, search_params.n_probes
    )
    approx = {(row.query_id, row.vec_id) for row in result_df.collect()}
    exact = {
        (row[0], row[2]) for row in brute_force_nearest_neighbours(vectors, 10, 10)
    }
    assert (
        search_params.recall >= 0.97
        and len(approx) == len(exact)
        and len(approx & exact) >= 0.95 * len(exact)
    )


@pytest.mark.parametrize("n_usable", [0, 1, 3])
def test_nearest_neighbours_query_handles_tiny_tables(spark, tmp_path, n_usable):
    rows = [(vec_id, [1.0, float(vec_id)], None) for vec_id in range(n_usable)] * 2
    rows += [(20, vector, None) for vector in INVALID_VECTORS[: 2 * n_usable]]
    embeddings(spark, rows).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert_same_rows(
        queries.nearest_neighbours(spark, str(tmp_path)),
        [(0, n, n, 1.0) for n in range(1, n_usable)],
    )


def test_vectors_sharing_an_id_do_not_displace_other_neighbours(spark):
    rows = [(1, [1.0, i / 100]) for i in range(30)] + [
        (0, [1.0, 0.0]),
        (2, [0.5, 1.0]),
        (3, [-1.0, 0.0]),
    ]
    df = embeddings(spark, [(*row, None) for row in rows])
    result_df = PermutationIndex.build(df).search(
        df.filter("vec_id = 0"), 3, candidates=4
    )
    assert_same_rows(result_df, [(0, 1, 1, 1.0), (0, 2, 2, 0.5), (0, 3, 3, -1.0)])


def test_index_save_and_load_preserves_search_results(spark, tmp_path):
    vectors = np.random.default_rng(6).standard_normal((300, 8)).tolist()
    df = embeddings(
        spark, ((vec_id, vector, None) for vec_id, vector in enumerate(vectors))
    )
    index = PermutationIndex.build(df, n_pivots=40, prefix=8, shard_size=50)
    index.save(str(tmp_path / "index"))
    loaded_index = PermutationIndex.load(spark, str(tmp_path / "index"))
    assert_same_rows(
        *(idx.search(df, 3, candidates=9, n_probes=2) for idx in (loaded_index, index))
    )


def test_search_handles_ties_duplicates_and_invalid_rows(spark):
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (4, [2.0, 5.0]),
        (3, [2.0]),
        (3, [-7.0, 1.0]),
        (2, [-1.0, 0.0]),
    ]
    rows += [(None, [9.0, 9.0]), *enumerate(INVALID_VECTORS, 10)]
    df = embeddings(spark, [(*row, None) for row in rows])
    result_df = PermutationIndex.build(df).search(
        df.filter("vec_id NOT IN (2, 3, 4) OR vec_id IS NULL"), 20
    )
    assert_same_rows(result_df, [(1, 1, 3, 2.0), (1, 2, 4, 2.0), (1, 3, 2, -1.0)])
    assert PermutationIndex.build(embeddings(spark, [])).search(df, 20).collect() == []
    assert PermutationIndex.build(df).search(embeddings(spark, []), 20).collect() == []


def test_nearest_neighbours_query_recall_against_brute_force(spark, large_sample_dir):
    rows = (
        queries.read(spark, large_sample_dir, "embeddings").orderBy("vec_id").collect()
    )
    exact = brute_force_nearest_neighbours(
        np.array([row.embedding for row in rows]), 20, 20
    )
    approx = {
        (row.query_id, row.vec_id)
        for row in queries.nearest_neighbours(spark, large_sample_dir).collect()
    }
    assert len(approx) == len(exact) and len(
        approx & {(row[0], row[2]) for row in exact}
    ) >= 0.9 * len(exact)
