import numpy as np
import pytest

from blackspot.llm import near_duplicates, queries
from blackspot.llm.minhash import MultiIndex, shingle_sets
from blackspot.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    make_random_text,
    shingles,
    brute_force_duplicate_groups,
    with_conflicting_columns,
)


def assert_matches_brute_force(actual_df, rows: list[tuple]) -> None:
    groups = brute_force_duplicate_groups(dict(rows))
    assert_same_rows(
        actual_df,
        [
            (doc_id, len(shingles(text)), groups[doc_id], groups[doc_id] == doc_id)
            for doc_id, text in rows
        ],
    )


@pytest.mark.parametrize(
    "index", [MultiIndex(), MultiIndex(4, 6, 2), MultiIndex(8, 3, 0)]
)
def test_signatures_within_hamming_radius_always_share_a_key(index):
    rng = np.random.default_rng(1)
    signatures = rng.integers(2**16, size=(200, index.n_symbols), dtype=np.uint16)
    # Worst case: give every chunk one more mismatch than allowed, then remove a single mismatch.
    mismatches = (
        rng.random((200, index.n_chunks, index.chunk_size)).argsort(axis=2)
        <= index.chunk_errors
    )
    mismatches = mismatches.reshape(200, -1)
    assert not (index.keys(signatures) == index.keys(signatures ^ mismatches)).any()
    assert not index.within_radius(signatures, signatures ^ mismatches).any()
    for row in mismatches:
        row[rng.choice(np.flatnonzero(row))] = False
    assert (
        (index.keys(signatures) == index.keys(signatures ^ mismatches))
        .any(axis=1)
        .all()
    )
    assert (
        index.within_radius(signatures, signatures ^ mismatches) == np.eye(200)
    ).all()


def test_sets_at_jaccard_threshold_stay_within_hamming_radius():
    index = MultiIndex()
    rng = np.random.default_rng(2)
    unions = rng.integers(2**64, size=(2000, 80), dtype=np.uint64)
    distances = np.array(
        [
            (index.signature(union[:70]) != index.signature(union[10:])).sum()
            for union in unions
        ]
    )
    assert distances.mean() == pytest.approx(
        30, abs=0.5
    ) and distances.std() == pytest.approx(4.74, abs=0.3)
    assert (distances > index.radius).mean() < 0.002


def test_shingle_hash_depends_on_every_byte():
    base_word = "abcdefgh" * 5
    words = (
        [base_word[:size] for size in range(1, 41)]
        + [base_word[:pos] + "\0" + base_word[pos + 1 :] for pos in range(40)]
        + ["a\0"]
    )
    assert len(
        {
            int(hashes[0])
            for hashes in shingle_sets([word.encode() for word in words], 5)
        }
    ) == len(words)


def test_groups_match_brute_force_for_thresholds_chains_and_edge_cases(spark):
    words = make_random_text(400, 1).split()
    long_text = make_random_text(60_000, 2)
    at_threshold = [" ".join(words[:104]), " ".join(words[:79])]
    below_threshold = [" ".join(words[110:214]), " ".join(words[110:188])]
    chain = [" ".join(words[start : start + 80]) for start in range(220, 320, 8)]
    texts = [
        *at_threshold,
        *below_threshold,
        *chain,
        long_text,
        apply_random_edits(long_text, 900, 1),
        "a a a a a a",
        "A a a\na a",
    ]
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]))
    rows += rows[:2]
    assert_matches_brute_force(
        find_near_duplicate_groups(with_conflicting_columns(documents(spark, rows))),
        rows,
    )


def test_skewed_buckets_preserve_edges_between_unresolved_members(spark, monkeypatch):
    edge_counts = []
    original_confirm = near_duplicates._confirm

    def confirm_and_count(*args):
        edges_df = original_confirm(*args)
        edge_counts.append(edges_df.count())
        return edges_df

    monkeypatch.setattr(near_duplicates, "_confirm", confirm_and_count)
    # Texts built from a few shared passages make every bucket large, although few pairs in it are similar.
    rng = np.random.default_rng(3)
    passages = [make_random_text(60, seed) for seed in range(10)]
    texts = [" ".join(passages[i] for i in rng.permutation(10)[:5]) for _ in range(250)]
    texts += [
        apply_random_edits(make_random_text(100, "crowd"), 1 + seed % 4, seed)
        for seed in range(120)
    ] + [texts[0]] * 60
    rows = list(enumerate(texts))
    assert_matches_brute_force(
        find_near_duplicate_groups(
            documents(spark, rows), SimilarityConfig(block_size=16)
        ),
        rows,
    )
    assert 0 < edge_counts[1] and sum(edge_counts) < 5 * len(rows)


def test_large_cluster_is_not_reshuffled_for_every_bucket(spark, monkeypatch):
    row_counts = []
    original_tiled = near_duplicates.tiled
    monkeypatch.setattr(
        near_duplicates,
        "tiled",
        lambda df, size: row_counts.append(df.count()) or original_tiled(df, size),
    )
    rows = [
        (
            doc_id,
            apply_random_edits(
                make_random_text(200, "crowd"), 1 if doc_id % 10 else 9, doc_id
            ),
        )
        for doc_id in range(200)
    ]
    assert_matches_brute_force(find_near_duplicate_groups(documents(spark, rows)), rows)
    assert 0 < row_counts[0] < 2 * len(rows)


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    first, second, third = (make_random_text(100, seed) for seed in range(3))
    expected_rows = [
        (3, first),
        (3, second),
        (None, third),
        (8, None),
        (9, None),
        (10, " "),
    ]
    duplicate_rows = [
        (3, first),
        (None, first),
        (4, apply_random_edits(first, 1, 1)),
        (5, second.upper()),
        (None, third),
    ]
    df = with_conflicting_columns(documents(spark, duplicate_rows + expected_rows))
    assert_same_rows(
        drop_near_duplicates(df),
        with_conflicting_columns(documents(spark, expected_rows)),
    )
    null_id_df = (
        find_near_duplicate_groups(df)
        .filter("doc_id IS NULL")
        .select("component_id", "kept")
    )
    assert_same_rows(null_id_df, [(3, False), (None, False), (None, False)])


def test_empty_input_has_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_near_duplicates_query_matches_brute_force(spark, sample_dir):
    rows = (
        queries.read(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    assert_matches_brute_force(queries.near_duplicates(spark, sample_dir), rows)
