from collections import Counter
from itertools import combinations, product

import pytest
from pyspark.sql.functions import col, lit

from blackspot.llm import joins
from blackspot.llm.tiles import read_tiles, tiled
from blackspot.workspace import BROADCAST_LIMIT_SETTING
from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, with_edge_case_rows


@pytest.mark.parametrize(("limit", "most_shuffled"), [(2**20, 110), (0, 10_000)])
def test_saturated_prefilter_shuffles_more_rows_without_changing_results(
    spark, settings, limit, most_shuffled
):
    settings({BROADCAST_LIMIT_SETTING: limit})
    large_df = spark.range(10_000)
    small_df = spark.range(0, 10_000, 100)
    assert (
        most_shuffled / 2
        < joins._prefilter_by_keys(large_df, small_df, ["id"])[0].count()
        <= most_shuffled
    )
    assert_same_rows(joins.selective_join(large_df, small_df, ["id"]), small_df)

    rows = with_edge_case_rows(list("abcdef"))
    results_df = joins.select_with_row_key(
        documents(spark, [(2, "c"), (3, "c"), (None, None)]), lit(1).alias("found")
    )
    joined_df = joins.unwrap_document(
        joins.join_document_results(documents(spark, rows), results_df),
        found=col("found"),
    )
    assert_same_rows(
        joined_df,
        [(*row, 1 if row in ((2, "c"), (None, None)) else None) for row in rows],
    )


@pytest.mark.parametrize("n_open", [0, 3, 200])
def test_bounded_tiles_cover_each_pair_with_an_unresolved_member_once(spark, n_open):
    count_exprs = f"{n_open} AS n_open", f"{200 - n_open} AS n_settled"
    members_df = spark.range(200).selectExpr(
        "id AS node", "7L AS bucket", f"id >= {n_open} AS settled", *count_exprs
    )
    pair_counts = Counter()
    for rows, tiles in read_tiles(
        tiled(members_df, 10).toArrow().to_batches(max_chunksize=7)
    ):
        nodes = rows["node"].to_pylist()
        for left, right in tiles:
            assert right.stop - left.start <= 45
            pairs = (
                combinations(nodes[left], 2)
                if left == right
                else product(nodes[left], nodes[right])
            )
            pair_counts.update(tuple(sorted(pair)) for pair in pairs)
    assert pair_counts == Counter(
        pair for pair in combinations(range(200), 2) if pair[0] < n_open
    )
