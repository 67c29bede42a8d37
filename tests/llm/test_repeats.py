import hashlib
import random
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from blackspot.llm import bwt, queries, repeats
from blackspot.llm.joins import select_keyed_texts
from blackspot.llm.repeats import cut_repeats, remove_repeats
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    documents,
    segments_outside_spans,
    make_random_text,
    brute_force_repeated_spans,
    with_conflicting_columns,
    with_edge_case_rows,
)


def assert_matches_brute_force(
    spark, rows: list[tuple], min_length: int, **options
) -> None:
    expected = [
        (doc_id, spans, b"".join(segments_outside_spans(text, spans)))
        for (doc_id, text), spans in zip(
            rows, brute_force_repeated_spans([text for _, text in rows], min_length)
        )
    ]
    assert_same_rows(
        remove_repeats(documents(spark, rows), min_length, **options).drop("text"),
        expected,
    )


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from([1, 1, 1, 2, 256]), max_size=40),
        min_size=1,
        max_size=5,
    ),
    st.integers(1, 25),
)
def test_lcp_array_from_bwt_is_capped_at_limit(strings, limit):
    symbols = np.array(
        [symbol for string in strings for symbol in (*string, 0)], dtype=np.uint16
    )
    suffixes = [
        string[start:] for string in strings for start in range(len(string) + 1)
    ]
    suffix_array = bwt.build_suffix_array(symbols)
    assert suffix_array.tolist() == sorted(
        range(len(suffixes)), key=suffixes.__getitem__
    )
    expected_lcp = [
        min(limit, len(commonprefix([suffixes[a], suffixes[b]])))
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    assert bwt.build_lcp_array(symbols[suffix_array - 1], limit).tolist() == [
        0,
        *expected_lcp,
    ]


def test_matches_brute_force_for_boundary_lengths_and_long_or_periodic_texts(spark):
    at_minimum = make_random_text(200, 1)[:400]
    below_minimum = make_random_text(200, 2)[:399]
    long_text = make_random_text(30_000, 3)
    text_to_split = make_random_text(200, 4)[:600]
    texts = [
        *(
            f"{delimiter}{passage}{delimiter}"
            for passage in (at_minimum, below_minimum)
            for delimiter in "12"
        ),
        *(text_to_split[:300], text_to_split[300:], text_to_split),
        *(long_text, long_text[65_300:65_900], long_text[-400:]),
        *(
            "a" * 400,
            "b" * 401,
            "c" * 70_000,
            "xyz" * 135,
            f"{make_random_text(99, 5)}|{make_random_text(50, 6)}|{make_random_text(99, 5)}",
        ),
        *(letter + make_random_text(90, 7, "äöü🚗") + letter for letter in "éĩè"),
    ]
    assert_matches_brute_force(spark, with_edge_case_rows(texts), 400)


@pytest.mark.parametrize("length", [1, 11])
def test_matches_brute_force_for_binary_alphabet(spark, length):
    rng = random.Random(length)
    texts = ["".join(rng.choices("ab", k=size)) for size in range(45)]
    assert_matches_brute_force(spark, with_edge_case_rows(texts), length)


def test_skewed_anchors_are_split_using_longer_anchors(spark, monkeypatch):
    anchor_lengths = []
    original_segments = repeats._segments
    monkeypatch.setattr(
        repeats,
        "_segments",
        lambda *args: anchor_lengths.append(args[-1]) or original_segments(*args),
    )
    passages = [make_random_text(20, size)[:size] for size in (20, 38, 70)]
    texts = [
        f"{make_random_text(9, seed)}{passages[seed % 3]}{make_random_text(9, -seed - 1)}"
        for seed in range(240)
    ]
    assert_matches_brute_force(
        spark, with_edge_case_rows(texts + texts[:5]), 40, block_bytes=400
    )
    assert anchor_lengths == [8, 35, 40]


def test_each_occurrence_of_frequent_segment_yields_one_window_range(spark):
    passage = make_random_text(20, 1)[:70]
    texts = [
        f"{make_random_text(9, seed)}{passage}{make_random_text(9, -seed - 1)}"
        for seed in range(60)
    ] * 3
    df = select_keyed_texts(documents(spark, enumerate(texts)))
    assert (
        repeats._find_repeated_windows(df, 40, [8, 40], 400).count()
        == repeats._segments(df, 40, 8).count()
    )


def test_cut_repeats_returns_valid_utf8_and_preserves_other_rows_and_columns(spark):
    passage = make_random_text(120, 1)
    rows = with_edge_case_rows(
        [f"one é{passage}é end", f"two ĩ{passage}è fin", f" {passage}\n"]
    )
    input_df = with_conflicting_columns(documents(spark, rows)).withColumn(
        "n_chars", lit(5).cast("bigint")
    )
    result_df = cut_repeats(input_df)
    assert result_df.dtypes == input_df.dtypes
    assert_same_rows(
        result_df.filter("doc_id < 3").select("text", "n_chars"),
        [("one  end", 8), ("two  fin", 8)],
    )
    assert_same_rows(
        *(df.filter("doc_id >= 3 OR doc_id IS NULL") for df in (result_df, input_df))
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        remove_repeats(with_conflicting_columns(documents(spark, []))).collect() == []
    )


def test_repeat_removal_query_matches_brute_force(spark, sample_dir):
    rows = (
        queries.read(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    expected = []
    for (doc_id, text), spans in zip(
        rows, brute_force_repeated_spans([row.text for row in rows], 400)
    ):
        n_bytes = len(text.encode())
        retained_bytes = b"".join(segments_outside_spans(text, spans))
        expected.append(
            (
                doc_id,
                n_bytes,
                n_bytes - len(retained_bytes),
                len(spans),
                hashlib.sha256(retained_bytes).hexdigest(),
            )
        )
    assert_same_rows(queries.repeat_removal(spark, sample_dir), expected)
