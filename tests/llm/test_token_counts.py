import random

import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from blackspot.llm import queries
from blackspot.llm.batches import batch_by_size
from blackspot.llm.encoders import load_encoder, resolve_tokenizer_path
from blackspot.llm.token_counts import count_tokens
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
    with_conflicting_columns,
    with_edge_case_rows,
)

TOKENIZER_FILES = ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]


def load_reference_encoder(name: str):
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=resolve_tokenizer_path(name)).encode
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def make_fuzz_texts() -> list[str]:
    rng = random.Random(1)
    fragments = [
        *"".join(EDGE_CASE_TEXTS[1:]),
        "<|endoftext|>",
        "the",
        "'s",
        "   ",
        "123",
        *"  ..,",
        "ing",
    ]
    return ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(400)]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@pytest.mark.parametrize("part_chars", [1, 4000])
def test_token_counts_match_reference_regardless_of_chunk_size(spark, name, part_chars):
    rows = with_edge_case_rows(
        [
            *make_fuzz_texts(),
            make_random_text(20_000, 1),
            "a" * 9000,
            " " * 9000,
            "中文" * 5000,
        ]
    )
    counts_df = count_tokens(
        documents(spark, rows),
        resolve_tokenizer_path(name),
        batch_bytes=5000,
        part_chars=part_chars,
    )
    encode = load_reference_encoder(name)
    expected = [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in rows
    ]
    assert_same_rows(counts_df.drop("text"), expected)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_batch_token_ids_match_per_text_encoding(spark, name):
    texts = [*EDGE_CASE_TEXTS[1:], *make_fuzz_texts(), make_random_text(30_000, 2), ""]
    ids, offsets = load_encoder(spark, resolve_tokenizer_path(name)).ids(
        [text.encode() for text in texts]
    )
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == list(map(load_reference_encoder(name), texts))


def test_splits_long_text_without_spaces(spark):
    assert (
        load_encoder(spark, resolve_tokenizer_path(TOKENIZER_FILES[0])).next_cut(
            "中文" * 5000, 100
        )
        == 100
    )


def test_batches_are_balanced_by_size():
    assert list(batch_by_size(["aaa", "b", "cc", "dddddddd", "e"], 4)) == [
        ["aaa", "b"],
        ["cc"],
        ["dddddddd"],
        ["e"],
    ]


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    malformed_df = spark.range(1).select(
        lit(b"ab \xff\xc3 cd").cast("string").alias("text")
    )
    counts_df = count_tokens(
        malformed_df, resolve_tokenizer_path(TOKENIZER_FILES[0])
    ).select("n_bytes", "n_tokens")
    assert_same_rows(
        counts_df,
        [(8, len(load_reference_encoder(TOKENIZER_FILES[0])("ab \ufffd\ufffd cd")))],
    )


def test_preserves_other_columns_and_handles_empty_input(spark):
    df = with_conflicting_columns(documents(spark, [(1, "one")])).withColumn(
        "n_tokens", lit("stale")
    )
    assert count_tokens(
        df, resolve_tokenizer_path(TOKENIZER_FILES[0])
    ).first().asDict() == df.first().asDict() | {
        "n_bytes": 3,
        "n_tokens": 1,
    }
    assert (
        count_tokens(
            documents(spark, []), resolve_tokenizer_path(TOKENIZER_FILES[0])
        ).collect()
        == []
    )


def test_token_counts_query_does_not_shuffle(spark, sample_dir):
    counts_df = queries.token_counts(spark, sample_dir)
    encode = load_reference_encoder(TOKENIZER_FILES[0])
    assert "Exchange" not in get_physical_plan(counts_df)
    texts = (
        queries.read(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    sizes = [(doc_id, len(text.encode()), len(encode(text))) for doc_id, text in texts]
    assert_same_rows(counts_df, [(*size, size[2] > 4096) for size in sizes])
