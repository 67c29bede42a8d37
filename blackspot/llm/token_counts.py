"""Exact per-document token counts, computed in a single pass without a shuffle."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, octet_length

from blackspot.llm.batches import batch_by_size, iter_values, encode_utf8
from blackspot.llm.encoders import load_encoder


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    batch_bytes: int = 2**18,
    part_chars: int = 2**13,
) -> DataFrame:
    """Add ``n_bytes``, the UTF-8 size of ``text``, and ``n_tokens``, its token count with no special tokens added.

    Tasks encode batches of about ``batch_bytes``, regardless of row count, and return only the lengths. Texts longer
    than ``part_chars`` are split at boundaries that no token can span, so counts stay exact. Text with no such
    boundary is encoded in one piece.

    Null or empty text has zero bytes and tokens. Invalid UTF-8 is decoded as U+FFFD. Every row is counted separately,
    including duplicates. Other columns pass through; existing ``n_bytes`` and ``n_tokens`` columns are overwritten.
    """
    encoder = load_encoder(documents.sparkSession, tokenizer_path)

    @arrow_udf("bigint")
    def token_count(texts: pa.Array) -> pa.Array:
        counts = np.zeros(len(texts), dtype=np.int64)
        parts = _split_into_signed_parts(iter_values(texts), encoder, part_chars)
        for batch in batch_by_size(
            parts, batch_bytes, size=lambda part: len(part[2].encode())
        ):
            rows, signs, strings = zip(*batch)
            np.add.at(counts, list(rows), np.multiply(signs, encoder.lengths(strings)))
        return pa.array(counts)

    text_bytes = encode_utf8(col("text"))
    return documents.withColumns(
        {
            "n_bytes": octet_length(text_bytes).cast("bigint"),
            "n_tokens": token_count(text_bytes),
        }
    )


def _split_into_signed_parts(
    texts: Iterable[bytes], encoder, part_chars: int
) -> Iterator[tuple[int, int, str]]:
    """Yield ``(row, sign, part)`` tuples whose signed token counts sum to the token count of each row's text.

    Tokenizers treat the start of a text specially. To compensate, each part after the first starts one character
    before its split point, and that character's own token count is subtracted.
    """
    for row, text_bytes in enumerate(texts):
        text = text_bytes.decode(errors="replace")
        end = encoder.next_cut(text, part_chars)
        yield row, 1, text[:end]
        while end < len(text):
            start = end - 1
            end = encoder.next_cut(text, end + part_chars)
            yield row, 1, text[start:end]
            yield row, -1, text[start]
