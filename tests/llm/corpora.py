"""Small test corpora and reference implementations. All texts, including the malformed ones, are synthetic."""

import random
import re
import string
from collections import Counter
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.building import make_dataframe
from tests.comparing import reference_connected_components

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\v\f\r",
    "one",
    "ONE",
    "  two  spaces\n\n and\ttabs \r\n",
    "nul\0inside and\x1cseparators\x85of\xa0many\u2028kinds \xa0 x\u3000 y",
    "École ÉCOLE ﬁne İstanbul e\u0301 🚗🚗 中文没有空格",
    "<|endoftext|> <s>special  <|endoftext|>\n\n <|endoftext|></s> \u2581 strings\u2581 it's we'll",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "id_hash",
    "text_hash",
    "data",
    "document",
    "spans",
    "kept",
    "cut",
    "scan",
    "copies",
    "stays",
    "node",
    "bucket",
    "_word",
    "_bits",
    "word",
    "rate",
    "Score",
    "start",
    "digest",
    "fields",
    "group",
    "a.b",
)


def make_random_text(
    n_words: int, seed: int | str, alphabet: str = string.ascii_lowercase
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def apply_random_edits(text: str, n_edits: int, seed: int | str) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def documents(spark: SparkSession, rows) -> DataFrame:
    return make_dataframe(spark, list(rows), "doc_id bigint, text string").coalesce(3)


def with_edge_case_rows(texts: list[str]) -> list[tuple]:
    """Return (doc_id, text) rows for the given texts, plus edge-case texts, a duplicate row and null IDs."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        (-1, make_random_text(90, "twice")),
        (-1, make_random_text(90, "twice")),
        (None, make_random_text(90, "no id")),
        (None, None),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
    return frozenset(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    )


def brute_force_duplicate_groups(texts: dict[int, str | None]) -> dict[int, int]:
    """Map each document ID to the smallest ID in its near-duplicate group, using all-pairs Jaccard similarity."""
    shingles_by_id = {doc_id: shingles(text) for doc_id, text in texts.items()}
    overlaps = (
        (a, b, len(shingles_by_id[a] & shingles_by_id[b]))
        for a, b in combinations(shingles_by_id, 2)
    )
    edges = [
        (a, b)
        for a, b, n_shared in overlaps
        if n_shared and 4 * n_shared >= 3 * len(shingles_by_id[a] | shingles_by_id[b])
    ]
    return reference_connected_components(shingles_by_id, edges)


def brute_force_repeated_spans(
    texts: list[str | None], min_length: int
) -> list[list[tuple[int, int]]]:
    """Return each text's maximal byte spans covered by repeats, by counting every `min_length`-byte substring."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[start : start + min_length]
        for data in encoded
        for start in range(len(data) - min_length + 1)
    )
    spans_per_text = []
    for data in encoded:
        covered = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if counts[data[start : start + min_length]] > 1:
                covered[start : start + min_length] = b"x" * min_length
        spans_per_text.append([match.span() for match in re.finditer(b"x+", covered)])
    return spans_per_text


def segments_outside_spans(
    text: str | None, spans: list[tuple[int, int]]
) -> list[bytes]:
    data = (text or "").encode()
    boundaries = [0, *(offset for span in spans for offset in span), len(data)]
    return [data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])]
