"""Detect license names and notices by diagonal voting, as in FASTA (Pearson and Lipman, 1988).

Each word n-gram in a text is joined to its positions in the templates. Each hit votes for a *diagonal*: the word offset
at which the template would start. An edited notice spreads its votes over a few neighboring diagonals, which are
merged. Candidate spans with enough votes are then verified against the actual words of the text.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    count_if,
    expr,
    lag,
    lit,
    posexplode,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type

from blackspot.llm.batches import batch_by_size, iter_values, to_list_array, encode_utf8
from blackspot.llm.joins import (
    ROW_KEY,
    select_keyed_texts,
    unwrap_document,
    join_document_results,
)
from blackspot.llm.license_templates import TEMPLATES, LicenseTemplate
from blackspot.llm.words import (
    BYTES_PER_BATCH,
    Words,
    rolling_hashes,
    build_normalization_table,
)
from blackspot.workspace import prepare_join_lookup, materialize

# Shorter templates are treated as license names and must match exactly.
MIN_NOTICE_WORDS = 10
_NORMALIZATION_TABLE = build_normalization_table(
    bytes(value for value in range(128) if not chr(value).isalnum())
)
_MATCH_TYPE = pa.struct(
    {
        "template": pa.int32(),
        "label": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "score": pa.float64(),
    }
)
_SCAN_TYPE = pa.struct({"n_words": pa.int64(), "matches": pa.list_(_MATCH_TYPE)})


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_score: float = 0.8,
) -> DataFrame:
    """Add ``n_words`` and ``matches``, an array of all template matches in ``text`` ordered by position.

    Each match holds the ``template`` index, its ``label``, zero-based word offsets ``start`` and ``end`` (exclusive),
    and a ``score``: the fraction of template words matched in order. Names must match in full, and notices must reach
    ``min_score``. Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.

    Null or empty text has no words and no matches. Every row is scanned, including those with null or duplicate IDs.
    Existing ``n_words`` and ``matches`` columns are overwritten; all others pass through.
    """
    patterns = [_Pattern.of(template, min_score) for template in templates]

    @arrow_udf(from_arrow_type(_SCAN_TYPE))
    def verify_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        spans_per_text, results = iter_values(spans), []
        for text_batch in batch_by_size(iter_values(texts), BYTES_PER_BATCH):
            words = Words.of(text_batch, _NORMALIZATION_TABLE)
            for offset, n_words, text_spans in zip(
                words.bounds.tolist(), words.counts.tolist(), spans_per_text
            ):
                matches = set()
                for index, start, end in (span.values() for span in text_spans or ()):
                    start = max(start, 0)
                    span_words = words.spelled(
                        offset + start, offset + min(end, n_words)
                    )
                    for match_start, match_end, score in patterns[index].places(
                        span_words
                    ):
                        matches.add(
                            (
                                index,
                                patterns[index].label,
                                start + match_start,
                                start + match_end,
                                score,
                            )
                        )
                results.append(
                    (n_words, sorted(matches, key=lambda match: (match[2], match)))
                )
        return pa.array(results, _SCAN_TYPE)

    with_spans = join_document_results(
        documents, materialize(_find_candidate_spans(documents, patterns))
    )
    scanned = with_spans.withColumn(
        "scan", verify_spans(encode_utf8(col("document.text")), "spans")
    )
    return unwrap_document(
        scanned, n_words=col("scan.n_words"), matches=col("scan.matches")
    )


@dataclass(frozen=True)
class _Pattern:
    """A tokenized template and its voting parameters. ``slack`` is the maximum gap between merged diagonals."""

    label: str
    words: list[bytes]
    min_score: float
    gram_size: int
    grams: np.ndarray
    slack: int

    @classmethod
    def of(cls, template: LicenseTemplate, min_score: float) -> "_Pattern":
        words = Words.of([template.text.encode()], _NORMALIZATION_TABLE)
        n_words = len(words.starts)
        if not n_words:
            raise ValueError(f"the template for {template.label} has no words")
        score, size, slack = (
            (1.0, min(2, n_words), 0)
            if n_words < MIN_NOTICE_WORDS
            else (min_score, 3, n_words // 4)
        )
        return cls(
            template.label,
            words.spelled(0, n_words),
            score,
            size,
            rolling_hashes(words.hashes, size),
            slack,
        )

    @property
    def min_votes(self) -> int:
        """Worst-case number of intact n-grams when as many words are missing as ``min_score`` allows."""
        return max(
            1,
            len(self.grams)
            - self.gram_size * int(len(self.words) * (1 - self.min_score) + 1e-9),
        )

    def places(self, words: list[bytes]) -> Iterator[tuple[int, int, float]]:
        """Yield ``(start, end, score)`` if the template matches within ``words``."""
        blocks = SequenceMatcher(
            None, words, self.words, autojunk=False
        ).get_matching_blocks()[:-1]
        score = sum(block.size for block in blocks) / len(self.words)
        if blocks and score >= self.min_score:
            yield blocks[0].a, blocks[-1].a + blocks[-1].size, score


def _find_candidate_spans(
    documents: DataFrame, patterns: Sequence[_Pattern]
) -> DataFrame:
    """Return the word ``spans`` with enough votes to verify, per row key. The span count is bounded by text length."""
    ngram_rows = [
        (int(ngram), index, pos, len(pattern.words), pattern.slack, pattern.min_votes)
        for index, pattern in enumerate(patterns)
        for pos, ngram in enumerate(pattern.grams.view(np.int64))
    ]
    columns = ["gram", "template", "place", "length", "slack", "min_votes"]
    table = pa.table(
        list(np.array(ngram_rows, dtype=np.int64).reshape(-1, len(columns)).T),
        names=columns,
    )
    template_ngrams = prepare_join_lookup(
        documents.sparkSession.createDataFrame(table), lit(128)
    )

    diagonals = (
        _hash_word_ngrams(
            documents, sorted({pattern.gram_size for pattern in patterns})
        )
        .join(template_ngrams, "gram")
        .groupBy(
            *ROW_KEY,
            "template",
            "length",
            "slack",
            "min_votes",
            expr("word - place").alias("diagonal"),
        )
        .agg(count("*").alias("votes"))
    )
    diagonal_window = Window.partitionBy(*ROW_KEY, "template").orderBy("diagonal")
    is_new_band = col("diagonal") - lag("diagonal").over(diagonal_window) > col("slack")
    span = struct(
        "template",
        col("first").alias("start"),
        (col("last") + col("length")).alias("end"),
    )
    return (
        diagonals.withColumn("apart", is_new_band)
        .withColumn("band", count_if("apart").over(diagonal_window))
        .groupBy(*ROW_KEY, "template", "length", "min_votes", "band")
        .agg(
            F.sum("votes").alias("votes"),
            F.min("diagonal").alias("first"),
            F.max("diagonal").alias("last"),
        )
        .where("votes >= min_votes")
        .groupBy(*ROW_KEY)
        .agg(collect_list(span).alias("spans"))
    )


def _hash_word_ngrams(documents: DataFrame, ngram_sizes: Sequence[int]) -> DataFrame:
    """Return the row key, start offset (``word``) and hash (``gram``) of every word n-gram of the given sizes."""

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for text_batch in batch_by_size(
                iter_values(batch["data"]), BYTES_PER_BATCH
            ):
                words = Words.of(text_batch, _NORMALIZATION_TABLE)
                keys = batch.select(ROW_KEY).slice(row_offset, len(text_batch))
                for size in ngram_sizes:
                    ngrams, offsets = words.grams(size)
                    yield keys.append_column(
                        "grams", to_list_array(ngrams.view(np.int64), offsets)
                    )
                row_offset += len(text_batch)

    hashed = select_keyed_texts(documents).mapInArrow(
        hash_partition, "id_hash bigint, text_hash bigint, grams array<bigint>"
    )
    return hashed.select(*ROW_KEY, posexplode("grams").alias("word", "gram"))
