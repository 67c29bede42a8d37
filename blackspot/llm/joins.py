"""Join sparse results to a full corpus without shuffling unmatched rows.

The large side is prefiltered map-side with a Bloom filter built from the results' join keys and sized by the broadcast
limit. Only rows that pass the filter are shuffled for the exact join. Larger result sets let more rows through,
possibly all of them, but false positives never affect the output.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from blackspot.llm.batches import encode_utf8
from blackspot.workspace import broadcast_limit, materialize

# Identifies a document even when IDs are null or duplicated, and spreads duplicate texts across tasks to avoid skew.
ROW_KEY = ["id_hash", "text_hash"]
# Memory budget per 64-bit Bloom filter word while Spark builds the broadcast hash table.
_BYTES_PER_WORD = 128


def select_with_row_key(documents: DataFrame, *columns: Column | str) -> DataFrame:
    """Select each document's row key along with the given columns."""
    return documents.select(
        xxhash64("doc_id").alias("id_hash"),
        xxhash64("text").alias("text_hash"),
        *columns
    )


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select each document's row key and its UTF-8 encoded text as ``data``."""
    return select_with_row_key(documents, encode_utf8(col("text")).alias("data"))


def selective_join(
    large_df: DataFrame,
    small_df: DataFrame,
    keys: Sequence[str],
    distinct: bool = False,
) -> DataFrame:
    """Run an inner join optimized for few matches in ``large_df``. Materialize ``small_df``, as it is read twice.

    If ``distinct`` is set, the large side is deduplicated on the join keys first.
    """
    candidates, _ = _prefilter_by_keys(large_df, small_df, keys)
    return (candidates.dropDuplicates(list(keys)) if distinct else candidates).join(
        small_df, list(keys)
    )


def with_group_aggregates(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Add per-key aggregates to each row. Materialize ``df``, as it is read twice.

    A window would send all rows of a skewed key to one task. So would joining to an unmaterialized aggregate, because
    adaptive query execution only splits skewed partitions when both join sides come directly from a shuffle.
    """
    return df.join(materialize(df.groupBy(key).agg(*aggregates)), key)


def join_document_results(documents: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join ``results`` to the documents on the row key, nesting each input row in a ``document`` struct.

    The struct prevents name collisions between caller and internal columns. ``results`` should be materialized.
    """
    candidates, unmatched = _prefilter_by_keys(
        select_with_row_key(documents, struct("*").alias("document")), results, ROW_KEY
    )
    return candidates.join(results, ROW_KEY, "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def unwrap_document(df: DataFrame, **new_columns: Column) -> DataFrame:
    """Flatten the ``document`` struct and append ``new_columns``, replacing same-named columns in place."""
    field_names = df.schema["document"].dataType.names
    document_columns = {
        name.lower(): col("document")[name].alias(name) for name in field_names
    }
    # Compute the new columns in a separate select so that internal names can't resolve to the caller's columns.
    computed = df.select(
        "document", *(column.alias(name) for name, column in new_columns.items())
    )
    return computed.select(
        *(document_columns | {name: col(name) for name in new_columns}).values()
    )


def _prefilter_by_keys(
    large_df: DataFrame, small_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Use a Bloom filter to split ``large_df`` into possible matches and definite non-matches."""
    key_hash = xxhash64(*keys)
    word_index = pmod(
        key_hash, lit(max(1, broadcast_limit(large_df.sparkSession) // _BYTES_PER_WORD))
    )
    bit_positions = [
        shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (46, 52, 58)
    ]
    one = lit(1).cast("bigint")
    mask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        (call_function("shiftleft", one, pos) for pos in bit_positions),
    )
    bloom_filter = small_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    joined = large_df.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    might_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return joined.filter(might_match).drop("_word", "_bits"), joined.filter(
        ~might_match
    ).drop("_word", "_bits")
