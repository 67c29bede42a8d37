"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the data directory. Every stage except the last
preserves its input columns. See each stage's operator for how it handles edge cases. Empty input yields empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from blackspot.llm.encoders import resolve_tokenizer_path
from blackspot.llm.near_duplicates import drop_near_duplicates
from blackspot.llm.packing import assemble_sequences, pack_documents
from blackspot.llm.queries import (
    PACKING_TOKENIZER,
    fit_language_mixture,
    read,
    train_toxicity_model,
)
from blackspot.llm.repeats import cut_repeats
from blackspot.llm.toxicity import drop_toxic
from blackspot.workspace import materialize

# Approximate minimum length of a passage of more than 50 words.
PASSAGE_BYTES = 250
# Fraction of deduplicated tokens to sample. The rest is headroom to reach the target weights without upsampling.
MIX_SIZE = 0.75


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table. Without labels, keep them all."""
    return drop_toxic(docs, train_toxicity_model(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each group of exact or near duplicates. All blank texts are kept."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that are repeated anywhere in the corpus, and drop documents left empty as a result."""
    return cut_repeats(docs, PASSAGE_BYTES)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample languages that exceed their target weight. Never upsamples, and drops null and blank texts."""
    return fit_language_mixture(docs, size=MIX_SIZE, max_rate=1.0).sample(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return chunks of token IDs with their positions in 1,024-token sequences."""
    return pack_documents(docs, resolve_tokenizer_path(PACKING_TOKENIZER))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("mixing", mix_languages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in the shared directory."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into padded training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("sequences_path", help="the Parquet table to create")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    assemble_sequences(run(spark, args.data_dir)).write.parquet(args.sequences_path)


if __name__ == "__main__":
    main()
