"""Predefined queries over a data directory containing the ``documents``, ``labels`` and ``embeddings`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    zeroifnull,
)

from blackspot.llm.embedding_duplicates import find_embedding_duplicate_groups
from blackspot.llm.encoders import resolve_tokenizer_path
from blackspot.llm.license_templates import NAME_TEMPLATES
from blackspot.llm.licenses import scan_licenses
from blackspot.llm.mixing import DomainClassifier, Mixture
from blackspot.llm.near_duplicates import find_near_duplicate_groups
from blackspot.llm.neighbours import PermutationIndex
from blackspot.llm.ngrams import NgramModel
from blackspot.llm.packing import pack_documents
from blackspot.llm.repeats import remove_repeats
from blackspot.llm.token_counts import count_tokens
from blackspot.llm.toxicity import fit_toxicity, score_toxicity
from blackspot.sources.tables import table_path

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_LIMIT = 4096
BASE_LICENSES = ("mit", "apache", "gpl")
LANGUAGE_WEIGHTS = {"en": 0.50, "de": 0.18, "fr": 0.18, "es": 0.14}
QUERY_ID_STEP = 20
N_NEIGHBOURS = 20


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MiB unless already configured, since several copies of each batch are held in memory."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, "8m")


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory after applying :func:`configure_arrow_batch_size` to the session."""
    configure_arrow_batch_size(spark)
    return spark.read.parquet(table_path(data_dir, name))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in 1,024-token sequences, with a checksum in place of its token ids."""
    pieces = pack_documents(
        read(spark, data_dir, "documents"), resolve_tokenizer_path(PACKING_TOKENIZER)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the 4,096-token context limit."""
    counts = count_tokens(
        read(spark, data_dir, "documents"), resolve_tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_LIMIT).alias("over_limit"),
    )


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set reserved for model evaluation."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def train_toxicity_model(documents: DataFrame, data_dir: str) -> NgramModel:
    """Train a toxicity model on the labelled documents outside the holdout set."""
    return fit_toxicity(
        documents,
        read(documents.sparkSession, data_dir, "labels").filter(~is_held_out()),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, and whether its label was held out from training."""
    documents = read(spark, data_dir, "documents")
    scored = score_toxicity(documents, train_toxicity_model(documents, data_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's MIT, Apache or GPL mention positions, all detected licences, and its best match score."""
    base_template_ids = [
        index
        for index, template in enumerate(NAME_TEMPLATES)
        if template.label in BASE_LICENSES
    ]
    scanned = scan_licenses(read(spark, data_dir, "documents").select("doc_id", "text"))

    def format_labels(matches_col: str) -> Column:
        return array_join(array_sort(array_distinct(f"{matches_col}.label")), ",")

    return scanned.withColumn(
        "base",
        F.filter("matches", lambda match: match["template"].isin(base_template_ids)),
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("matches").alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links to same-label vectors with cosine similarity >= 0.93, and its duplicate group."""
    return find_embedding_duplicate_groups(read(spark, data_dir, "embeddings"))


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document is covered by repeated 400-byte substrings, with a digest of the remainder."""
    return remove_repeats(
        read(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        zeroifnull(octet_length("text")).cast("bigint").alias("n_bytes"),
        (zeroifnull(octet_length("text")) - octet_length("kept"))
        .cast("bigint")
        .alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def fit_language_mixture(
    documents: DataFrame, size: float = 1.0, max_rate: float = 4.0
) -> Mixture:
    """Fit sampling rates for the language weights from predicted languages. ``lang`` only trains the classifier."""
    classifier = DomainClassifier.fit(
        documents.select("text", col("lang").alias("domain")), list(LANGUAGE_WEIGHTS)
    )
    return Mixture.fit(documents, classifier, LANGUAGE_WEIGHTS, size, max_rate)


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document sampling rates for a corpus-sized mixture with the target language proportions."""
    return fit_language_mixture(read(spark, data_dir, "documents")).decisions()


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    embeddings = read(spark, data_dir, "embeddings")
    query_vectors = embeddings.filter(col("vec_id") % QUERY_ID_STEP == 0)
    index = PermutationIndex.build(embeddings)
    search_params = index.tune(query_vectors, N_NEIGHBOURS)
    return index.search(
        query_vectors, N_NEIGHBOURS, search_params.candidates, search_params.n_probes
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, based on Jaccard similarity >= 0.75 over five-word shingles."""
    return find_near_duplicate_groups(read(spark, data_dir, "documents"))
