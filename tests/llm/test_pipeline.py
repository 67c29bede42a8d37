import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from blackspot.llm import queries
from blackspot.workspace import materialize
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    documents,
    segments_outside_spans,
    brute_force_repeated_spans,
    brute_force_duplicate_groups,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.llm.test_packing import validate_sequence_lengths, encode_texts


@pytest.fixture(scope="module")
def stages(spark, sample_dir):
    """Run the pipeline and return the (input rows, output rows) of each stage, keyed by stage name."""
    input_df = queries.read(spark, sample_dir, "documents")
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        output_df = materialize(stage(spark, input_df, sample_dir))
        assert name == "packing" or output_df.dtypes == input_df.dtypes
        input_df, rows_by_stage[name] = output_df, (
            input_df.collect(),
            output_df.collect(),
        )
    return rows_by_stage


def test_drops_toxic_documents_and_keeps_clean_ones(spark, sample_dir, stages):
    before, after = stages["toxicity"]
    labels = queries.read(spark, sample_dir, "labels").toPandas()
    retention_rates = (
        labels.doc_id.isin([row.doc_id for row in after]).groupby(labels.toxic).mean()
    )
    assert (
        set(after) < set(before)
        and retention_rates[0] > 0.98
        and retention_rates[1] < 0.25
    )


def test_keeps_one_document_per_duplicate_group(stages):
    before, after = stages["near_duplicates"]
    groups = brute_force_duplicate_groups({row.doc_id: row.text for row in before})
    assert len(after) < len(before)
    assert_same_rows(after, [row for row in before if groups[row.doc_id] == row.doc_id])


def test_removes_repeated_passages(stages):
    before, after = stages["repeated_passages"]
    spans = brute_force_repeated_spans(
        [row.text for row in before], corpus_pipeline.PASSAGE_BYTES
    )
    expected = []
    for row, removed_spans in zip(before, spans):
        text = "".join(
            segment.decode(errors="ignore")
            for segment in segments_outside_spans(row.text, removed_spans)
        )
        if text.strip() or not removed_spans:
            expected.append((row.doc_id, text, len(text)))
    assert any(spans)
    assert_same_rows([(row.doc_id, row.text, row.n_chars) for row in after], expected)


def test_mixing_returns_subset_with_target_language_shares(stages):
    before, after = stages["mixing"]
    assert set(after) < set(before) and len(set(after)) == len(after)
    word_counts = {
        lang: sum(len(row.text.split()) for row in after if row.lang == lang)
        for lang in queries.LANGUAGE_WEIGHTS
    }
    shares = {
        lang: count / sum(word_counts.values()) for lang, count in word_counts.items()
    }
    assert shares == pytest.approx(queries.LANGUAGE_WEIGHTS, abs=0.05)


def test_packs_every_sampled_token(stages):
    before, pieces = stages["packing"]
    assert sum(validate_sequence_lengths(pieces, 1024).values()) == sum(
        map(len, encode_texts([row.text for row in before]))
    )
    assert {piece.doc_id for piece in pieces} == {row.doc_id for row in before}


@pytest.mark.parametrize("rows", [[], with_edge_case_rows([])], ids=["empty", "odd"])
def test_end_to_end_on_edge_case_inputs_without_labels(spark, tmp_path, rows):
    df = with_conflicting_columns(documents(spark, rows)).withColumn(
        "lang", lit(None).cast("string")
    )
    df.write.parquet(str(tmp_path / "documents.parquet"))
    df.select("doc_id", lit(None).cast("int").alias("toxic")).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    packed_doc_ids = {
        piece.doc_id for piece in corpus_pipeline.run(spark, str(tmp_path)).collect()
    }
    assert packed_doc_ids <= {doc_id for doc_id, _ in rows} and bool(
        packed_doc_ids
    ) == bool(rows)
