import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from daymark.llm import queries
from daymark.llm.corpus import read_table
from daymark.llm.simhash import find_near_duplicate_texts
from daymark.sources.storage import materialize
from tests.datasets import values
from tests.llm.samples import documents, edge_case_rows


def collect_doc_ids(df) -> set[int]:
    return {doc_id for (doc_id,) in values(df, "doc_id")}


def test_pipeline_packs_documents_that_pass_all_filters(spark, corpus_dir):
    language_ids = collect_doc_ids(
        queries.document_languages(spark, corpus_dir).where("NOT rejected")
    )
    quality_ids = collect_doc_ids(
        queries.quality_scores(spark, corpus_dir).where("predicted = 1")
    )
    documents_df = read_table(spark, corpus_dir, "documents")
    components_df = find_near_duplicate_texts(
        documents_df.where(F.col("doc_id").isin(language_ids & quality_ids))
    )
    expected_ids = collect_doc_ids(components_df.where("doc_id = component_id"))
    assert collect_doc_ids(corpus_pipeline.run(spark, corpus_dir)) == expected_ids
    assert (
        0.6 * documents_df.count()
        < len(expected_ids)
        < len(language_ids & quality_ids)
        < documents_df.count()
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_cases_and_empty_input(spark, corpus_dir, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    high_quality_df = read_table(spark, corpus_dir, "labels").where("quality = 1")
    sample_df = (
        read_table(spark, corpus_dir, "documents")
        .join(high_quality_df, "doc_id")
        .where("n_chars > 999")
    )
    clean_text = sample_df.agg(F.min("text")).first()[0]
    # Simulate low-quality text by uppercasing the clean text and adding noise between words.
    noisy_text = clean_text.upper().replace(" ", "!! ")
    input_df = documents(
        spark,
        [
            *edge_case_rows(),
            (50, clean_text),
            (50, clean_text),
            (51, clean_text),
            (52, noisy_text),
        ],
    )

    result_df = materialize(stage(spark, input_df, corpus_dir))
    result_ids = [doc_id for (doc_id,) in values(result_df, "doc_id")]
    dropped_ids_by_stage = {
        "language_id": {0, 1, 2},
        "quality_classifier": {52},
        "simhash_near_dedup": {1, 51},
    }
    if name == "packing":
        assert set(result_ids) == collect_doc_ids(input_df)
    else:
        assert result_df.dtypes == input_df.dtypes and dropped_ids_by_stage[
            name
        ].isdisjoint(result_ids)
        assert result_ids.count(50) == (1 if name == "simhash_near_dedup" else 2)
    assert stage(spark, input_df.limit(0), corpus_dir).collect() == []
