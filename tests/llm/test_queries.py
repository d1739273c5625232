"""Tests that run the queries against the sample corpus."""

import zlib

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from daymark.llm import queries, sql
from daymark.llm.corpus import read_table
from tests.comparison import assert_same_rows, run_duckdb_sql
from tests.datasets import values
from tests.llm.samples import split_words


@pytest.fixture(scope="module")
def texts(spark, corpus_dir) -> dict[int, str]:
    return dict(values(read_table(spark, corpus_dir, "documents"), "doc_id", "text"))


def expected_holdout_flags(
    texts: dict, holdout_fold: int, num_folds: int
) -> list[tuple]:
    return [
        (doc_id, zlib.crc32(str(doc_id).encode()) % num_folds == holdout_fold)
        for doc_id in sorted(texts)
    ]


def fraction_matching(df, condition: str) -> float:
    return df.agg(F.avg(F.expr(condition).cast("int"))).first()[0]


@pytest.mark.parametrize(
    "query, statement",
    [
        pytest.param(queries.url_verdicts, sql.URL_VERDICTS_SQL, id="urls"),
        pytest.param(
            queries.nearest_embeddings, sql.NEAREST_EMBEDDINGS_SQL, id="search"
        ),
        pytest.param(queries.embedding_groups, sql.EMBEDDING_GROUPS_SQL, id="groups"),
    ],
)
def test_query_matches_reference_sql(spark, corpus_dir, query, statement):
    assert_same_rows(query(spark, corpus_dir), run_duckdb_sql(statement, corpus_dir))


def test_language_id_accuracy_on_held_out_documents(spark, corpus_dir, texts):
    predictions_df = queries.document_languages(spark, corpus_dir)
    assert values(predictions_df, "doc_id", "held_out") == expected_holdout_flags(
        texts, 2, 4
    )
    held_out_df = predictions_df.where("held_out").join(
        read_table(spark, corpus_dir, "documents"), "doc_id"
    )
    assert fraction_matching(held_out_df, "lang_pred = lang AND NOT rejected") >= 0.98


def test_quality_classifier_recall_on_held_out_documents(spark, corpus_dir, texts):
    scored_df = queries.quality_scores(spark, corpus_dir)
    assert values(scored_df, "doc_id", "held_out") == expected_holdout_flags(
        texts, 1, 3
    )
    held_out_df = scored_df.where("held_out").join(
        read_table(spark, corpus_dir, "labels"), "doc_id"
    )
    assert fraction_matching(held_out_df.where("quality = 1"), "predicted = 1") >= 0.98
    assert fraction_matching(held_out_df.where("quality = 0"), "predicted = 0") >= 0.9


def test_every_document_is_scored_without_truncation(spark, corpus_dir, texts):
    scored_df = queries.lattice_likelihood(spark, corpus_dir)
    assert values(scored_df, "doc_id", "held_out", "n_tokens") == [
        (doc_id, held_out, len(split_words(texts[doc_id])) + 1)
        for doc_id, held_out in expected_holdout_flags(texts, 2, 7)
    ]


def test_every_document_has_distinct_segmentations_that_round_trip(
    spark, corpus_dir, texts
):
    rows = queries.sampled_segmentations(spark, corpus_dir).collect()
    assert {row.doc_id for row in rows} == set(texts) and all(
        row.round_trip for row in rows
    )
    assert (
        len({(row.doc_id, *row.ids) for row in rows}) == len(rows) > 2.99 * len(texts)
    )


def test_exact_duplicates_share_simhash_component(spark, corpus_dir, texts):
    component_ids = dict(
        values(queries.simhash_groups(spark, corpus_dir), "doc_id", "component_id")
    )
    assert len(
        {(text, component_ids[doc_id]) for doc_id, text in texts.items()}
    ) == len(set(texts.values()))


def test_packing_preserves_token_count_per_document(
    spark, corpus_dir, texts, tokenizer_dir
):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / "word_bpe_49k.json"))
    token_counts_df = (
        queries.packed_sequences(spark, corpus_dir).groupBy("doc_id").sum("length")
    )
    assert dict(values(token_counts_df)) == {
        doc_id: len(tokenizer.encode(text, add_special_tokens=False)) + 1
        for doc_id, text in texts.items()
    }
