"""Build training sequences: language filtering, quality filtering, deduplication and packing.

Each stage consumes the previous stage's output. The filters preserve all columns and evaluate
duplicate rows and rows with a null id by their text, like any other row. Empty input produces
empty output. The models are trained on the labelled documents in the corpus folder.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from daymark.llm import corpus
from daymark.llm.packing import pack_documents
from daymark.llm.simhash import drop_near_duplicate_texts
from daymark.session import get_session
from daymark.sources.storage import materialize


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language is ambiguous, or whose text is null or has no letters."""
    language = corpus.train_language_identifier(spark, sf_dir).identify("text")
    return docs.where(~language["rejected"])


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the quality threshold. Null text is scored as empty."""
    score = corpus.quality_classifier(spark, sf_dir).score("text")
    return docs.where(score >= corpus.QUALITY_THRESHOLD)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicate_texts(docs, shingle_words=3, max_distance=3)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into one row of token ids per sequence. Null text is treated as empty."""
    return pack_documents(docs, corpus.load_document_encoder(), max_length=2048)


STAGES = [
    ("language_id", keep_clear_languages),
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_per_group),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    docs = corpus.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args()
    run(get_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
