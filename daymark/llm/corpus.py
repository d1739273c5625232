"""Read corpus tables, and load or train the tokenizers and models used by corpus jobs."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daymark.llm.language import LanguageIdentifier
from daymark.llm.lattice import Vocabulary
from daymark.llm.packing import DocumentEncoder
from daymark.llm.quality import QualityClassifier
from daymark.sources.inputs import input_path

QUALITY_THRESHOLD = 0.5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(input_path(data_dir, name))


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition if there are fewer partitions than cores; otherwise avoid the shuffle."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(read_table(spark, data_dir, "documents"))


def _in_fold(fold: int, num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def is_likelihood_holdout() -> Column:
    return _in_fold(2, 7)


def is_quality_holdout() -> Column:
    return _in_fold(1, 3)


def is_language_holdout() -> Column:
    return _in_fold(2, 4)


def train_language_identifier(spark: SparkSession, data_dir: str) -> LanguageIdentifier:
    """Train a language identifier on the corpus documents, holding out one quarter."""
    documents = read_table(spark, data_dir, "documents")
    return LanguageIdentifier.fit(documents.where(~is_language_holdout()))


def quality_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Train a quality classifier on the labelled corpus documents, holding out one third."""
    labels = read_table(spark, data_dir, "labels").where(~is_quality_holdout())
    return QualityClassifier.fit(read_table(spark, data_dir, "documents"), labels)


def _get_tokenizer_path(name: str, tokenizer_dir: str | None) -> str:
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"pass tokenizer_dir or set TOKENIZER_DIR to the folder that holds {name}"
        )
    return os.path.join(folder, name)


def load_piece_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    return Vocabulary.from_file(
        _get_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    )


def load_document_encoder(tokenizer_dir: str | None = None) -> DocumentEncoder:
    path = _get_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    return DocumentEncoder.from_file(path, end_id=1, by_word=True)
