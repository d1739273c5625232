"""Queries that run each operator on a full table in a corpus directory, with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymark.llm import corpus
from daymark.llm.embedding_dedup import find_near_duplicate_vectors
from daymark.llm.kd_search import quantize, top_inner_products
from daymark.llm.likelihood import score_documents
from daymark.llm.packing import bucket_by_length, split_into_chunks
from daymark.llm.segmentation import sample_segmentations
from daymark.llm.simhash import find_near_duplicate_texts
from daymark.llm.url_filter import classify_urls

URL_RULES_SQL = """
    SELECT * FROM (VALUES
        ('com', '/', 'allow'),
        ('example.com', '/en/', 'block'),
        ('www.example.com', '/en/', 'allow'),
        ('net', '/es/', 'block'),
        ('net', '/fr/', 'block')
    ) AS rules (host, path, verdict)
"""


def sampled_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample three distinct segmentations of each document for subword regularization."""
    documents = corpus.read_documents(spark, data_dir)
    return sample_segmentations(
        documents, corpus.load_piece_vocabulary(tokenizer_dir), samples=3
    )


def lattice_likelihood(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute each document's log likelihood over all segmentations, plus a word-level baseline."""
    documents = corpus.read_documents(spark, data_dir)
    vocabulary = corpus.load_piece_vocabulary(tokenizer_dir)
    return score_documents(documents, vocabulary, corpus.is_likelihood_holdout())


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page URL's verdict and matching rule. Unmatched URLs are allowed."""
    return classify_urls(
        corpus.read_table(spark, data_dir, "pages"), spark.sql(URL_RULES_SQL)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is labelled high quality."""
    score = corpus.quality_classifier(spark, data_dir).score("text")
    return (
        corpus.read_documents(spark, data_dir)
        .select(
            "doc_id",
            corpus.is_quality_holdout().alias("held_out"),
            score.alias("score"),
        )
        .withColumn(
            "predicted", (F.col("score") >= corpus.QUALITY_THRESHOLD).cast("int")
        )
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with its score margin and a low-confidence flag."""
    language = corpus.train_language_identifier(spark, data_dir).identify("text")
    held_out = corpus.is_language_holdout().alias("held_out")
    return (
        corpus.read_documents(spark, data_dir)
        .select("doc_id", held_out, language.alias("language"))
        .select("doc_id", "held_out", "language.*")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 other embeddings by inner product for every 100th embedding."""
    vectors = corpus.read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding", 1024).alias("embedding")
    )
    return top_inner_products(vectors.where(F.col("vec_id") % 100 == 0), vectors, k=10)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    documents = corpus.read_documents(spark, data_dir)
    return find_near_duplicate_texts(documents, shingle_words=3, max_distance=3)


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate links (cosine threshold 0.9), group and keep flag."""
    return find_near_duplicate_vectors(
        corpus.read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's sequence assignment, with a checksum in place of its token ids."""
    documents = corpus.read_documents(spark, data_dir)
    chunks = split_into_chunks(
        documents, corpus.load_document_encoder(tokenizer_dir), max_length=2048
    )
    return bucket_by_length(
        chunks.select("doc_id", "start", "length", "ids_crc32", "doc_tokens")
    )
