"""Document likelihood under a subword unigram model, marginalized over all segmentations.

The model is fitted to the training text. Each training word becomes a whole-word piece, and the
vocabulary's subword pieces, which can encode any word, are fitted by expectation maximization (EM).

Pieces never cross word boundaries, so a document's probability is the product of its word
probabilities and the forward algorithm runs once per distinct word in the corpus. The most frequent
words are broadcast, up to a size limit. Only the remaining words need a shuffle join, which is
therefore small and has no hot keys.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymark.llm.arrays import Tokens, list_array, lengths_to_offsets, row_sums
from daymark.llm.lattice import Lattice, Vocabulary
from daymark.llm.tasks import column_type, map_slices, sanitize_text
from daymark.sources.storage import Scratch, materialize

# Per-token metrics that are summed for each document.
_METRIC_COLUMNS = ("known", "log_count", "log_marginal", "log_chance")
_EM_ITERATIONS = 2
# Total pseudocount for the vocabulary's original probabilities, so no piece's probability drops to 0.
_PRIOR_COUNT = 1_000
_BYTES_PER_WORD = 32
_COUNTING_SLICE_BYTES = 16 << 20
_LATTICE_SLICE_BYTES = 512 << 10


def score_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    held_out: Column | bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
    broadcast_bytes: int = 16 << 20,
) -> DataFrame:
    """Score each document's full text with a model trained on the rows that are not `held_out`.

    Text is split on ASCII whitespace, with A-Z lowercased and one end token appended.
    Returns one row per input row, with the id, `held_out` and:
    - `n_tokens`, `n_known`: the token count, and how many of those tokens occur in training.
    - `train_tokens`: the total number of training tokens, N.
    - `base_score`: log10 probability under a baseline word model with add-one smoothing.
      A token seen c times has probability (c + 1) / (N + V + 1), for V distinct tokens.
    - `lattice_score`: log10 probability of the words under the vocabulary's original scores,
      marginalized over all segmentations.
    - `score`: log10 probability of the document under the fitted model. A word seen c times among
      W words has probability (c + V * s) / (W + V), where s is its marginal probability under the
      fitted pieces (Witten-Bell smoothing). The score also includes the probability of continuing
      before each word and of stopping after the last, based on the end token's training frequency.

    Null text is treated as empty and has only the end token. A null `held_out` is treated as false.
    Duplicate rows are each counted and scored, ids may be null, and other columns are ignored.
    `broadcast_bytes` shifts work between the broadcast lookup and the shuffle join without
    changing the result.
    """
    input_df = documents.select(
        F.col(id_column).alias("id"),
        F.coalesce(F.lit(held_out), F.lit(False)).alias("held_out"),
        sanitize_text(text_column).alias("text"),
    )
    vocab_bc = documents.sparkSession.sparkContext.broadcast(vocabulary)
    with Scratch(documents.sparkSession) as scratch:
        counts = scratch.materialize(_count_words(input_df))
        words = materialize(
            _with_marginals(counts, vocab_bc, _fit_piece_log_probs(counts, vocab_bc))
        )
    totals = _Totals.of(words, broadcast_bytes)
    words = words.withColumns(
        {
            "known": (F.col("trained") > 0).cast("long"),
            "log_count": F.log10(F.col("trained") + 1),
            "log_chance": _word_log_prob(totals),
        }
    )
    is_frequent = _frequency_bucket() >= totals.lowest_frequent_band
    frequent_words = words.where(is_frequent).select("word", *_METRIC_COLUMNS).toArrow()
    # The generated row ids are only safe to use as a join key once materialized.
    partial_sums = materialize(
        _sum_frequent_words(input_df, frequent_words).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    rare_sums = (
        partial_sums.select("row", F.explode("rare_words").alias("word"))
        .join(words.where(~is_frequent), "word")
        .groupBy("row")
        .agg(*(F.sum(name).alias(f"rare_{name}") for name in _METRIC_COLUMNS))
    )
    n_known, log_count, log_marginal, log_prob = (
        F.col(name) + F.coalesce(f"rare_{name}", F.lit(0)) for name in _METRIC_COLUMNS
    )
    n_tokens = F.col("n_tokens")
    end_prob = (totals.documents + 1) / (totals.tokens + 2)
    return partial_sums.join(rare_sums, "row", "left").select(
        F.col("id").alias(id_column),
        "held_out",
        "n_tokens",
        n_known.alias("n_known"),
        F.lit(totals.tokens).cast("long").alias("train_tokens"),
        (log_count - n_tokens * math.log10(totals.tokens + totals.distinct + 1)).alias(
            "base_score"
        ),
        (
            log_prob + (n_tokens - 1) * math.log10(1 - end_prob) + math.log10(end_prob)
        ).alias("score"),
        log_marginal.alias("lattice_score"),
    )


def _count_words(documents: DataFrame) -> DataFrame:
    """Count each token's occurrences in all rows and in training rows."""

    def count_batch(batch: pa.RecordBatch) -> list:
        tokens = Tokens.of(pc.ascii_lower(batch["text"]))
        is_train = ~batch["held_out"].to_numpy(zero_copy_only=False)
        train_codes = tokens.codes[np.repeat(is_train, np.diff(tokens.offsets))]
        counts = np.bincount(tokens.codes)
        return [
            tokens.distinct,
            counts,
            np.bincount(train_codes, minlength=len(counts)),
        ]

    schema = "word string, uses long, trained long"
    return (
        map_slices(
            documents.drop("id"), count_batch, schema, slice_bytes=_COUNTING_SLICE_BYTES
        )
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"), F.sum("trained").alias("trained"))
    )


def _fit_piece_log_probs(word_counts: DataFrame, vocab_bc: Broadcast) -> np.ndarray:
    """Fit the piece log probabilities to the training words with EM.

    Each distinct word counts once, because the pieces are meant to model unseen words.
    """
    words = word_counts.where((F.col("trained") > 0) & (F.col("word") != "")).select(
        "word"
    )
    log_probs = vocab_bc.value.log_probs
    prior = _PRIOR_COUNT * np.exp(log_probs)
    for _ in range(_EM_ITERATIONS):
        counts = prior + _expected_piece_counts(words, vocab_bc, log_probs)
        log_probs = np.log(
            counts / counts.sum(), out=np.full(len(counts), -np.inf), where=counts > 0
        )
    return log_probs


def _expected_piece_counts(
    words: DataFrame, vocab_bc: Broadcast, log_probs: np.ndarray
) -> np.ndarray:
    def run_e_step(batch: pa.RecordBatch) -> list:
        lattice = Lattice(vocab_bc.value, batch["word"])
        lattice.weigh(log_probs)
        counts = lattice.expected_uses()
        return [np.flatnonzero(counts), counts[counts != 0]]

    batch_counts = map_slices(
        words, run_e_step, "piece long, uses double", "word", _LATTICE_SLICE_BYTES
    )
    totals = batch_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    return np.bincount(
        totals["piece"].to_numpy(), totals["uses"].to_numpy(), len(log_probs)
    )


def _with_marginals(
    word_counts: DataFrame, vocab_bc: Broadcast, fitted_log_probs: np.ndarray
) -> DataFrame:
    """Add each word's log10 marginal under the original and the fitted piece probabilities."""

    def score_batch(batch: pa.RecordBatch) -> list:
        lattice = Lattice(vocab_bc.value, batch["word"])
        prior_marginals = lattice.log_marginals()
        lattice.weigh(fitted_log_probs)
        return [
            *batch.columns,
            prior_marginals / math.log(10),
            lattice.log_marginals() / math.log(10),
        ]

    schema = (
        "word string, uses long, trained long, log_marginal double, log_fitted double"
    )
    return map_slices(word_counts, score_batch, schema, "word", _LATTICE_SLICE_BYTES)


def _word_log_prob(totals: "_Totals") -> Column:
    """Return a word's log10 probability, interpolating the whole-word and subword models.

    The end token is not a word and contributes 0.
    """
    backoff_weight = max(totals.distinct, 1)
    train_count = F.col("trained")
    backoff = F.col("log_fitted") + math.log10(backoff_weight)
    log_weight = F.when(
        train_count > 0, F.log10(train_count + F.pow(10.0, backoff))
    ).otherwise(backoff)
    log_prob = log_weight - math.log10(
        totals.tokens - totals.documents + backoff_weight
    )
    return F.when(F.col("word") == "", 0.0).otherwise(log_prob)


def _frequency_bucket() -> Column:
    """Return a word's log-scale frequency bucket: four per doubling, so at most 256 in total."""
    return F.floor(4 * F.log2("uses"))


@dataclass(frozen=True)
class _Totals:
    """Training corpus counts and the lowest frequency bucket that fits in the broadcast."""

    documents: int
    tokens: int
    distinct: int
    lowest_frequent_band: int

    @classmethod
    def of(cls, words: DataFrame, broadcast_bytes: int) -> "_Totals":
        buckets = (
            words.groupBy(_frequency_bucket().alias("band"))
            .agg(
                F.sum(F.when(F.col("word") == "", F.col("trained")).otherwise(0)).alias(
                    "ends"
                ),
                F.sum("trained").alias("tokens"),
                F.count_if(F.col("trained") > 0).alias("distinct"),
                F.sum(F.octet_length("word").cast("long") + _BYTES_PER_WORD).alias(
                    "bytes"
                ),
            )
            .collect()
        )
        min_bucket, cumulative_bytes = 256, 0
        for bucket in sorted(buckets, reverse=True):
            cumulative_bytes += bucket.bytes
            if cumulative_bytes <= broadcast_bytes:
                min_bucket = bucket.band
        sums = (
            sum(bucket[name] for bucket in buckets)
            for name in ("ends", "tokens", "distinct")
        )
        return cls(*sums, min_bucket)


def _sum_frequent_words(documents: DataFrame, frequent_words: pa.Table) -> DataFrame:
    """Sum the metrics of each document's frequent tokens and list its rare tokens."""
    lookup_bc = documents.sparkSession.sparkContext.broadcast(
        frequent_words.combine_chunks()
    )

    def sum_metrics(batch: pa.RecordBatch) -> list:
        lookup = lookup_bc.value
        tokens = Tokens.of(pc.ascii_lower(batch["text"]))
        indices = pc.index_in(tokens.distinct, lookup["word"]).fill_null(len(lookup))
        indices = indices.to_numpy().astype(np.intp).take(tokens.codes)
        is_rare = indices == len(lookup)
        rare_words = tokens.distinct.take(tokens.codes[is_rare])
        return [
            batch["id"],
            batch["held_out"],
            np.diff(tokens.offsets),
            *(
                row_sums(np.append(lookup[name], 0)[indices], tokens.offsets)
                for name in _METRIC_COLUMNS
            ),
            list_array(
                rare_words, lengths_to_offsets(row_sums(is_rare, tokens.offsets))
            ),
        ]

    schema = f"""id {column_type(documents, "id")}, held_out boolean, n_tokens long, known long,
        log_count double, log_marginal double, log_chance double, rare_words array<string>"""
    return map_slices(documents, sum_metrics, schema, slice_bytes=_COUNTING_SLICE_BYTES)
