"""Build training sequences that never cross document boundaries and need no padding.

Each document is split by the binary decomposition of its length, so every chunk has a power-of-two
length and becomes its own sequence. Sequences of equal length form a bucket, from which a trainer
samples batches with a constant number of tokens (Pouransari et al., 2024).
"""

from array import array
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from daymark.llm.arrays import Tokens, binary_array, flatten_bytes, lengths_to_offsets
from daymark.llm.tasks import column_type, map_slices, sanitize_text
from daymark.sources.storage import materialize

TOKEN_ID_DTYPE = np.dtype("<u4")

# Words never contain whitespace, so this token can safely delimit each word's token ids.
_WORD_END = "\n"
_WORDS_PER_CALL = 256
_WORD_CACHE_SIZE = 1 << 20
_MAX_CACHED_WORD_LENGTH = 32
_MAX_SHARD_BITS = 16


@dataclass(frozen=True)
class DocumentEncoder:
    """Encodes text as token ids with a `tokenizers` tokenizer and appends `end_id`.

    Set `by_word` if the tokenizer discards whitespace and encodes each word independently. Workers
    then cache the token ids per word, which gives the same output several times faster.
    """

    definition: str
    end_id: int
    by_word: bool = False

    @classmethod
    def from_file(
        cls, path: str, end_id: int, by_word: bool = False
    ) -> "DocumentEncoder":
        return cls(Path(path).read_text(encoding="utf-8"), end_id, by_word)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if self.by_word:
            tokenizer.add_tokens([AddedToken(_WORD_END, normalized=False)])
        return tokenizer

    @cached_property
    def _known_words(self) -> dict[str, bytes]:
        return {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets into them."""
        if self.by_word:
            tokens = Tokens.of(texts)
            encoded_words = self._encode_words(tokens.distinct[:-1])
            encoded_words.append(np.array(self.end_id, TOKEN_ID_DTYPE).tobytes())
            data, offsets = flatten_bytes(
                pa.array(encoded_words, pa.large_binary()).take(tokens.codes)
            )
            return (
                data.view(TOKEN_ID_DTYPE),
                offsets[tokens.offsets] // TOKEN_ID_DTYPE.itemsize,
            )
        encodings = (
            self._tokenizer.encode(t, add_special_tokens=False)
            for t in texts.to_pylist()
        )
        ids = [
            np.array([*encoding.ids, self.end_id], TOKEN_ID_DTYPE)
            for encoding in encodings
        ]
        return np.concatenate(ids), lengths_to_offsets(
            [len(text_ids) for text_ids in ids]
        )

    def _encode_words(self, unique_words: pa.Array) -> list[bytes]:
        """Return each word's token ids, caching the first words seen (usually the common ones)."""
        words = unique_words.to_numpy(zero_copy_only=False)
        encoded_words = np.array(list(map(self._known_words.get, words)), object)
        cache_misses = np.flatnonzero(np.equal(encoded_words, None))
        encoded_words[cache_misses] = self._encode_new_words(
            words[cache_misses].tolist()
        )
        is_cacheable = (
            pc.binary_length(unique_words).to_numpy()[cache_misses]
            <= _MAX_CACHED_WORD_LENGTH
        )
        to_cache = cache_misses[is_cacheable][
            : _WORD_CACHE_SIZE - len(self._known_words)
        ]
        self._known_words.update(zip(words[to_cache], encoded_words[to_cache]))
        return encoded_words.tolist()

    def _encode_new_words(self, words: list[str]) -> np.ndarray:
        ids = array("I")
        for start in range(0, len(words), _WORDS_PER_CALL):
            text = _WORD_END.join(words[start : start + _WORDS_PER_CALL]) + _WORD_END
            ids.fromlist(
                self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                    0
                ].ids
            )
        ids = np.array(ids, TOKEN_ID_DTYPE)
        word_ends = np.flatnonzero(ids == self._tokenizer.token_to_id(_WORD_END))
        offsets = (
            lengths_to_offsets(np.diff(word_ends, prepend=-1) - 1)
            * TOKEN_ID_DTYPE.itemsize
        )
        return binary_array(np.delete(ids, word_ends), offsets).to_numpy(
            zero_copy_only=False
        )


def pack_documents(
    documents: DataFrame,
    encoder: DocumentEncoder,
    max_length: int = 2048,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Chunk documents with `split_into_chunks` and assign sequence ids with `bucket_by_length`."""
    chunks = split_into_chunks(documents, encoder, max_length, id_column, text_column)
    return bucket_by_length(chunks, seed, id_column)


def split_into_chunks(
    documents: DataFrame,
    encoder: DocumentEncoder,
    max_length: int = 2048,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Split each document into `max_length` chunks, and the remainder into decreasing powers of two.

    Returns one row per chunk with the id, `start` (token offset in the document), `length`,
    `doc_tokens`, `ids` as little-endian uint32 values, and their checksum `ids_crc32`. Null or empty
    text yields one chunk containing only the end id. Rows with null or duplicate ids are each
    chunked, and other columns are ignored.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two")
    chunk_sizes = max_length >> np.arange(max_length.bit_length())
    encoder_bc = documents.sparkSession.sparkContext.broadcast(encoder)

    def split_batch(batch: pa.RecordBatch) -> list:
        ids, offsets = encoder_bc.value.encode(batch["text"])
        doc_tokens = np.diff(offsets)
        counts = doc_tokens[:, None] // chunk_sizes
        counts[:, 1:] &= 1
        lengths = np.repeat(np.tile(chunk_sizes, len(batch)), counts.ravel())
        row_idx = np.repeat(np.arange(len(batch)), counts.sum(axis=1))
        bounds = lengths_to_offsets(lengths)
        chunks = binary_array(ids.view(np.uint8), bounds * TOKEN_ID_DTYPE.itemsize)
        return [
            batch["id"].take(row_idx),
            bounds[:-1] - offsets[row_idx],
            lengths,
            doc_tokens[row_idx],
            chunks,
        ]

    input_df = documents.select(
        F.col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    schema = f"id {column_type(input_df, 'id')}, start long, length long, doc_tokens long, ids binary"
    chunks = map_slices(input_df, split_batch, schema).withColumnRenamed(
        "id", id_column
    )
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


def bucket_by_length(
    chunks: DataFrame, seed: int = 0, id_column: str = "doc_id"
) -> DataFrame:
    """Bucket chunks by length and assign each its own sequence id, longest bucket first.

    Adds `sequence_id` and `bucket_position`, both contiguous from 0, and `offset`, the chunk's
    position in its sequence, which is always 0. The order within a bucket is pseudorandom and depends
    on `seed` and the chunks, not on partitioning. Each bucket is sharded by hash range and numbered
    from cumulative shard counts, so no task has to process a whole bucket. The table of shard counts
    has at most 2^16 rows per length.
    """
    spark = chunks.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shard_bits = min(num_partitions.bit_length() + 3, _MAX_SHARD_BITS)
    key_columns = (id_column, "start", "doc_tokens", "ids_crc32")
    sort_hash = F.xxhash64(F.lit(seed), *key_columns)
    sharded_chunks = materialize(chunks).select(
        F.struct("*").alias("piece"),
        "length",
        sort_hash.alias("draw"),
        F.shiftright(sort_hash, 64 - shard_bits).alias("shard"),
    )
    shards = sharded_chunks.groupBy("length", "shard").count().toArrow()
    shards = shards.sort_by([("length", "descending"), ("shard", "ascending")])
    offsets = lengths_to_offsets(shards["count"].to_numpy())[:-1]
    neg_lengths = -shards["length"].to_numpy()
    bucket_start = offsets[np.searchsorted(neg_lengths, neg_lengths)]
    shard_offsets = spark.createDataFrame(
        shards.append_column("first", [offsets]).append_column(
            "bucket_start", [bucket_start]
        )
    )

    tie_breakers = [F.col("piece")[name] for name in key_columns]
    shard_window = Window.partitionBy("length", "shard").orderBy("draw", *tie_breakers)
    return (
        sharded_chunks.withColumn("number", F.row_number().over(shard_window) - 1)
        .join(F.broadcast(shard_offsets), ["length", "shard"])
        .select(
            "piece.*",
            (F.col("first") + F.col("number")).alias("sequence_id"),
            F.lit(0).cast("long").alias("offset"),
            (F.col("first") + F.col("number") - F.col("bucket_start")).alias(
                "bucket_position"
            ),
        )
    )
