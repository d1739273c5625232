"""Separate rows with unique keys so they skip the sort and shuffle that only duplicates need."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymark.sources.storage import materialize

# The Bloom filter is stored as a table of pages of 64-bit words. Its bit array is capped at 32 MB.
_WORDS_PER_PAGE = 16
_KEYS_PER_PAGE = 64
_MAX_PAGES = 2**18


def split_by_key_uniqueness(
    df: DataFrame, *keys: Column | str, max_pages: int = _MAX_PAGES
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows with a guaranteed unique key and possible duplicates.

    Only key hashes are shuffled, and duplicate hashes go into a broadcast Bloom filter. False
    positives put a few unique rows among the possible duplicates, more as the filter saturates,
    but there are no false negatives. Null keys compare equal.
    `df` is scanned three times, so it should be read directly from storage.
    """
    hashed_df = df.withColumn("_hash", F.shiftrightunsigned(F.xxhash64(*keys), 24))
    counts_df = hashed_df.groupBy("_hash").count()
    duplicate_hashes_df = materialize(
        counts_df.where(F.col("count") > 1).select("_hash")
    )
    num_pages = min(duplicate_hashes_df.count() // _KEYS_PER_PAGE + 1, max_pages)

    mask = F.expr(
        "shiftleft(1L, int(_hash % 64)) | shiftleft(1L, int(shiftright(_hash, 6) % 64))"
    )
    word_index = (F.shiftright("_hash", 12) % _WORDS_PER_PAGE).cast("int")
    page = F.shiftright("_hash", 16) % num_pages
    words = [
        F.bit_or(F.when(word_index == i, mask).otherwise(0))
        for i in range(_WORDS_PER_PAGE)
    ]
    bloom_df = duplicate_hashes_df.groupBy(page.alias("_page")).agg(
        F.array(*words).alias("_words")
    )

    probed_df = hashed_df.join(F.broadcast(bloom_df), page == F.col("_page"), "left")
    in_filter = F.col("_words")[word_index].bitwiseAND(mask).eqNullSafe(mask)
    return tuple(
        probed_df.where(cond).drop("_hash", "_page", "_words")
        for cond in (~in_filter, in_filter)
    )
