"""Compression-based language identification.

Each language has a Zstandard raw-content dictionary of its typical words. A text is compressed with
every dictionary, and the language with the smallest compressed size is predicted.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daymark.llm import tasks
from daymark.llm.arrays import binary_array, flatten_bytes
from daymark.operators.frames import create_small_dataframe
from daymark.sources.storage import materialize

UNDETERMINED = "und"

_MAX_LANGUAGES = 1000
_MAX_WORD_LENGTH = 24
# Exclude a word from a language's dictionary if it is over this many times as frequent in another.
_FOREIGN_RATIO = 4
# Long blocks mostly compress against their own content, so sizes converge across languages.
_BLOCK_BYTES = 2048
# Minimum relative and absolute (byte) margins required to accept the fast pass's prediction.
_CLEAR_MARGIN, _CLEAR_BYTES = 0.05, 16

_SPACE = 0x20
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalpha() else _SPACE for b in range(256))


@dataclass(frozen=True)
class LanguageIdentifier:
    """A classifier with one dictionary per language, ordered by descending training row count."""

    dictionaries: dict[str, bytes]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        text_column: str = "text",
        language_column: str = "lang",
        sample_rows: int = 2000,
        dictionary_bytes: int = 128 << 10,
    ) -> "LanguageIdentifier":
        """Train on a hash-based sample of about `sample_rows` full texts per language.

        Each dictionary contains its language's top words by document frequency, up to
        `dictionary_bytes`. Words that are far more frequent in another language, such as those from
        quotations or mislabelled rows, are excluded. Rows without a label or without words add no
        entries, and texts are deduplicated. Only the dictionaries are collected to the driver.
        """
        labelled_df = documents.select(
            F.col(language_column).cast("string").alias("lang"),
            F.col(text_column).alias("text"),
        ).where(F.col("lang").isNotNull())
        lang_counts = (
            labelled_df.groupBy("lang").count().limit(_MAX_LANGUAGES + 1).collect()
        )
        if len(lang_counts) > _MAX_LANGUAGES:
            raise ValueError(
                f"{language_column} has over {_MAX_LANGUAGES} distinct values"
            )
        rates = [
            (language, sample_rows / row_count) for language, row_count in lang_counts
        ]
        rates = create_small_dataframe(
            documents.sparkSession, rates, "lang string, rate double"
        )
        sample_df = (
            labelled_df.join(F.broadcast(rates), "lang")
            .where(F.shiftrightunsigned(F.xxhash64("text"), 11) / 2**53 < F.col("rate"))
            .select("lang", "text")
            .distinct()
        )
        contents = dict(
            _build_dictionaries(materialize(sample_df), dictionary_bytes).collect()
        )
        lang_counts.sort(key=lambda row: (-row["count"], row.lang))
        return cls(
            {
                lang: contents[lang].encode()
                for lang, _ in lang_counts
                if lang in contents
            }
        )

    def identify(self, text: Column | str = "text", min_margin: float = 0.01) -> Column:
        """Classify each full text, returning a struct of `lang_pred`, `score` and `rejected`.

        `score` is the margin: the fraction of bytes the best dictionary saves relative to the
        second best, or to using no dictionary if there is only one. A text is rejected if its margin
        is below `min_margin`, but `lang_pred` still holds the top prediction. Ties go to the
        language with more training rows. Null texts and texts without letters are labelled `und`
        and rejected with score 0, as are all texts if the model has no dictionaries.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        return tasks.apply_text_udf(
            lambda texts: broadcast_model.value._identify(texts, min_margin),
            "struct<lang_pred: string, score: double, rejected: boolean>",
            text,
        )

    def _identify(self, texts: pa.Array, min_margin: float) -> pa.Array:
        languages = pa.array([*self.dictionaries, UNDETERMINED])
        predictions = np.full(len(texts), len(languages) - 1)
        margins = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        is_scorable = has_letter & bool(self.dictionaries)
        words = _normalize_words(texts)
        rows = np.flatnonzero(is_scorable)
        for scorer in self._scales:
            if not len(rows):
                break
            sizes = scorer.sizes(words.take(rows).to_pylist())
            predictions[rows] = sizes[: len(self.dictionaries)].argmin(axis=0)
            second_best = np.partition(sizes, 1, axis=0)[1]
            savings = second_best - sizes[predictions[rows], np.arange(len(rows))]
            margins[rows] = savings / second_best
            rows = rows[
                (margins[rows] < max(_CLEAR_MARGIN, min_margin))
                | (savings < _CLEAR_BYTES)
            ]
        fields = [
            languages.take(predictions),
            margins,
            ~is_scorable | (margins < min_margin),
        ]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score", "rejected"])

    @cached_property
    def _scales(self) -> tuple["_Scale", "_Scale"]:
        """A fast first-pass scorer and a more precise fallback for ambiguous texts."""
        contents = [*self.dictionaries.values(), *[b""] * (len(self.dictionaries) == 1)]
        return _Scale(contents, level=5, magnified=False), _Scale(
            contents, 16, magnified=True
        )


class _Scale:
    """Measures the compressed size of texts under several dictionaries.

    Encoding a match costs about three bytes, so very short texts compress to the same size with
    every dictionary. When `magnified` is set, each byte of the texts and dictionaries is expanded
    to three bytes, so that even the shortest match reduces the size.
    """

    def __init__(self, contents: list[bytes], level: int, magnified: bool):
        self._magnified = magnified
        self._compressors = [
            _create_compressor(self._spell(content), level) for content in contents
        ]

    def _spell(self, text: bytes) -> bytes:
        if not self._magnified:
            return text
        return (
            np.frombuffer(text, np.uint8)[:, None] + np.uint8([0, 85, 170])
        ).tobytes()

    def sizes(self, texts: list[bytes]) -> np.ndarray:
        """Return compressed sizes in bytes, summed over blocks, with shape (dictionaries, texts)."""
        offsets = [range(0, len(text), _BLOCK_BYTES) for text in texts]
        blocks = [
            text[i : i + _BLOCK_BYTES]
            for text, starts in zip(texts, offsets)
            for i in starts
        ]
        blocks = list(map(self._spell, blocks))
        text_idx = np.repeat(np.arange(len(texts)), [len(starts) for starts in offsets])
        sizes = (
            [len(codec.compress(block)) for block in blocks]
            for codec in self._compressors
        )
        return np.array(
            [np.bincount(text_idx, block_sizes, len(texts)) for block_sizes in sizes]
        )


def _create_compressor(content: bytes, level: int) -> zstandard.ZstdCompressor:
    """Create a dictionary compressor with minimal frame overhead."""
    parameters = zstandard.ZstdCompressionParameters.from_level(
        level,
        source_size=_BLOCK_BYTES,
        dict_size=len(content),
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _normalize_words(texts: pa.Array) -> pa.Array:
    """Return lowercased, space-padded bytes, collapsing runs of ASCII non-letters to one space."""
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(" ", pc.utf8_lower(texts), " ", "")
    )
    data = np.frombuffer(data.tobytes().translate(_WORD_BYTES), np.uint8)
    is_repeated_space = (data == _SPACE) & (np.roll(data, 1) == _SPACE)
    is_repeated_space[offsets[:-1]] = False
    offset_shifts = np.searchsorted(np.flatnonzero(is_repeated_space), offsets)
    return binary_array(data[~is_repeated_space], offsets - offset_shifts)


def _build_dictionaries(sample_df: DataFrame, dictionary_bytes: int) -> DataFrame:
    """Build a dictionary per language, most frequent words last, where matches are cheapest."""
    normalized = tasks.apply_text_udf(
        lambda texts: _normalize_words(texts).cast(pa.string()), "string", "text"
    )
    # Writing systems without spaces produce long runs of letters, so split those into chunks.
    words = F.regexp_extract_all(normalized, F.lit(f"[^ ]{{1,{_MAX_WORD_LENGTH}}}"), 0)
    text_counts_df = sample_df.groupBy("lang").agg(F.count("*").alias("texts"))
    # Subtract one so that a single text, possibly the only one with some incorrect label, cannot
    # exclude a word from another language's dictionary.
    discounted_rate = (F.col("count") - 1) / F.col("texts")
    rank_window = Window.partitionBy("lang").orderBy(
        F.desc("count"), F.xxhash64("word"), "word"
    )
    ranked_words = F.sort_array(F.collect_list(F.struct("filled", "word")), asc=False)
    return (
        sample_df.select("lang", F.explode(F.array_distinct(words)).alias("word"))
        .groupBy("lang", "word")
        .count()
        .join(F.broadcast(text_counts_df), "lang")
        .withColumn("top_rate", F.max(discounted_rate).over(Window.partitionBy("word")))
        .where(F.col("count") / F.col("texts") * _FOREIGN_RATIO >= F.col("top_rate"))
        .withColumn("filled", F.sum(F.octet_length("word") + 1).over(rank_window))
        .where(F.col("filled") < dictionary_bytes)
        .groupBy("lang")
        .agg(F.concat(F.lit(" "), F.array_join(ranked_words["word"], " "), F.lit(" ")))
    )
