"""Document-level statistics for distinguishing prose from boilerplate, spam and repetitive text."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from daymark.llm.arrays import (
    flatten_bytes,
    flatten_lists,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    split_words,
)

_BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase,
    "digit": string.digits,
    "space": " \t",
    "line_break": "\n",
    "punctuation": ".,;:'\"-()",
    "exclamation": "!?",
    "symbol": "#$%&*+/<=>@[\\]^_`{|}~",
}
_CLASSES = {
    ord(c): class_id
    for class_id, chars in enumerate(_BYTE_CLASSES.values())
    for c in chars
}
_BYTE_TO_CLASS = bytes(_CLASSES.get(byte, len(_BYTE_CLASSES)) for byte in range(256))

STATISTICS = (
    *(f"{name}_share" for name in _BYTE_CLASSES),
    "plain_letter_share",
    "words",
    "mean_word_bytes",
    "word_bytes_spread",
    "short_word_share",
    "long_word_share",
    "stutter_share",
    "repeated_word_share",
    "repeated_pair_share",
    "repeated_phrase_share",
    "words_per_line",
    "repeated_line_share",
    "sentence_line_share",
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of `STATISTICS` per text. Empty texts produce all zeros."""
    words, offsets = split_words(texts)
    columns = [*_byte_class_ratios(texts), *_word_statistics(words, offsets)]
    return np.column_stack([*columns, *_line_statistics(texts, np.diff(offsets))])


def _row_means(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return row_sums(values, offsets) / np.maximum(np.diff(offsets), 1)


def _byte_class_ratios(texts: pa.Array) -> np.ndarray:
    data, offsets = flatten_bytes(texts)
    lengths = np.diff(offsets)
    num_classes = len(_BYTE_CLASSES) + 1
    bin_indices = np.repeat(np.arange(len(texts)) * num_classes, lengths)
    bin_indices += np.frombuffer(data.tobytes().translate(_BYTE_TO_CLASS), np.uint8)
    counts = np.bincount(bin_indices, minlength=len(texts) * num_classes).reshape(
        -1, num_classes
    )
    return counts.T / np.maximum(lengths, 1)


def _first_occurrence_indices(values: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Return the index of each value's first occurrence within its own text."""
    row_indices = offsets_to_row_indices(offsets)
    positions = np.arange(len(values))
    keys = np.sort(
        values.dictionary_encode().indices.to_numpy().astype(np.int64) << 32 | positions
    )
    order = keys & 0xFFFFFFFF
    is_first = np.diff(keys - order + row_indices[order], prepend=-1) != 0
    positions[order] = order[is_first][np.cumsum(is_first) - 1]
    return positions - offsets[row_indices]


def _repeated_ngram_ratio(
    token_ids: np.ndarray, offsets: np.ndarray, n: int
) -> np.ndarray:
    """Return the fraction of each text's n-grams that repeat an earlier one, using 40-bit hashes."""
    count = max(len(token_ids) - n + 1, 0)
    row_indices = offsets_to_row_indices(offsets).view(np.uint64)
    hashes = np.zeros(count, np.uint64)
    for i in range(n):
        hashes = (
            hashes ^ hashes >> 29 ^ token_ids[i : i + count].view(np.uint64)
        ) * _HASH_MULTIPLIER
    keys = np.sort(
        (row_indices[:count] << 40 | hashes >> 24)[
            row_indices[:count] == row_indices[n - 1 :]
        ]
    )
    duplicate_row_indices = (keys[1:][keys[1:] == keys[:-1]] >> 40).view(np.int64)
    ngram_counts = np.maximum(np.diff(offsets) - n + 1, 1)
    return (
        np.bincount(duplicate_row_indices, minlength=len(ngram_counts)) / ngram_counts
    )


def _word_statistics(words: pa.Array, offsets: np.ndarray) -> list[np.ndarray]:
    lengths = pc.binary_length(words).to_numpy().astype(np.int64)
    mean_length = _row_means(lengths, offsets)
    token_ids = _first_occurrence_indices(words, offsets)
    repeats_previous = np.diff(token_ids, prepend=-1) == 0
    repeats_previous[offsets[offsets < len(words)]] = False
    return [
        np.diff(offsets),
        mean_length,
        np.sqrt(np.maximum(_row_means(lengths**2, offsets) - mean_length**2, 0)),
        _row_means(lengths <= 3, offsets),
        _row_means(lengths >= 15, offsets),
        _row_means(repeats_previous, offsets),
        *(_repeated_ngram_ratio(token_ids, offsets, n) for n in (1, 2, 5)),
    ]


def _line_statistics(texts: pa.Array, word_counts: np.ndarray) -> list[np.ndarray]:
    """Compute statistics over each text's non-blank lines."""
    lines, offsets = flatten_lists(pc.split_pattern(texts, "\n"))
    lines = pc.ascii_trim_whitespace(lines)
    is_non_blank = pc.binary_length(lines).to_numpy() > 0
    lines = lines.filter(is_non_blank)
    offsets = lengths_to_offsets(row_sums(is_non_blank, offsets))
    data, line_offsets = flatten_bytes(lines)
    return [
        word_counts / np.maximum(np.diff(offsets), 1),
        _repeated_ngram_ratio(_first_occurrence_indices(lines, offsets), offsets, 1),
        _row_means(np.isin(data[line_offsets[1:] - 1], list(b'.!?"')), offsets),
    ]
