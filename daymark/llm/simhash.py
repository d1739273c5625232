"""Near-duplicate text detection with SimHash, using covering-code anchor points as join keys.

Every bit string is within the covering radius of some anchor, called its home anchor. Any string
within a threshold of it is then within radius + threshold of that anchor. It is therefore enough to
replicate each fingerprint to all anchors in that range and compare per anchor (Afrati et al., 2012).

Covering all 64 bits would need about ten thousand replicas per fingerprint. However, fingerprints
at Hamming distance d differ by at most d // 2 bits in one of their halves, so each half is covered
separately. The anchors are the 2^26 codewords of the length-31 Hamming code, with covering radius 1.
For d = 3 this gives 31 replicas on average, and about one pair in a million is compared.
"""

import json
import math
from functools import reduce
from itertools import combinations, pairwise
from operator import xor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from daymark.llm import tasks
from daymark.llm.arrays import (
    list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    split_words,
)
from daymark.llm.components import EDGE_SCHEMA, UnionFind, connected_components
from daymark.llm.skew import skew_join
from daymark.session import ship_library
from daymark.sources.storage import materialize

_HASH_SEED = 42
_CODE_LENGTH = 31
_COVERING_RADIUS = 1
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
_REPLICAS_PER_GROUP = 1 << 16
_PAIRS_PER_BATCH = 1 << 20


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of each text as a long.

    A bit is set if it is set in more than half of the XXH64 shingle hashes, counting duplicates.
    Texts are split on ASCII whitespace and A-Z is lowercased. A text shorter than `shingle_words`
    is treated as one shingle. Null texts and texts with no words have a fingerprint of zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return tasks.apply_text_udf(
        lambda texts: _compute_fingerprints(texts, shingle_words), "long", text
    )


def find_near_duplicate_texts(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group texts into connected components, linking fingerprints within `max_distance` bits.

    Returns one row per input row: the id, `fingerprint` as 16 hex digits, and `component_id`, the
    minimum id in the component. Null and empty texts have a fingerprint of zero and are matched
    normally. Each row is grouped by its own text, even if its id is duplicated or null. A component
    with only null ids has a null `component_id`. Other columns are ignored.
    """
    fingerprints = _fingerprint_documents(
        documents, F.col(id_column), text_column, shingle_words
    )
    components = group_fingerprints(fingerprints, max_distance).drop("id")
    return skew_join(fingerprints, components, "fingerprint").select(
        F.col("id").alias(id_column),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicate_texts(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate to one row per `find_near_duplicate_texts` component, preserving all columns.

    Keeps the row with the smallest id (nulls last), breaking ties by hashes of the row's values.
    The texts are shuffled once.
    """
    key = F.struct(
        F.isnull(id_column).alias("lacks_id"),
        F.col(id_column).alias("id"),
        F.xxhash64(text_column).alias("text_hash"),
    )
    fingerprints = _fingerprint_documents(documents, key, text_column, shingle_words)
    representatives = group_fingerprints(fingerprints, max_distance).where(
        F.col("id") == F.col("component_id")
    )
    row_struct = F.struct("*").alias("row")
    dedup_window = Window.partitionBy("id").orderBy(
        F.xxhash64(F.col("row").cast("string"))
    )
    # The window and the join share a shuffle only if the key exactly matches its materialized type.
    return (
        documents.select(
            key.cast(representatives.schema["id"].dataType).alias("id"), row_struct
        )
        .withColumn("repeat", F.row_number().over(dedup_window))
        .where(F.col("repeat") == 1)
        .join(representatives.select("id"), "id")
        .select("row.*")
    )


def group_fingerprints(
    rows: DataFrame, max_distance: int = 3, tile_rows: int = 4096
) -> DataFrame:
    """Return each distinct `fingerprint` with its minimum `id` and its `component_id`.

    `component_id` is the minimum id in the connected component. Fingerprints are deduplicated
    first. Anchors with many more than `tile_rows` fingerprints are split into tiles, and each task
    emits a spanning forest instead of all matching pairs.
    """
    if not 0 <= max_distance <= 7:
        raise ValueError("max_distance must be between 0 and 7")
    distinct = materialize(rows.groupBy("fingerprint").agg(F.min("id").alias("id")))
    roots = connected_components(
        _build_edges(distinct.select("fingerprint"), max_distance, tile_rows)
    )
    with_roots = materialize(
        distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
            "fingerprint", "id", F.coalesce("root", "fingerprint").alias("root")
        )
    )
    component_ids = with_roots.groupBy("root").agg(F.min("id").alias("component_id"))
    return skew_join(with_roots, component_ids, "root").drop("root")


def _fingerprint_documents(
    documents: DataFrame, key: Column, text_column: str, shingle_words: int
) -> DataFrame:
    fingerprint = simhash(text_column, shingle_words).alias("fingerprint")
    return materialize(documents.select(key.alias("id"), fingerprint))


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words, offsets = split_words(pc.ascii_lower(texts))
    joined = pc.binary_join(list_array(words.cast(pa.binary()), [0, len(words)]), b" ")[
        0
    ].as_py()
    word_starts = lengths_to_offsets(pc.binary_length(words).to_numpy() + 1)
    word_counts = np.diff(offsets)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    first_words, row_indices = concat_ranges(
        offsets[:-1], shingle_counts
    ), offsets_to_row_indices(lengths_to_offsets(shingle_counts))
    starts = word_starts[first_words]
    ends = (
        word_starts[first_words + np.minimum(word_counts, shingle_words)[row_indices]]
        - 1
    )
    hashes = np.fromiter(
        (
            xxh64_intdigest(joined[start:end], _HASH_SEED)
            for start, end in zip(starts.data, ends.data)
        ),
        "<u8",
        len(starts),
    )
    row_indices <<= 8
    bit_counts = [
        np.bincount(row_indices + byte, minlength=len(texts) << 8).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(np.packbits(bits, axis=1, bitorder="little").view("<i8").ravel())


def _split_into_halves(fingerprints: DataFrame) -> DataFrame:
    """Explode each fingerprint into two `half` rows: 31 data bits plus a top bit marking the half."""
    low = F.col("fingerprint").bitwiseAND((1 << _CODE_LENGTH) - 1)
    high = F.shiftrightunsigned("fingerprint", 32).bitwiseOR(1 << _CODE_LENGTH)
    return fingerprints.withColumn("half", F.explode(F.array(low, high)))


def _replicate_to_anchors(halves: DataFrame, threshold: int) -> DataFrame:
    """Replicate each row to every `anchor` within the covering radius plus `threshold` of its half.

    A word's syndrome is the XOR of the 1-based positions of its set bits, and is zero for anchors.
    XORing a word with a mask therefore yields an anchor if the mask has the same syndrome.
    """
    positions = range(1, _CODE_LENGTH + 1)
    flip_masks = [[] for _ in range(_CODE_LENGTH + 1)]
    for distance in range(_COVERING_RADIUS + threshold + 1):
        for flipped in combinations(positions, distance):
            flip_masks[reduce(xor, flipped, 0)].append(
                sum(1 << pos - 1 for pos in flipped)
            )
    parity_masks = {
        bit: sum(1 << pos - 1 for pos in positions if pos & bit)
        for bit in (1, 2, 4, 8, 16)
    }
    half = F.col("half")
    syndrome = sum(
        F.bit_count(half.bitwiseAND(mask)) % 2 * bit
        for bit, mask in parity_masks.items()
    )
    masks_by_syndrome = F.from_json(F.lit(json.dumps(flip_masks)), "array<array<long>>")
    return halves.withColumn(
        "flip", F.explode(masks_by_syndrome[syndrome])
    ).withColumns(
        {
            "anchor": half.bitwiseXOR(F.col("flip")),
            "is_home": F.bit_count("flip") <= _COVERING_RADIUS,
        }
    )


def _find_hot_anchors(halves: DataFrame, threshold: int, tile_rows: int) -> DataFrame:
    """Return skewed anchors with the number of splits needed for their home rows and for all rows.

    Only high-frequency halves are counted. The rest contribute a bounded number of rows, because
    each anchor has a fixed number of halves in range.
    """
    frequent_halves = (
        halves.groupBy("half").count().where(F.col("count") > tile_rows // 128)
    )
    return (
        _replicate_to_anchors(frequent_halves, threshold)
        .groupBy("anchor")
        .agg(
            F.ceil(F.sum(F.when(F.col("is_home"), F.col("count"))) / tile_rows).alias(
                "home_parts"
            ),
            F.ceil(F.sum("count") / tile_rows).alias("parts"),
        )
        .where(F.col("parts") > 1)
    )


def _build_edges(
    fingerprints: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Build edges with the same connected components as all pairs within `max_distance` bits."""
    spark = fingerprints.sparkSession
    threshold = max_distance // 2
    halves = _split_into_halves(fingerprints)
    hot_anchors = materialize(_find_hot_anchors(halves, threshold, tile_rows))
    replicas = (
        _replicate_to_anchors(halves, threshold)
        .join(hot_anchors, "anchor", "left")
        .fillna(1)
    )

    # An anchor's tiles form a grid. Each replica is a candidate in one column; home replicas also probe one row.
    parts = F.col("parts")
    home_parts = F.col("home_parts")
    salt = F.xxhash64("fingerprint")
    tile_row = F.pmod(salt, home_parts)
    tile_col = F.pmod(F.shiftright(salt, 32), parts)
    column_tiles = F.sequence(tile_col, tile_col + parts * (home_parts - 1), parts)
    row_and_column_tiles = F.array_union(
        column_tiles, F.sequence(tile_row * parts, (tile_row + 1) * parts - 1)
    )
    tile = F.col("tile")

    distances = range(_COVERING_RADIUS + threshold + 1)
    replication_factor = (
        2 * sum(math.comb(_CODE_LENGTH, d) for d in distances) / (_CODE_LENGTH + 1)
    )
    num_groups = math.ceil(
        fingerprints.count() * replication_factor / _REPLICAS_PER_GROUP
    )
    num_groups = max(
        num_groups, 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    ship_library(spark)
    return (
        replicas.withColumn(
            "tile",
            F.explode(
                F.when(F.col("is_home"), row_and_column_tiles).otherwise(column_tiles)
            ),
        )
        .select(
            F.pmod(F.hash("anchor", "tile"), F.lit(num_groups)).alias("group"),
            (F.shiftleft(tile, 32) + F.col("anchor")).alias("place"),
            "fingerprint",
            (F.col("is_home") & (tile - tile % parts == tile_row * parts)).alias(
                "is_home"
            ),
            (tile % parts == tile_col).alias("is_visitor"),
        )
        .groupBy("group")
        .applyInArrow(
            lambda group: _compare_per_anchor(group, max_distance), EDGE_SCHEMA
        )
    )


def _compare_per_anchor(replicas: pa.Table, max_distance: int) -> pa.Table:
    """Compare each home fingerprint with the candidates in its anchor tile, vectorized over tiles."""
    probes = replicas.filter(replicas["is_home"])
    candidates = replicas.filter(replicas["is_visitor"])
    candidates = candidates.filter(
        pc.is_in(candidates["place"], probes["place"])
    ).sort_by("place")
    probe_hashes = probes["fingerprint"].to_numpy()
    candidate_hashes = candidates["fingerprint"].to_numpy()
    starts = np.searchsorted(candidates["place"], probes["place"], "left")
    counts = np.searchsorted(candidates["place"], probes["place"], "right") - starts

    nodes, node_indices = np.unique(
        np.append(probe_hashes, candidate_hashes), return_inverse=True
    )
    union_find = UnionFind(len(nodes))
    batch_bounds = np.flatnonzero(np.diff(np.cumsum(counts) // _PAIRS_PER_BATCH)) + 1
    for low, high in pairwise([0, *batch_bounds, len(counts)]):
        left = np.repeat(np.arange(low, high), counts[low:high])
        right = concat_ranges(starts[low:high], counts[low:high])
        distance = np.bitwise_count(
            (probe_hashes[left] ^ candidate_hashes[right]).view(np.uint64)
        )
        matches = np.flatnonzero(distance <= max_distance)
        union_find.join(
            node_indices[left[matches]],
            node_indices[len(probe_hashes) + right[matches]],
        )
    return union_find.links(nodes)
