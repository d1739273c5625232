import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from daymark.llm.simhash import (
    drop_near_duplicate_texts,
    group_fingerprints,
    find_near_duplicate_texts,
    simhash,
)
from daymark.operators.frames import create_small_dataframe
from daymark.sources.storage import materialize
from tests.datasets import values
from tests.llm.samples import (
    documents,
    edge_case_rows,
    get_physical_plan,
    random_text,
    reference_components,
    split_words,
)


def reference_simhash(text: str | None, size: int = 3) -> int:
    words = split_words(text)
    starts = range(max(len(words) - size + 1, 1) if words else 0)
    hashes = np.uint64(
        [xxh64_intdigest(" ".join(words[i : i + size]), 42) for i in starts]
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def expected_components(fingerprints, max_distance: int = 3) -> dict:
    pairs = combinations(set(fingerprints), 2)
    edges = [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]
    return reference_components(fingerprints, edges)


def collect_components(spark, fingerprints: list[int], **options) -> dict[int, int]:
    signed = np.uint64(fingerprints).view(np.int64).tolist()
    df = create_small_dataframe(spark, enumerate(signed), "id long, fingerprint long")
    return dict(values(group_fingerprints(df, **options), "id", "component_id"))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    originals = [random_text(seed, 1500) for seed in range(1, 6)]
    variants = [text.upper() for text in originals] + [
        f"{text} the end" for text in originals
    ]
    return (
        edge_case_rows()
        + list(enumerate(variants + originals, start=100))
        + [(None, originals[0])]
    )


def test_near_duplicate_components_match_brute_force(spark, rows):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    roots = expected_components([fp for _, fp in fingerprints])

    def get_component_id(fp: int) -> int | None:
        ids = {
            doc_id for doc_id, other_fp in fingerprints if roots[other_fp] == roots[fp]
        }
        return min(ids - {None}, default=None)

    actual = Counter(values(find_near_duplicate_texts(documents(spark, rows))))
    assert actual == Counter(
        (key, f"{fp:016x}", get_component_id(fp)) for key, fp in fingerprints
    )
    assert len(set(roots.values())) < len(roots)


@pytest.mark.parametrize("size", [1, 5])
def test_custom_shingle_sizes_match_reference(spark, size):
    texts = ["", "one two", random_text(1, 5), random_text(2, 40)]
    actual = values(
        documents(spark, enumerate(texts)).select("doc_id", simhash("text", size))
    )
    assert [fp % 2**64 for _, fp in actual] == [
        reference_simhash(text, size) for text in texts
    ]


def test_single_shingle_simhash_matches_spark_xxhash64(spark):
    text = F.lit("just three words")
    assert spark.range(1).select(simhash(text) == F.xxhash64(text)).first()[0]


@pytest.mark.parametrize("max_distance", [0, 3, 4])
def test_links_exactly_the_pairs_within_max_hamming_distance(spark, max_distance):
    rng = random.Random(max_distance)
    fingerprints, expected = [], {}
    for left_id in range(0, 3000, 2):
        distance = rng.randint(max(max_distance - 1, 1), max_distance + 1)
        fp = rng.getrandbits(64)
        fingerprints += [
            fp,
            fp ^ sum(1 << bit for bit in rng.sample(range(64), distance)),
        ]
        expected |= {left_id: left_id, left_id + 1: left_id + (distance > max_distance)}
    assert (
        collect_components(spark, fingerprints, max_distance=max_distance) == expected
    )


def test_skewed_buckets_are_split_without_losing_edges(spark):
    rng = random.Random(5)
    high_bits = {
        sum(1 << bit for bit in rng.sample(range(32, 52), 6)) for _ in range(500)
    }
    fingerprints = [
        high | 12345 ^ rng.choice([0, 0, 1, 256]) for high in sorted(high_bits)
    ]
    roots = expected_components(fingerprints)
    assert 20 < len(set(roots.values())) < 400
    assert collect_components(spark, fingerprints, tile_rows=64) == {
        row_id: fingerprints.index(roots[fp]) for row_id, fp in enumerate(fingerprints)
    }


def test_deduplication_keeps_one_row_per_component_and_preserves_schema(spark, rows):
    fingerprints = {text: reference_simhash(text) for _, text in rows}
    roots = expected_components(fingerprints.values())
    expected = {}
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        expected.setdefault(roots[fingerprints[text]], (doc_id, text))
    input_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicate_texts(input_df)
    assert deduplicated_df.dtypes == input_df.dtypes
    assert Counter(values(deduplicated_df, "doc_id", "text")) == Counter(
        expected.values()
    )


def test_heavily_duplicated_text_forms_one_component(spark, any_grouping):
    rows = [(key, random_text(key if key % 3 else 0, 50)) for key in range(90)]
    actual = values(
        find_near_duplicate_texts(documents(spark, rows)), "doc_id", "component_id"
    )
    assert actual == [(key, key if key % 3 else 0) for key in range(90)]


def test_deduplication_shuffles_texts_once(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    input_df = materialize(documents(spark, [(1, "one text"), (2, "another text")]))
    plan = get_physical_plan(drop_near_duplicate_texts(input_df))
    assert plan[: plan.index("FileScan parquet [doc_id")].count("Exchange") == 1


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_texts(documents(spark, [])).collect() == []
    assert drop_near_duplicate_texts(documents(spark, [])).collect() == []
