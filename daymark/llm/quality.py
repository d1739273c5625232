"""Document quality classification with gradient-boosted trees over text statistics."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymark.llm import tasks
from daymark.llm.arrays import list_array
from daymark.llm.boosting import BoostedTrees, BoostingSettings
from daymark.llm.text_statistics import STATISTICS, text_statistics


@dataclass(frozen=True)
class QualityClassifier:
    trees: BoostedTrees

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
        label_column: str = "quality",
        sample_rows: int = 50_000,
        settings: BoostingSettings = BoostingSettings(),
    ) -> "QualityClassifier":
        """Train on at most `sample_rows` labelled documents, sampled by id hash.

        `labels` has the id and a label: 1 or true for high quality, 0 or false for low quality.
        Rows with a null id or label, and labels with no matching document, are ignored. Examples
        are deduplicated by id: multiple labels are averaged, and only one text is used. With no
        training examples, every text scores 0.5. Text is never shuffled: the sampled ids are
        broadcast, and only their text statistics are collected.
        """
        texts = documents.select(
            F.col(id_column).alias("id"), F.col(text_column).alias("text")
        )
        labelled = (
            labels.select(
                F.col(id_column).alias("id"), F.col(label_column).alias("label")
            )
            .dropna()
            .groupBy("id")
            .agg(F.avg(F.col("label").cast("double")).alias("label"))
            .join(texts.select("id").distinct(), "id")
        )
        # Prefilter so the single task applying the limit doesn't get a full sample from each partition.
        hash_fraction = F.shiftrightunsigned(F.xxhash64("id"), 11) / 2**53
        candidates = labelled.where(
            hash_fraction * labelled.count() < 2 * sample_rows + 100
        )
        sample = candidates.orderBy(hash_fraction, "id").limit(sample_rows)
        statistics = tasks.apply_text_udf(_statistics_as_lists, "array<double>", "text")
        examples = (
            texts.join(F.broadcast(sample), "id")
            .select("id", "label", statistics.alias("statistics"))
            .groupBy("id", "label")
            .agg(F.min("statistics").alias("statistics"))
            .toArrow()
        )
        features = examples["statistics"].combine_chunks().flatten().to_numpy()
        features = features.reshape(-1, len(STATISTICS))
        targets = examples["label"].to_numpy()
        # Floating-point sums are order-dependent, so sort to keep the model independent of partitioning.
        order = np.lexsort([targets, *features.T])
        return cls(BoostedTrees.fit(features[order], targets[order], settings))

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the full text is high quality. Null text is scored as empty."""
        trees = self.trees
        return tasks.apply_text_udf(
            lambda texts: pa.array(trees.predict(text_statistics(texts))),
            "double",
            text,
        )


def _statistics_as_lists(texts: pa.Array) -> pa.Array:
    return list_array(
        text_statistics(texts).ravel(), np.arange(len(texts) + 1) * len(STATISTICS)
    )
