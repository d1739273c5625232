"""Salted lookup joins for skewed keys, such as the hash of a heavily duplicated text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymark.operators.ordered import find_hot_keys


def skew_join(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join to a lookup table with one row per key, salting hot keys to avoid skew.

    A key is hot if it has more rows than the average shuffle partition, so there are fewer hot keys
    than partitions and they can be broadcast. Their rows are salted across all partitions, and only
    their lookup rows are replicated. `df` is scanned more than once and should be materialized.
    """
    key_hash = F.xxhash64(key)
    hot_keys = find_hot_keys(df.select(key_hash.alias("_hot")), ["_hot"])
    if hot_keys is None:
        return df.join(lookup, key, how)

    def flag_hot_keys(side: DataFrame) -> DataFrame:
        return side.join(F.broadcast(hot_keys), key_hash == F.col("_hot"), "left")

    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = F.when(F.isnull("_hot"), 1).otherwise(num_partitions)
    salted = flag_hot_keys(df).withColumn(
        "_part", F.pmod(F.hash(*df.columns), num_salts)
    )
    replicated = flag_hot_keys(lookup).withColumn(
        "_part", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted.drop("_hot")
        .join(replicated.drop("_hot"), [key, "_part"], how)
        .drop("_part")
    )
