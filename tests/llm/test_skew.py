from pyspark.sql import functions as F

from daymark.llm.skew import skew_join
from daymark.operators.ordered import HOT_GROUP_MIN_ROWS
from tests.datasets import values


def test_skew_join_balances_partitions_and_matches_regular_join(spark, set_conf):
    set_conf(HOT_GROUP_MIN_ROWS, "100")
    set_conf("spark.sql.shuffle.partitions", "32")
    set_conf("spark.sql.adaptive.enabled", "false")
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    join_key = F.expr("CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END").alias("key")
    skewed_df = spark.range(9000).select("id", join_key)
    lookup_df = spark.range(5000).selectExpr("id AS key", "-id AS value")
    joined_df = skew_join(skewed_df, lookup_df, "key", "left")
    assert values(joined_df) == values(skewed_df.join(lookup_df, "key", "left"))
    assert max(values(joined_df.groupBy(F.spark_partition_id()).count(), "count")) < (
        900,
    )
