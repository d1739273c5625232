"""USD cross rates for currencies that the feed quotes only against other currencies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymark.models.fx import PRICE_CURRENCY
from daymark.operators.frames import union_all
from daymark.sources.storage import materialize


def _conversion_edges(fx_feed: DataFrame) -> DataFrame:
    """Build daily conversion edges in both directions, preferring quoted over inverted rates."""
    base = F.col("base_currency_id")
    quote = F.col("quote_currency_id")
    value = F.col("value")
    quotes = (
        fx_feed.where(F.col("date").isNotNull() & (base != quote))
        .where((value > 0) & (value < float("inf")))
        .groupBy("date", base, quote)
        .agg(F.max(value).alias("value"))
    )
    quoted_edges = quotes.select("date", base, quote, value, F.lit(True))
    inverted_edges = quotes.select("date", quote, base, 1 / value, F.lit(False))
    return (
        quoted_edges.union(inverted_edges)
        .toDF("rate_date", "currency", "target", "step", "is_quoted")
        .groupBy("rate_date", "currency", "target")
        .agg(F.max_by("step", "is_quoted").alias("step"))
    )


def fx_cross_rates(fx_feed: DataFrame) -> DataFrame:
    """Compute the daily USD rate of every reachable currency along the shortest route.

    Runs a breadth-first search over all dates at once, with one join per hop. Ties are broken
    lexicographically, keeping one route per currency to avoid a combinatorial explosion.
    """
    edges = materialize(_conversion_edges(fx_feed))
    node_key = ["rate_date", "currency"]
    frontier = (
        edges.where(F.col("currency") == PRICE_CURRENCY)
        .select(*node_key)
        .distinct()
        .withColumns({"route": F.array("currency"), "usd_rate": F.lit(1.0)})
    )
    visited_levels = [frontier]
    while True:
        route = F.array_append("route", F.col("target")).alias("route")
        rate = (F.col("usd_rate") * F.col("step")).alias("usd_rate")
        # Edges are bidirectional, so only the last two levels can contain visited neighbours.
        frontier = materialize(
            frontier.join(edges, node_key)
            .groupBy("rate_date", F.col("target").alias("currency"))
            .agg(F.min(F.struct(route, rate)).alias("best"))
            .join(union_all(visited_levels[-2:]).select(*node_key), node_key, "anti")
            .select(*node_key, "best.*")
        )
        if frontier.isEmpty():
            break
        visited_levels.append(frontier)
    return (
        union_all(visited_levels)
        .where(F.col("currency") != PRICE_CURRENCY)
        .select(*node_key, (F.size("route") - 1).alias("hops"), "route", "usd_rate")
    )
