"""URL allowlist and blocklist filtering by host and path, using only built-in Spark functions.

Each URL is exploded into every combination of host suffix and path prefix that could match a rule.
This turns matching into an equi-join, which scales to any number of rules.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

RULES_SCHEMA = "host string, path string, verdict string"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BYTES_PER_RULE = 128


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default_verdict: str = "allow",
    id_column: str = "page_id",
    url_column: str = "url",
    prefix_bits: int = 32,
    broadcast_bytes: int = 64 << 20,
    salts: int = 64,
) -> DataFrame:
    """Assign each URL the verdict of its longest matching rule.

    `rules` follows `RULES_SCHEMA`. A rule matches its host and all subdomains when its path is a
    prefix of the URL's path. Ties on length prefer the longer host, then the `block` verdict. A null
    path is treated as empty and matches every path. Rules with no host or verdict, or with a
    non-empty path that does not start with "/", are ignored.

    The host runs from the first "://" to the next "/", "?" or "#", with A-Z lowercased. The path
    runs from there to "?" or "#". Both are empty if the URL is null or has no "://".

    Returns one row per distinct id and URL: the id, `host`, `path`, `rule` (the matched rule's host
    and path, or null) and `verdict`. Null is treated as a regular id. Other columns are ignored.

    The join key is the first `prefix_bits` bits of a SHA-256 digest, and matches are verified on
    the full digest. Rules are broadcast if they fit in `broadcast_bytes`. Otherwise they are
    replicated `salts` times for a salted shuffle join, which avoids skew from frequent hosts.
    """
    if not 1 <= prefix_bits <= 60:
        raise ValueError("prefix_bits must be between 1 and 60")
    rules = _clean_rules(rules)
    rule_stats = _compute_rule_stats(rules)
    hashed_rules = _with_digest(rules, F.concat("host", "path"), prefix_bits).select(
        "prefix",
        F.col("digest").alias("rule_digest"),
        F.struct(
            (F.length("host") + F.length("path")).alias("length"),
            F.length("host").alias("host_length"),
            (F.col("verdict") == "block").alias("blocks"),
            F.concat("host", "path").alias("rule"),
            "verdict",
        ).alias("precedence"),
    )
    urls = _split_urls(
        pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"))
    )
    lookup_keys = _with_digest(
        _explode_lookup_keys(urls, rule_stats), F.concat("suffix", "start"), prefix_bits
    )

    if (rule_stats.bytes or 0) <= broadcast_bytes:
        candidates = lookup_keys.join(F.broadcast(hashed_rules), "prefix", "left")
    else:
        replicated_rules = hashed_rules.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))
        )
        salted_keys = lookup_keys.withColumn(
            "salt", F.pmod(F.hash("id", "url"), F.lit(salts))
        )
        candidates = salted_keys.join(replicated_rules, ["prefix", "salt"], "left")

    is_match = F.col("digest") == F.col("rule_digest")
    best_matches = (
        candidates.where(is_match | F.col("is_first"))
        .groupBy("id", "url")
        .agg(F.max(F.when(is_match, F.col("precedence"))).alias("winner"))
    )
    return _split_urls(best_matches).select(
        F.col("id").alias(id_column),
        "host",
        "path",
        "winner.rule",
        F.coalesce("winner.verdict", F.lit(default_verdict)).alias("verdict"),
    )


def _ascii_lower(text: Column | str) -> Column:
    return F.translate(text, _UPPER_CASE, _UPPER_CASE.lower())


def _split_urls(df: DataFrame) -> DataFrame:
    url = F.coalesce("url", F.lit(""))
    return df.withColumns(
        {
            "host": _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH, 1)),
            "path": F.regexp_extract(url, _HOST_AND_PATH, 2),
        }
    )


def _clean_rules(rules: DataFrame) -> DataFrame:
    return rules.select(
        _ascii_lower("host").alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    ).where(
        F.col("host").rlike(r"\A[^/]+\z")
        & F.col("path").rlike(r"\A(/|\z)")
        & F.col("verdict").isNotNull()
    )


def _compute_rule_stats(rules: DataFrame) -> Row:
    """Compute the rules' estimated size and the URL expansion limits needed to cover every rule."""
    is_directory = F.col("path").endswith("/")
    return rules.agg(
        F.sum(
            F.octet_length(F.concat("host", "path", "verdict")) + _BYTES_PER_RULE
        ).alias("bytes"),
        F.max(F.regexp_count("host", F.lit(r"\.")) + 1).alias("labels"),
        F.max(F.when(is_directory, F.regexp_count("path", F.lit("/")))).alias("depth"),
        F.collect_set(F.when(~is_directory, F.length("path"))).alias("other_lengths"),
    ).first()


def _explode_lookup_keys(urls: DataFrame, rule_stats: Row) -> DataFrame:
    """Explode each URL into one row per host `suffix` and path prefix (`start`).

    Every URL produces at least one row, and its first row is flagged with `is_first`.
    """
    host, path = F.col("host"), F.col("path")

    def bounded_sequence(count: Column, limit: int | None) -> Column:
        return F.sequence(
            F.lit(1), F.greatest(F.least(count, F.lit(limit or 1)), F.lit(1))
        )

    host_suffixes = F.transform(
        bounded_sequence(F.regexp_count(host, F.lit(r"\.")) + 1, rule_stats.labels),
        lambda num_labels: F.call_function(
            "substring_index", host, F.lit("."), -num_labels
        ),
    )
    directory_lengths = F.transform(
        bounded_sequence(F.regexp_count(path, F.lit("/")), rule_stats.depth),
        lambda depth: F.length(
            F.call_function("substring_index", path, F.lit("/"), depth)
        )
        + 1,
    )
    other_lengths = F.filter(
        F.from_json(F.lit(str(sorted(rule_stats.other_lengths))), "array<int>"),
        lambda length: length <= F.length(path),
    )
    path_prefixes = F.transform(
        F.array_union(directory_lengths, other_lengths), lambda n: F.left(path, n)
    )
    return (
        urls.select(
            "id",
            "url",
            "host",
            F.posexplode(path_prefixes).alias("start_number", "start"),
        )
        .select("*", F.posexplode(host_suffixes).alias("suffix_number", "suffix"))
        .withColumn("is_first", F.col("start_number") + F.col("suffix_number") == 0)
    )


def _with_digest(df: DataFrame, key: Column, prefix_bits: int) -> DataFrame:
    first_60_bits = F.conv(F.substring("digest", 1, 15), 16, 10).cast("long")
    return df.withColumn("digest", F.sha2(key, 256)).withColumns(
        {
            "prefix": F.shiftright(first_60_bits, 60 - prefix_bits),
            "digest": F.unhex("digest"),
        }
    )
