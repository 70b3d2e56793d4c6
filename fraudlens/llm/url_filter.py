"""Match URLs against allow/block rules: a blocked Bloom filter finds candidates, and a hash join confirms them.

Only built-in Spark functions are used, so no Python runs on the executors.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    get,
    inline,
    left,
    lit,
    max_by,
    regexp_extract,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
)

from fraudlens.llm.bloom import BloomFilter
from fraudlens.operators.lookups import fits_broadcast, lookup, unique_column_names
from fraudlens.sources.workspace import materialise

ALLOW, BLOCK = "allow", "block"
MAX_BLOCKS = 1 << 19
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return _ascii_lower(regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if the URL has no ``://``."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def url_rules(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    """Build the rules DataFrame for ``apply_url_rules`` from a short list of ``(host, path, verdict)`` tuples."""
    entries = array(*(struct(*map(lit, rule)) for rule in rules))
    return spark.range(1, numPartitions=1).select(
        inline(
            entries.cast("array<struct<host: string, path: string, verdict: string>>")
        )
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, *, url: str = "url", default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` (host and path concatenated, or null) and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns and can be any size. A rule matches its host and all
    subdomains if its path is a prefix of the URL's. The longest rule takes precedence, then the longer host,
    then ``block``. If no rule matches, the verdict is ``default``.

    Each URL is expanded into the rule keys it could match, which probe the Bloom filter map-side. Only distinct
    sets of candidate keys are joined to the rules, so even a heavily skewed host contributes only a few rows to
    the join, and pages with no candidates are never shuffled.

    A null URL, or one without ``://``, has an empty host and path and matches no rule. Duplicate pages get the
    same result. A null rule path is treated as empty, and rules without a host or a valid verdict are ignored.
    """
    valid_rules = _normalise_rules(rules)
    hits_col, match_col = unique_column_names(pages, 2)
    parsed = pages.withColumns({"host": url_host(col(url)), "path": url_path(col(url))})
    probed = parsed.withColumn(
        hits_col,
        F.filter(_candidate_rule_keys(valid_rules), _build_bloom_filter(valid_rules)),
    )

    pages_with_hits = probed.filter(size(hits_col) > 0)
    candidates = (
        probed.select(col(hits_col).alias("hits"))
        .distinct()
        .withColumn("entry", explode("hits"))
    )
    matches = candidates.join(valid_rules.hint("shuffle_hash"), "entry")
    rule = concat("entry.host", "entry.path").alias("rule")
    best_rule = max_by(
        struct(rule, "verdict"), struct(F.length(rule), F.length("entry.host"))
    )
    best_matches = materialise(matches.groupBy("hits").agg(best_rule.alias(match_col)))

    if fits_broadcast(best_matches):
        joined = lookup(probed, hits_col, best_matches, "left")
    else:
        pages_without_hits = probed.filter(size(hits_col) == 0).withColumn(
            match_col, lit(None)
        )
        joined = lookup(pages_with_hits, hits_col, best_matches, "left").union(
            pages_without_hits
        )
    results = {
        "rule": col(match_col)["rule"],
        "verdict": coalesce(col(match_col)["verdict"], lit(default)),
    }
    return joined.withColumns(results).drop(hits_col, match_col)


def _ascii_lower(host: Column) -> Column:
    return translate(host, _UPPER_CASE, _UPPER_CASE.lower())


def _rule_key(host: Column, path: Column) -> Column:
    return struct(host.alias("host"), path.alias("path"))


def _normalise_rules(rules: DataFrame) -> DataFrame:
    valid_rules = rules.filter((col("host") != "") & col("verdict").isin(ALLOW, BLOCK))
    rule_key = _rule_key(_ascii_lower(col("host")), coalesce("path", lit("")))
    return materialise(
        valid_rules.groupBy(rule_key.alias("entry")).agg(
            F.max("verdict").alias("verdict")
        )
    )


def _candidate_rule_keys(rules: DataFrame) -> Column:
    """Pair each of a page's parent domains with a path prefix of every length the rules use at that domain depth."""
    by_depth = rules.groupBy(size(split("entry.host", r"\.")).alias("labels"))
    host, path = col("host"), col("path")

    def build_keys(depth: int, lengths: list[int]) -> Column:
        domain = substring_index(host, ".", -depth)
        prefix_lengths = F.filter(
            _numbers(sorted(lengths), "int"), lambda length: length <= F.length(path)
        )
        return transform(
            prefix_lengths, lambda length: _rule_key(domain, left(path, length))
        )

    key_arrays = [
        build_keys(*row)
        for row in sorted(by_depth.agg(collect_set(F.length("entry.path"))).collect())
    ]
    return (
        concat(*key_arrays)
        if key_arrays
        else array().cast("array<struct<host: string, path: string>>")
    )


def _build_bloom_filter(rules: DataFrame) -> Callable[[Column], Column]:
    """Return a predicate that every rule key passes. The filter's blocks (at most ``MAX_BLOCKS``) are a literal."""
    bloom = BloomFilter(rules, MAX_BLOCKS)
    nonzero_blocks = dict(bloom.filled.collect())
    blocks = _numbers(
        [nonzero_blocks.get(index, 0) for index in range(bloom.size)], "bigint"
    )
    return lambda rule_key: bloom.might_hold(rule_key, lambda index: get(blocks, index))


def _numbers(values: list[int], kind: str) -> Column:
    """Build a constant array, passed to Spark as a single string literal regardless of its length."""
    return split(lit(",".join(map(str, values))), ",").cast(f"array<{kind}>")
