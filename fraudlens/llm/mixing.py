"""Mix sources to target weights using full epochs plus a weighted sample (Efraimidis and Spirakis, 2006)."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    log1p,
    nanvl,
    regexp_replace,
    shiftrightunsigned,
    split,
    struct,
    try_divide,
    when,
    xxhash64,
)

from fraudlens.functions.numeric import as_column
from fraudlens.llm.copies import seeded_row_hash, build_row_proxies, join_proxy_columns
from fraudlens.operators.lookups import lookup, unique_column_names, with_struct_fields
from fraudlens.operators.ordering import Ranges, with_rank, with_running_aggregates
from fraudlens.sources.workspace import materialise

MIN_QUALITY = 1e-6

SourceWeights = Callable[[DataFrame], DataFrame]
"""Adds ``weight`` to a materialised table that has one row per ``source``, with its ``source_size``."""


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> SourceWeights:
    """Assign weights by source name, using ``default`` for unlisted sources."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        cases = (
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", coalesce(*cases, lit(float(default))))

    return assign_weights


def round_robin_weights(pattern: Sequence[float]) -> SourceWeights:
    """Assign the weights in ``pattern`` round-robin to the sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_rank(sources, "rank", [col("source").isNull(), "source"])
        weights = array(*(lit(float(weight)) for weight in pattern))
        return ranked.withColumn(
            "weight", get(weights, ((col("rank") - 1) % len(pattern)).cast("int"))
        )

    return assign_weights


def word_count(text: str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.size(_words(text)).cast("bigint")


def prose_quality(text: str = "text") -> Column:
    """Return a heuristic quality score from 0 to 1 that penalises symbols and repeated words.

    The score is the squared product of the fraction of letters and spaces and the lexical diversity (Herdan's C).
    """
    alpha_ratio = try_divide(
        length(regexp_replace(text, r"[^\p{L} ]+", "")), length(text)
    )
    lexical_diversity = try_divide(
        log1p(F.size(array_distinct(_words(text)))), log1p(word_count(text))
    )
    return coalesce((alpha_ratio * lexical_diversity) ** 2, lit(0.0))


def _words(text: str) -> Column:
    return array_remove(split(coalesce(col(text), lit("")), r"[\x20\x09-\x0D]"), "")


@dataclass(frozen=True)
class Mixture:
    """Configuration for mixing sources.

    The budget, ``budget_share`` times the total ``size`` of all documents, is allocated to sources by ``weights``.
    Each source is capped at ``max_epochs`` times its own size, and any excess is redistributed by weight to the
    others, up to their caps. ``size`` is a document's token or word count, and ``quality`` is its sampling weight
    in a partial epoch.
    """

    weights: SourceWeights
    size: Column | str
    quality: Column | str
    budget_share: float = 1.0
    max_epochs: int = 4
    key: str = "doc_id"
    source: str = "source"
    seed: int = 42


def plan_mix(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Add ``size``, ``source_size``, the source's ``target``, the ``copies`` to emit and their total size, ``taken``.

    Every document is included once per full epoch in its source's target. To fill the remainder, each gets an
    exponentially distributed sampling key divided by its quality, and whole documents are selected in key order
    while that brings the total closer to the target. A source therefore misses its target by at most half a
    document. Running sums are computed over narrow rows in equal-sized range partitions, regardless of source skew.

    Null is treated as its own source, and null keys are allowed. A null or negative size counts as 0, and a
    source with size or weight 0 contributes nothing. A null, NaN or non-positive quality becomes ``MIN_QUALITY``.
    Duplicate rows are sampled independently, and ties are broken by row hash.
    """
    (plan_col,) = unique_column_names(docs, 1)
    return with_struct_fields(_with_plan(docs, mixture, plan_col), col(plan_col)).drop(
        plan_col
    )


def mix_sources(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Emit each row, unchanged, as many times as ``plan_mix`` specifies."""
    plan_col, epoch_col = unique_column_names(docs, 2)
    epochs = explode(array_repeat(lit(True), col(plan_col)["copies"]))
    return (
        _with_plan(docs, mixture, plan_col)
        .withColumn(epoch_col, epochs)
        .drop(plan_col, epoch_col)
    )


def _with_plan(docs: DataFrame, mixture: Mixture, plan_col: str) -> DataFrame:
    proxies = build_row_proxies(
        docs,
        source=col(mixture.source),
        key=col(mixture.key),
        size=greatest(as_column(mixture.size).cast("bigint"), lit(0)),
        quality=greatest(
            nanvl(as_column(mixture.quality).cast("double"), lit(0.0)), lit(MIN_QUALITY)
        ),
    )
    uniform = (
        shiftrightunsigned(seeded_row_hash(f"mix {mixture.seed}"), 12) + 0.5
    ) / 2.0**52
    proxies = proxies.withColumn("draw", -log(uniform) / col("quality"))
    sort_keys = ["draw", "row.high", "row.low", "copy"]
    partitioned = Ranges.sampled_from(proxies, [xxhash64("source"), *sort_keys]).assign(
        proxies
    )
    running_totals = materialise(
        with_running_aggregates(
            partitioned, F.sum, ["size"], by=["source"], order=sort_keys
        )
    )
    with_targets = lookup(
        running_totals, struct("source"), _compute_source_targets(proxies, mixture)
    )

    size = col("size")
    source_size = col("size_overall")
    target = col("target")
    full_epochs = coalesce(floor(try_divide(target, source_size)), lit(0))
    is_sampled = (
        coalesce("size_before", lit(0)) + size / 2 < target - full_epochs * source_size
    )
    copies = (full_epochs + is_sampled.cast("int")).cast("int")
    fields = [
        size,
        source_size.alias("source_size"),
        target,
        (copies * size).alias("taken"),
        copies.alias("copies"),
    ]
    return join_proxy_columns(
        docs, with_targets.withColumn(plan_col, struct(*fields)), plan_col
    )


def _compute_source_targets(proxies: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute each source's target by water-filling: ``min(cap, weight * level)``, with one level for all sources.

    Sources are sorted in the order they reach their caps. Each gives a candidate level, assuming that exactly
    the preceding sources are capped. The true level is the maximum of these candidates.
    """
    sources = materialise(
        proxies.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    total_size = sources.agg(F.sum("source_size")).first()[0] or 0
    capped = mixture.weights(sources).withColumn(
        "cap", (col("source_size") * mixture.max_epochs).cast("double")
    )
    capped = materialise(
        capped.withColumn("weight", greatest(nanvl("weight", lit(0.0)), lit(0.0)))
    )

    active = capped.filter("weight > 0")
    sort_keys = [col("cap") / col("weight"), xxhash64("source")]
    running_totals = with_running_aggregates(
        Ranges.sampled_from(active, sort_keys).assign(active),
        F.sum,
        ["cap", "weight"],
        order=sort_keys,
    )
    remaining_budget = mixture.budget_share * total_size - coalesce(
        "cap_before", lit(0.0)
    )
    remaining_weight = greatest(
        "weight", col("weight_overall") - coalesce("weight_before", lit(0.0))
    )
    level = (
        running_totals.agg(F.max(remaining_budget / remaining_weight)).first()[0] or 0.0
    )
    target = least("cap", level * col("weight"))
    return materialise(
        capped.select(struct("source").alias("named"), target.alias("target"))
    )
