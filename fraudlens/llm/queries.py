"""Predefined queries that run the corpus operators, with production settings, on a directory of tables.

Each takes ``(spark, data_dir)``. The directory contains ``NAME.parquet`` for these tables:

- ``documents`` (doc_id, text, lang, source), and ``labels`` (doc_id, quality) for a subset of them
- ``benchmark`` (item_id, text)
- ``embeddings`` (vec_id, embedding)
- ``pages`` (page_id, url)
- ``conversations`` (conv_id, turn, role, text)
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    crc32,
    get,
    length,
    lit,
    sha2,
    sort_array,
    struct,
    transform,
)

from fraudlens.llm.chat import (
    format_conversations,
    read_turns,
    text_parts,
    extract_loss_text,
)
from fraudlens.llm.decontamination import find_benchmark_items
from fraudlens.llm.embedding_duplicates import link_embeddings
from fraudlens.llm.language import fit_language_model, identify_language
from fraudlens.llm.mixing import (
    Mixture,
    plan_mix,
    prose_quality,
    round_robin_weights,
    word_count,
)
from fraudlens.llm.near_duplicates import near_duplicate_classes
from fraudlens.llm.quality import QualityModel, fit_quality_model, score_quality
from fraudlens.llm.repeated_text import remove_repeats
from fraudlens.llm.sharding import assign_shards
from fraudlens.llm.text import utf8
from fraudlens.llm.url_filter import ALLOW, BLOCK, apply_url_rules, url_rules
from fraudlens.sources.tables import table_path
from fraudlens.sources.workspace import materialise

SHARDS = 16
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def training_mixture(size: Column | str, quality: Column | str) -> Mixture:
    """Return a mixture with round-robin source weights 5, 2, 1, a budget of 1.5x the corpus and at most two epochs."""
    return Mixture(
        round_robin_weights([5, 2, 1]), size, quality, budget_share=1.5, max_epochs=2
    )


def quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> QualityModel:
    """Fit the quality model on the labelled documents, excluding the held-out fold."""
    return fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~_in_fold(1, 3))
    )


def _in_fold(fold: int, num_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A fifth of the documents are held out for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, 5)
    predictions = identify_language(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and whether deduplication keeps it."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents")).select(
        "doc_id", "class_id", "kept"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, with the size (bytes plus a separator) and checksum of its text.

    Shards are balanced by ``rows``, so there is no rule for adding a shard and ``grown_shard`` is null.
    """
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (length(utf8("text")).cast("bigint") + 1).alias("size"),
        crc32(utf8("text")).alias("text_crc32"),
    )
    return assign_shards(materialise(records), SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count at a cosine threshold of 0.9, its connected component and whether it is kept."""
    linked = link_embeddings(read_table(spark, data_dir, "embeddings"), 0.9)
    return linked.select(
        "vec_id", "n_links", col("component_id").cast("bigint"), "kept"
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed or blocked, with the matching rule from ``URL_RULES``."""
    verdicts = apply_url_rules(
        read_table(spark, data_dir, "pages"), url_rules(spark, URL_RULES)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


PAGE_VERDICTS_SQL = f"""
WITH rules(domain, prefix, verdict) AS (VALUES {", ".join(map(repr, URL_RULES))}),
located AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, best.rule, coalesce(best.verdict, 'allow') AS verdict
FROM located LEFT JOIN LATERAL (
    SELECT domain || prefix AS rule, verdict FROM rules
    WHERE ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
    ORDER BY length(domain || prefix) DESC LIMIT 1
) best ON true
"""


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matching benchmark items and best match."""
    annotated = find_benchmark_items(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    best_match = get("matches", 0)
    return annotated.select(
        "doc_id",
        "contaminated",
        F.size("matches").alias("n_items"),
        best_match["item_id"].alias("item_id"),
        coalesce(best_match["similarity"], lit(0.0)).alias("similarity"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics on repeated substrings of 100 bytes or more, and a digest of the remainder."""
    size = length(utf8("text")).cast("bigint")
    num_removed = aggregate(
        "removed",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeats(read_table(spark, data_dir, "documents"), 100).select(
        "doc_id",
        size.alias("n_bytes"),
        num_removed.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. A third of the labels are held out for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_quality(docs, quality_model(spark, docs, data_dir))
    return scored.select(
        "doc_id", _in_fold(1, 3).alias("held_out"), "score", "predicted"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count ``training_mixture`` takes from each document, with its source's size and target."""
    doc_stats = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", word_count().alias("size"), prose_quality().alias("quality")
    )
    plan = plan_mix(materialise(doc_stats), training_mixture("size", "quality"))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "quality"
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format plain-text turns, then compute counts and digests of each conversation's parsed turns and loss text.

    Partial SHA-256 digests cannot be merged, so multi-segment conversations are reassembled before hashing.
    """
    segments = format_conversations(turns, parts=text_parts("text"))
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    parsed = segments.withColumn("turns", read_turns("formatted")).select(
        "conv_id",
        "segment",
        "segments",
        F.size("turns").cast("bigint").alias("n_turns"),
        array_join(lines, "").alias("said"),
        extract_loss_text("formatted", "loss_spans").alias("learned"),
        length("formatted").cast("bigint").alias("formatted_chars"),
    )
    sorted_segments = sort_array(collect_list(struct("segment", "said", "learned")))
    reassembled = parsed.filter("segments > 1").groupBy("conv_id")
    reassembled = reassembled.agg(
        *(F.sum(name).alias(name) for name in ("n_turns", "formatted_chars")),
        *(
            array_join(sorted_segments[name], "").alias(name)
            for name in ("said", "learned")
        ),
    )
    conversations = reassembled.unionByName(
        parsed.filter("segments = 1").drop("segment", "segments")
    )
    return conversations.select(
        "conv_id",
        "n_turns",
        sha2("said", 256).alias("turns_sha256"),
        length("learned").cast("bigint").alias("loss_chars"),
        sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
