"""Near-duplicate document detection using Order MinHash and banded alignment.

Two texts are linked if they share a sketch and their alignment meets the similarity threshold. A class is a
connected component of these links. The result is identical to aligning every pair in every bucket, but no bucket
is ever expanded into all of its pairs or collected in a single task:

1. Identical texts are deduplicated into one node.
2. Each node is aligned with the first member of each of its buckets, which resolves groups of near-identical texts.
3. A bucket whose other members still span several classes, as happens with boilerplate, remains unresolved. Its
   pairs are pruned losslessly by prefix filtering (Xiao, Wang, Lin and Yu, 2008): similar texts must share one
   of their rarest k-mers. Texts with such a k-mer are compared with those of other classes in passes: the most
   typical text first, then increasingly large samples, until one class remains or all have been compared.
"""

from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    arrays_overlap,
    bit_xor,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftrightunsigned,
    size,
    struct,
    when,
    xxhash64,
)

from fraudlens.llm.components import connected_components
from fraudlens.llm.copies import Corpus, deduplicate_by_key
from fraudlens.llm.frames import digest, might_be_in
from fraudlens.llm.order_minhash import OrderMinHash
from fraudlens.llm.text import (
    WordTokenizer,
    apply_text_udf,
    shingles,
    iter_text_batches,
)
from fraudlens.operators.lookups import lookup, unique_column_names, with_struct_fields
from fraudlens.operators.partitioning import num_shuffle_partitions
from fraudlens.sources.workspace import materialise

FIRST_OUTSIDERS = 64
PARITY_WORDS = 8

_LAST_ID = (1 << 63) - 1
_ROUNDING = 1e-6


def near_duplicate_classes(
    docs: DataFrame,
    method: OrderMinHash = OrderMinHash(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add ``class_id``, the smallest integer key in each class, and ``kept``, which flags that canonical document.

    Case and punctuation are ignored. A text shorter than a k-mer matches only texts with the same words, and a
    text without words matches only exact duplicates; null is treated as empty. Null keys sort last, so
    ``class_id`` is null only if every key in the class is null. If different texts share the smallest key, only
    one is kept. Duplicate rows get the same result.
    """
    corpus, (canonical_col,) = Corpus.of(docs, key, text), unique_column_names(docs, 1)
    annotated = corpus.annotated(
        _find_canonical_documents(corpus, method).withColumnRenamed(
            "first", canonical_col
        )
    )
    canonical = coalesce(canonical_col, corpus.document)
    return annotated.withColumns(
        {"class_id": canonical["id"], "kept": canonical == corpus.document}
    ).drop(canonical_col)


def drop_near_duplicates(
    docs: DataFrame,
    method: OrderMinHash = OrderMinHash(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return exactly one unchanged row per class of ``near_duplicate_classes``, even if there are duplicate rows."""
    corpus, (canonical_col,) = Corpus.of(docs, key, text), unique_column_names(docs, 1)
    duplicates = (
        _find_canonical_documents(corpus, method)
        .filter("document != first")
        .withColumnRenamed("first", canonical_col)
    )
    canonical_docs = (
        corpus.annotated(duplicates)
        .filter(col(canonical_col).isNull())
        .drop(canonical_col)
    )
    return (
        deduplicate_by_key(canonical_docs, corpus.document).select("row.*")
        if corpus.has_repeats
        else canonical_docs
    )


def _find_canonical_documents(corpus: Corpus, method: OrderMinHash) -> DataFrame:
    """Materialise a mapping from each ``document`` in a non-singleton class to its canonical document, ``first``."""

    def compute_sketches(batches: Iterator[list[str]]):
        tokenizer = WordTokenizer()
        return ([method.sketch(tokenizer.words(batch))] for batch in batches)

    sketched = with_struct_fields(
        corpus.texts(),
        apply_text_udf("text", "sketches array<bigint>", compute_sketches),
    )
    sketched = materialise(
        sketched.select("document", digest("text").alias("digest"), "sketches")
    )
    distinct_texts = sketched.groupBy("digest").agg(
        F.min("document").alias("document"),
        F.count("*").alias("copies"),
        any_value("sketches").alias("sketches"),
    )
    # Node IDs are non-deterministic, but stable once materialised.
    nodes = materialise(
        distinct_texts.withColumn("node", monotonically_increasing_id())
    )

    classified = _with_class(
        nodes.drop("sketches"), _find_components(corpus, nodes, method)
    )
    classified = materialise(
        classified.filter(col("component").isNotNull() | (col("copies") > 1))
    )
    canonical_docs = materialise(
        classified.groupBy("class").agg(
            F.min("document").alias("first"), F.count("*").alias("texts")
        )
    )
    by_text = materialise(
        lookup(classified, "class", canonical_docs, rows_per_key="texts").select(
            "digest", "first", "copies"
        )
    )
    by_row = lookup(sketched, "digest", by_text, rows_per_key="copies").select(
        "document", "first"
    )
    return materialise(by_row.distinct() if corpus.has_repeats else by_row)


def _find_components(
    corpus: Corpus, nodes: DataFrame, method: OrderMinHash
) -> DataFrame:
    entries = nodes.select("node", "document.id", explode("sketches").alias("bucket"))
    leader = min_by("node", coalesce("id", lit(_LAST_ID)))
    buckets = entries.groupBy("bucket").agg(
        leader.alias("leader"), F.count("*").alias("members")
    )
    buckets = materialise(buckets.filter("members > 1"))
    entries = entries.drop("id").filter(might_be_in(col("bucket"), buckets))
    members = materialise(lookup(entries, "bucket", buckets, rows_per_key="members"))
    member_ids = members.select("node")
    candidate_nodes = nodes.filter(might_be_in(col("node"), member_ids)).join(
        member_ids, "node", "semi"
    )
    texts = materialise(
        corpus.texts_of(
            materialise(candidate_nodes.select("document", "node", "sketches"))
        )
    )
    texts = texts.select("node", "text", "sketches")

    non_leaders = members.filter("node != leader")
    edges = _aligned(
        non_leaders.select(col("node").alias("a"), col("leader").alias("b")),
        texts,
        method,
    )
    components = connected_components(edges)
    unresolved = _get_multi_class_bucket_members(
        non_leaders.filter("members > 2"), components
    )
    if unresolved.isEmpty():
        return components

    rare_kmers = _select_rare_kmers(texts.join(unresolved, "node"), method)
    for pass_filters in _iter_pass_filters():
        rare_kmers = materialise(
            _filter_cross_class_kmers(rare_kmers, components).withColumns(pass_filters)
        )
        if rare_kmers.isEmpty():
            break
        new_edges = _aligned(
            _generate_candidate_pairs(rare_kmers, method), texts, method
        )
        if not new_edges.isEmpty():
            edges = edges.union(new_edges)
            components = connected_components(edges)
        rare_kmers = rare_kmers.filter("is_needed_later")
        if rare_kmers.isEmpty():
            break
    return components


def _with_class(df: DataFrame, components: DataFrame) -> DataFrame:
    return lookup(df, "node", components, "left", skewed=False).withColumn(
        "class", coalesce("component", "node")
    )


def _get_multi_class_bucket_members(
    members: DataFrame, components: DataFrame
) -> DataFrame:
    """Materialise the ``node`` and ``class`` of every member of a bucket that spans multiple classes."""
    classified = _with_class(members, components)
    buckets = classified.groupBy("bucket", "members").agg(
        (F.min("class") != F.max("class")).alias("is_open")
    )
    unresolved = lookup(
        classified,
        "bucket",
        materialise(buckets.filter("is_open")),
        rows_per_key="members",
    )
    return materialise(unresolved.select("node", "class").distinct())


def _filter_cross_class_kmers(rare: DataFrame, components: DataFrame) -> DataFrame:
    """Refresh the classes in the output of ``_select_rare_kmers`` and keep rows that could still link two classes.

    Adds each k-mer's ``largest`` class, the number of texts ``outside`` it, and the most typical text, ``best``.
    """
    classified = materialise(_with_class(rare, components).drop("component"))
    class_stats = classified.groupBy("kmer", "class").agg(
        F.count("*").alias("texts"),
        F.min("size").alias("smallest"),
        F.max("typicality").alias("typicality"),
        max_by("node", "typicality").alias("best"),
    )
    kmer_stats = class_stats.groupBy("kmer").agg(
        F.sum("texts").alias("entries"),
        F.min("smallest").alias("smallest"),
        max_by("class", "texts").alias("largest"),
        (F.sum("texts") - F.max("texts")).alias("outside"),
        max_by("best", "typicality").alias("best"),
    )
    cross_class = lookup(
        classified,
        "kmer",
        materialise(kmer_stats.filter("outside > 0")),
        rows_per_key="entries",
    )
    return cross_class.filter("reach >= smallest")


def _select_rare_kmers(texts: DataFrame, method: OrderMinHash) -> DataFrame:
    """Select each text's prefix: the k-mers that could be the rarest it shares with a similar text of another class.

    ``size`` is the text's k-mer count, and ``shared`` counts those that also occur in another class, each of
    which flips one bit of ``parities``. ``reach`` is the maximum size of a text that could meet the threshold
    by sharing this k-mer and all more frequent ones.
    """

    def label_kmers(batches: Iterator[list[str]]):
        tokenizer = WordTokenizer()
        return (
            [
                [
                    kmers.view(np.int64)
                    for kmers in method.labelled_kmers(tokenizer.words(batch))
                ]
            ]
            for batch in batches
        )

    repartitioned = texts.repartition(
        num_shuffle_partitions(texts.sparkSession), "node"
    )
    labelled = materialise(
        with_struct_fields(
            repartitioned, apply_text_udf("text", "kmers array<bigint>", label_kmers)
        ).drop("text", "sketches")
    )
    entries = labelled.select("node", "class", size("kmers").alias("size"), "kmers")
    entries = entries.withColumn("kmer", explode("kmers")).drop("kmers")
    is_cross_class = F.min("class") != F.max("class")
    kmer_stats = entries.groupBy("kmer").agg(
        F.count("*").alias("texts"), is_cross_class.alias("mixed")
    )
    cross_class = lookup(
        entries,
        "kmer",
        materialise(kmer_stats.filter("mixed").drop("mixed")),
        rows_per_key="texts",
    )

    node_window = Window.partitionBy("node")
    max_overlap = row_number().over(node_window.orderBy(desc("texts"), "kmer"))
    max_match_size = max_overlap * (1 + 1 / method.threshold) - col("size") + _ROUNDING
    bit = expr("shiftleft(1L, int(kmer & 63))")
    masks = (
        when(pmod(F.hash("kmer"), lit(PARITY_WORDS)) == n, bit).otherwise(0)
        for n in range(PARITY_WORDS)
    )
    ranked = cross_class.withColumns(
        {
            "reach": max_match_size,
            "typicality": F.sum("texts").over(node_window) / col("size"),
            "shared": F.count("*").over(node_window),
            "parities": array(*(bit_xor(mask).over(node_window) for mask in masks)),
        }
    )
    return ranked.filter(col("reach") >= method.threshold * col("size")).drop("texts")


def _iter_pass_filters() -> Iterator[dict[str, Column]]:
    """Yield flag columns for each pass: which of a k-mer's texts to compare now, and which to retain for later.

    The first pass uses the text with the most frequent k-mers, since it is likely the original. Later passes use
    increasingly large samples of the texts outside the largest class. A k-mer is done once a sample covers them all.
    """
    yield {
        "has_turn": col("node") == col("best"),
        "is_needed_later": col("node") != col("best"),
    }
    for sample_size in (FIRST_OUTSIDERS * 8**n for n in count()):
        uniform = shiftrightunsigned(xxhash64(lit(sample_size), "node"), 11) / 2.0**53
        is_sampled = (col("class") != col("largest")) & (
            uniform * col("outside") <= sample_size
        )
        yield {
            "has_turn": is_sampled,
            "is_needed_later": ~is_sampled & (col("outside") > sample_size),
        }


def _generate_candidate_pairs(rare: DataFrame, method: OrderMinHash) -> DataFrame:
    """Join this pass's texts to texts of other classes on k-mer, pruning pairs by size and overlap bounds.

    Each bit that differs between two texts' parities implies a k-mer that only one of them contains.
    """
    other = struct("node", "class", "size", "reach", "shared", "parities").alias(
        "other"
    )
    joined = lookup(rare, "kmer", rare.filter("has_turn").select("kmer", other))
    hamming_distance = sum(
        expr(f"bit_count(parities[{n}] ^ other.parities[{n}])")
        for n in range(PARITY_WORDS)
    )
    max_overlap = (expr("shared + other.shared") - hamming_distance) / 2
    may_align = max_overlap * (1 + 1 / method.threshold) + _ROUNDING >= expr(
        "size + other.size"
    )
    candidates = joined.filter(
        "class != other.class AND size <= other.reach AND other.size <= reach"
    ).filter(may_align)
    return candidates.select(col("node").alias("a"), col("other.node").alias("b"))


def _aligned(pairs: DataFrame, texts: DataFrame, method: OrderMinHash) -> DataFrame:
    """Materialise the pairs ``(a, b)`` that share a sketch and whose alignment meets the threshold.

    Only ``b`` is treated as a skewed join key, since it may appear in very many pairs.
    """

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer()

        def iter_kmers(column: pa.Array) -> Iterator[np.ndarray]:
            kmer_batches = (
                shingles(tokenizer.words(text_batch), method.kmer_words)
                for text_batch in iter_text_batches(column)
            )
            return chain.from_iterable(kmer_batches)

        for batch in batches:
            is_similar = list(
                map(
                    method.are_similar,
                    iter_kmers(batch["text_a"]),
                    iter_kmers(batch["text_b"]),
                )
            )
            yield batch.select(["a", "b"]).filter(pa.array(is_similar, pa.bool_()))

    pairs = materialise(pairs.distinct())
    if pairs.isEmpty():
        return pairs
    candidate_texts = texts.filter(
        might_be_in(col("node"), pairs.select(explode(array("a", "b"))))
    )
    for side in "ab":
        side_texts = candidate_texts.toDF("node", f"text_{side}", f"sketches_{side}")
        pairs = lookup(pairs, side, side_texts, skewed=side == "b", may_broadcast=False)
    candidates = pairs.filter(arrays_overlap("sketches_a", "sketches_b")).select(
        "a", "b", "text_a", "text_b"
    )
    return materialise(candidates.mapInArrow(verify_pairs, "a bigint, b bigint"))
