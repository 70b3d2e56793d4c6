"""Exact substring deduplication: remove all but the first occurrence of each long substring in a corpus.

A corpus-wide suffix array would not fit in one task, and most of it would index unique text. Instead, ``anchors``
gives each candidate span a partition key (``home``) that colocates equal windows in a block, and each block finds
its duplicates with its own Burrows-Wheeler transform. A key too large for one block is split. Each part is
deduplicated locally, and its first occurrences go to another pass, whose longer anchors partition them more finely.
"""

import itertools
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    length,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from fraudlens.llm.anchors import PIECE_WINDOWS, AnchorConfig, find_candidate_spans
from fraudlens.llm.arrays import lengths_to_offsets, run_bounds, spread
from fraudlens.llm.burrows_wheeler import group_equal_substrings
from fraudlens.llm.copies import Corpus
from fraudlens.llm.frames import sparse_lookup
from fraudlens.operators.joins import union_all
from fraudlens.operators.lookups import lookup, unique_column_names
from fraudlens.operators.partitioning import num_shuffle_partitions
from fraudlens.sources.workspace import materialise

BLOCK_BYTES = 1 << 17
HOME_BYTES = 1 << 20
HOME_SPANS = 500
TASK_BYTES = 16 << 20
# Anchor length for each pass, as a fraction of the window. The last value is reused for any further passes.
ANCHOR_SHARES = (0.4, 0.8, 1.0)

_NEVER = np.iinfo(np.int64).max


def remove_repeats(
    docs: DataFrame, min_bytes: int = 100, *, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Remove every byte of UTF-8 text covered by a substring of ``min_bytes`` bytes that also occurs earlier.

    Earlier means in a document with a smaller integer key, or at a lower offset in the same one. Substrings may
    overlap, never cross documents, and are matched against the original input. Adds ``removed``, the maximal
    removed ranges as ``(start, end)`` byte offsets; ``kept_bytes``, the remaining bytes; and ``kept_text``, those
    bytes decoded with U+FFFD for any split character.

    Null text is treated as empty. Null keys sort last, and different texts with the same key are ordered by hash.
    Rows with the same key and text count as one document and all get the same result.
    """
    if not 0 < min_bytes <= HOME_BYTES // 8:
        raise ValueError(f"min_bytes must be from 1 to {HOME_BYTES // 8}")
    corpus, (ranges_col,) = Corpus.of(docs, key, text), unique_column_names(docs, 1)
    texts = (
        materialise(corpus.texts().dropDuplicates(["document"]))
        if corpus.has_repeats
        else corpus.texts()
    )
    ranges = materialise(
        _merge_ranges(_find_repeated_ranges(texts, min_bytes)).toDF(
            "document", ranges_col
        )
    )
    removed = coalesce(ranges_col, array().cast(ranges.schema[ranges_col].dataType))
    kept_bytes = _remove_ranges(corpus.content, removed)
    results = {
        "removed": removed,
        "kept_bytes": kept_bytes,
        "kept_text": make_valid_utf8(kept_bytes.cast("string")),
    }
    return corpus.annotated(ranges).withColumns(results).drop(ranges_col)


def _find_repeated_ranges(texts: DataFrame, window_size: int) -> DataFrame:
    """Return possibly overlapping byte ranges that cover every window with an earlier occurrence."""
    offsets = sequence(lit(0), length("text") - window_size, lit(PIECE_WINDOWS))
    piece = substring("text", col("start") + 1, PIECE_WINDOWS + window_size - 1)
    pieces = texts.filter(length("text") >= window_size).withColumn(
        "start", explode(offsets)
    )
    pieces = pieces.select("document", "start", piece.alias("bytes"))
    ranges_by_pass = []
    for pass_index in itertools.count():
        anchor_fraction = ANCHOR_SHARES[min(pass_index, len(ANCHOR_SHARES) - 1)]
        results = _search(
            pieces,
            AnchorConfig(
                window_size, math.ceil(anchor_fraction * window_size), seed=pass_index
            ),
        )
        ranges_by_pass.append(results.filter(col("unsettled").isNull()))
        pieces = results.dropna(subset="unsettled").withColumnRenamed(
            "unsettled", "bytes"
        )
        if pieces.isEmpty():
            return union_all(ranges_by_pass).drop("unsettled")


def _search(pieces: DataFrame, anchoring: AnchorConfig) -> DataFrame:
    """Run one pass and materialise the repeated ranges, plus unresolved ranges from split keys with their bytes."""
    pieces = pieces.withColumn("piece", xxhash64("document", "start", length("bytes")))
    spans = materialise(find_candidate_spans(pieces, anchoring))
    total_bytes = spans.agg(F.sum("length")).first()[0] or 0
    num_parts = ceil(
        greatest(F.sum("length") / HOME_BYTES, count("*") / HOME_SPANS)
    ).alias("parts")
    spans = lookup(
        spans,
        "home",
        materialise(spans.groupBy("home").agg(num_parts).filter("parts > 1")),
        "left",
    )
    # Unsplit keys share blocks. Oversized keys are salted, and each part gets its own block with a negative ID.
    shared_id = pmod(xxhash64("home"), lit(total_bytes // BLOCK_BYTES + 1))
    salted_id = xxhash64("home", pmod(xxhash64("piece", "first"), "parts")).bitwiseOR(
        -_NEVER - 1
    )
    span = struct(
        "first",
        "length",
        when(col("parts").isNull(), shared_id).otherwise(salted_id).alias("block"),
    )
    fields = ["first", "length", "block"]
    piece_spans = materialise(
        spans.groupBy("piece").agg(
            *(collect_list(span)[name].alias(name) for name in fields)
        )
    )

    matched = sparse_lookup(pieces, col("piece"), piece_spans, "inner", skewed=False)
    slices = matched.select(*pieces.columns, inline(arrays_zip(*fields))).select(
        "block",
        "document",
        (col("start").cast("bigint") + col("first")).alias("start"),
        substring("bytes", col("first") + 1, col("length")).alias("bytes"),
    )
    n_partitions = num_shuffle_partitions(pieces.sparkSession)
    blocks = slices.repartition(
        min(max(n_partitions, total_bytes // TASK_BYTES), 100 * n_partitions), "block"
    ).groupBy("block")
    result_schema = slices.select(
        "document", "start", col("start").alias("end")
    ).schema.add("unsettled", "binary")
    return materialise(
        blocks.applyInArrow(
            lambda block: _search_block(block, anchoring.window), result_schema
        )
    )


def _search_block(spans: pa.Table, window_size: int) -> pa.Table:
    spans = spans.take(np.lexsort(_document_keys(spans)[::-1]))
    content = b"".join(spans["bytes"].to_pylist())
    starts = spans["start"].to_numpy()
    bounds = lengths_to_offsets(pc.binary_length(spans["bytes"]).to_numpy())

    # Rank windows in corpus order. An occurrence that appears in two spans gets the same rank in both.
    doc_bounds = run_bounds(*_document_keys(spans))
    start_ranks = (
        np.repeat(np.arange(len(doc_bounds) - 1), np.diff(doc_bounds)) << 32 | starts
    )
    positions, span_ids = spread(bounds[:-1], np.diff(bounds) - window_size + 1)
    ranks = np.full(len(content), _NEVER)
    ranks[positions] = positions + (start_ranks - bounds[:-1])[span_ids]

    suffixes, group_bounds = group_equal_substrings(
        np.frombuffer(content, np.uint8), window_size
    )
    min_ranks = np.empty_like(ranks)
    min_ranks[suffixes] = np.repeat(
        np.minimum.reduceat(ranks[suffixes], group_bounds[:-1]), np.diff(group_bounds)
    )
    is_repeat = (ranks > min_ranks)[positions]

    runs = run_bounds(span_ids, is_repeat)
    should_emit = is_repeat[runs[:-1]] | (spans["block"][0].as_py() < 0)
    firsts = runs[:-1][should_emit]
    lasts = runs[1:][should_emit] - 1
    run_span_ids = span_ids[firsts]
    begins = positions[firsts]
    ends = positions[lasts] + window_size
    unresolved = [
        None if repeat else content[begin:end]
        for repeat, begin, end in zip(is_repeat[firsts], begins, ends)
    ]
    shift = starts[run_span_ids] - bounds[run_span_ids]
    columns = [
        spans["document"].take(run_span_ids),
        begins + shift,
        ends + shift,
        pa.array(unresolved, pa.binary()),
    ]
    return pa.table(columns, names=["document", "start", "end", "unsettled"])


def _document_keys(spans: pa.Table) -> list[np.ndarray]:
    return [
        field.cast("int64").fill_null(0).to_numpy()
        for field in spans["document"].flatten()
    ]


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent ranges and collect them into a sorted array."""
    doc_window = Window.partitionBy("document").orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    flagged = ranges.withColumn(
        "opens", when(prev_max_end >= col("start"), None).otherwise(col("start"))
    )
    merged = flagged.withColumn("start", F.max("opens").over(doc_window)).groupBy(
        "document", "start"
    )
    merged = merged.agg(F.max("end").alias("end")).groupBy("document")
    return merged.agg(sort_array(collect_list(struct("start", "end"))))


def _remove_ranges(content: Column, removed: Column) -> Column:
    starts = array_prepend(removed["end"], lit(0).cast("bigint"))
    ends = array_append(removed["start"], length(content).cast("bigint"))

    # Cast to string: Spark strings preserve arbitrary bytes, and only strings can be joined in one pass.
    def concat_slices(data: Column) -> Column:
        slices = zip_with(
            starts,
            ends,
            lambda start, end: substring(data, start + 1, end - start).cast("string"),
        )
        return array_join(slices, "").cast("binary")

    # Wrap the content in a single-element array so Spark evaluates it once rather than once per slice.
    return transform(array(content), concat_slices)[0]
