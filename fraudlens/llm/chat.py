"""Format conversations of typed content parts as training text, with a loss mask and attachment records.

A turn becomes ``<turn><role>ROLE</role>PARTS</turn>`` followed by a newline. ``&`` and ``<`` are XML-escaped, so
text cannot be mistaken for a marker. An attachment becomes a placeholder such as ``<image n="1"/>``.

Only built-in Spark functions are used, so no Python runs on the executors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    format_string,
    get,
    left,
    length,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    replace,
    row_number,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from fraudlens.functions.numeric import as_column
from fraudlens.operators.lookups import lookup
from fraudlens.operators.ordering import Ranges, with_running_aggregates
from fraudlens.sources.workspace import materialise

PART = "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"
ASSISTANT = "assistant"
TURNS_PER_SEGMENT = 1024
MARKER_TOKENS_PER_TURN = 4

_OPEN = "<turn><role>"
_BODY = "</role>"
_CLOSE = "</turn>\n"
_TURN = f"(?s){_OPEN}([^<]*){_BODY}(.*?){_CLOSE}"
_TEXT_TOKEN = r"[\p{L}\p{M}\p{N}]+|\S"
_SORT_PREFIX_CHARS = 64


def text_parts(text: Column | str) -> Column:
    """Build the parts array for a text-only turn."""
    fields = [
        lit("text"),
        as_column(text).cast("string"),
        *(lit(None) for _ in range(5)),
    ]
    return array(struct(*fields).cast(PART))


def escape(text: Column) -> Column:
    """Escape ``&`` and ``<`` so the text contains no markers. Null becomes an empty string."""
    return replace(
        replace(coalesce(text, lit("")), lit("&"), lit("&amp;")), lit("<"), lit("&lt;")
    )


def unescape(text: Column) -> Column:
    return replace(replace(text, lit("&lt;"), lit("<")), lit("&amp;"), lit("&"))


@dataclass(frozen=True)
class PartVisitor:
    """Computes the token count for each part type. Subclass it to support another model's encoders.

    An attachment counts as at least one token, even if its size metadata is missing or invalid.
    """

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256

    def text(self, part: Column) -> Column:
        """Estimate the token count as one per word and one per other non-whitespace character."""
        return regexp_count(coalesce(part["text"], lit("")), lit(_TEXT_TOKEN))

    def image(self, part: Column) -> Column:
        return _at_least_one(part["width"] / self.patch_pixels) * _at_least_one(
            part["height"] / self.patch_pixels
        )

    def audio(self, part: Column) -> Column:
        return _at_least_one(part["seconds"] * self.tokens_per_second)

    def document(self, part: Column) -> Column:
        return _at_least_one(part["pages"]) * self.tokens_per_page

    def visit(self, part: Column) -> Column:
        """Return a part's ``kind``, escaped ``text``, ``uri`` and ``tokens``. Null or unknown types default to text."""
        handlers = {"image": self.image, "audio": self.audio, "document": self.document}
        kind = when(part["type"].isin(*handlers), part["type"]).otherwise("text")
        token_counts = [
            when(kind == name, handler(part)) for name, handler in handlers.items()
        ]
        tokens = coalesce(*token_counts, self.text(part))
        return struct(
            kind.alias("kind"),
            escape(part["text"]).alias("text"),
            part["uri"].alias("uri"),
            tokens.alias("tokens"),
        )


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    *,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    parts: Column | str = "parts",
    turns_per_segment: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Aggregate turns, each with a role and an array of ``PART``, into one formatted row per conversation.

    The output columns are ``conv_id``, ``segment``, ``segments``, ``n_turns``, ``formatted``, ``n_tokens``
    (including attachment tokens), ``loss_spans`` (zero-based ``start`` and ``length``, in code points, of each
    assistant text part) and ``attachments`` (``n``, ``kind``, ``uri``, ``tokens`` and the placeholder's ``start``).
    Other input columns are ignored. Conversations with more than ``turns_per_segment`` turns are split into
    several rows to avoid collecting them in one task. Character offsets and attachment numbers restart in each row.

    Rows with a null ID form one conversation. Null turn numbers sort last, and ties are broken by role and content.
    Duplicate rows are kept as separate turns. A null role, text or parts array is treated as empty.
    """
    parsed_parts = transform(
        coalesce(as_column(parts), array()).cast(f"array<{PART}>"), visitor.visit
    )
    df = turns.select(
        col(conversation).alias("conv_id"),
        col(turn).alias("turn"),
        coalesce(col(role).cast("string"), lit("")).alias("role"),
        parsed_parts.alias("parts"),
    )
    turn_counts = df.groupBy(struct("conv_id").alias("named")).agg(
        count("*").alias("size")
    )
    long_conversations = materialise(
        turn_counts.filter(col("size") > turns_per_segment)
    )
    single_segment_cols = {
        "segment": lit(0).cast("bigint"),
        "segments": lit(1).cast("bigint"),
    }
    if long_conversations.isEmpty():
        return _concat_segment_parts(df, single_segment_cols)

    joined_df = lookup(df, struct("conv_id"), long_conversations, "left")
    indexed_df = materialise(
        joined_df.dropna(subset="size").withColumn(
            "serial", monotonically_increasing_id()
        )
    )
    sort_keys = [*_turn_sort_keys(), "serial"]
    partitioned_df = Ranges.sampled_from(
        indexed_df, [xxhash64("conv_id"), *sort_keys]
    ).assign(indexed_df.withColumn("one", lit(1)))
    segment_cols = {
        "segment": expr(f"coalesce(one_before, 0) DIV {turns_per_segment:d}"),
        "segments": ceil(col("size") / turns_per_segment),
    }
    segmented_df = materialise(
        _concat_segment_parts(
            with_running_aggregates(
                partitioned_df, F.sum, ["one"], by=["conv_id"], order=sort_keys
            ),
            segment_cols,
        )
    )
    return _concat_segment_parts(
        joined_df.filter(col("size").isNull()), single_segment_cols
    ).union(segmented_df)


def read_turns(formatted: Column | str) -> Column:
    """Parse formatted text into the unescaped ``role`` and ``text`` of each turn. Placeholders are preserved."""
    roles, texts = (
        transform(regexp_extract_all(formatted, lit(_TURN), group), unescape)
        for group in (1, 2)
    )
    return zip_with(
        roles, texts, lambda role, text: struct(role.alias("role"), text.alias("text"))
    )


def extract_loss_text(formatted: Column | str, spans: Column | str) -> Column:
    """Return the unescaped text covered by the loss mask, concatenated without separators."""
    substrings = transform(
        spans, lambda span: substring(formatted, span["start"] + 1, span["length"])
    )
    return unescape(array_join(substrings, ""))


def _at_least_one(value: Column) -> Column:
    return when((value > 0) & (value < 2**31), ceil(value)).otherwise(lit(1))


def _turn_sort_keys() -> list[Column]:
    """Return bounded-size sort keys that define a total order over distinct turns."""
    prefixes = [
        left(text, lit(_SORT_PREFIX_CHARS))
        for text in (col("role"), get("parts.text", 0))
    ]
    return [col("turn").isNull(), col("turn"), *prefixes, xxhash64("role", "parts")]


def _concat_segment_parts(df: DataFrame, segment_cols: dict[str, Column]) -> DataFrame:
    """Concatenate each segment's parts in order. The window functions and the aggregation share one shuffle."""
    group_keys = ["conv_id", "segment", "segments"]
    window = Window.partitionBy(*group_keys)
    ranked_df = df.withColumns(segment_cols).withColumn(
        "place", row_number().over(window.orderBy(*_turn_sort_keys()))
    )
    parts_df = ranked_df.select(
        *group_keys,
        "place",
        "role",
        size("parts").alias("count"),
        posexplode_outer("parts"),
    )
    parts_df = (
        parts_df.select("*", "col.*")
        .drop("col")
        .fillna({"pos": 0, "kind": "text", "text": "", "tokens": 0})
    )

    running_window = window.orderBy("place", "pos").rowsBetween(
        Window.unboundedPreceding, 0
    )
    is_text = col("kind") == "text"
    header = concat(lit(_OPEN), escape(col("role")), lit(_BODY))
    parts_df = parts_df.withColumn(
        "n", count_if(~is_text).over(running_window)
    ).withColumns(
        {
            "before": when(col("pos") == 0, header).otherwise(""),
            "text": when(is_text, col("text")).otherwise(
                format_string('<%s n="%d"/>', "kind", "n")
            ),
            "after": when(col("pos") >= col("count") - 1, _CLOSE).otherwise(""),
        }
    )
    rendered = concat("before", "text", "after")
    parts_df = parts_df.withColumn(
        "start",
        F.sum(length(rendered)).over(running_window) - length("text") - length("after"),
    )

    def collect_sorted(condition: Column, *fields: Column | str) -> Column:
        return sort_array(collect_list(when(condition, struct(*fields))))

    is_loss_span = is_text & (col("role") == ASSISTANT) & (col("text") != "")
    return parts_df.groupBy(*group_keys).agg(
        F.max("place").cast("bigint").alias("n_turns"),
        array_join(
            collect_sorted(lit(True), "place", "pos", rendered.alias("text"))["text"],
            "",
        ).alias("formatted"),
        (F.sum("tokens") + MARKER_TOKENS_PER_TURN * F.max("place")).alias("n_tokens"),
        collect_sorted(is_loss_span, "start", length("text").alias("length")).alias(
            "loss_spans"
        ),
        collect_sorted(~is_text, "n", "kind", "uri", "tokens", "start").alias(
            "attachments"
        ),
    )
