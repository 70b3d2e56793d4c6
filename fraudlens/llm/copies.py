"""Process rows through narrow projections so their text is shuffled at most once, even without a unique key."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    min_by,
    sequence,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    MapType,
    StructType,
    UserDefinedType,
    VariantType,
)

from fraudlens.llm.frames import digest, sparse_lookup
from fraudlens.llm.text import utf8
from fraudlens.operators.lookups import field_column, lookup, unique_column_names
from fraudlens.operators.partitioning import COPIES_PER_SHARE, num_shuffle_partitions
from fraudlens.sources.workspace import materialise

_NESTED = (ArrayType, MapType, StructType, VariantType, UserDefinedType)
_EXACT_JSON = dict.fromkeys(
    ["timestampFormat", "timestampNTZFormat"], "yyyy-MM-dd HH:mm:ss.SSSSSS[XXX]"
)


@dataclass(frozen=True, eq=False)
class Corpus:
    """A table of texts, with a ``document`` struct that identifies and orders them despite null or duplicate keys.

    Documents sort by integer key (``id``), nulls last, then by text hash (``tie``). Rows with the same key and text
    are one document. If all keys are unique the hash is set to 0, so identifying a row does not read its text.
    """

    rows: DataFrame
    document: Column
    content: Column
    has_repeats: bool

    @classmethod
    def of(cls, df: DataFrame, key: str, text: str) -> "Corpus":
        doc_id = col(key).cast("bigint").alias("id")
        has_duplicates = (
            not df.select(doc_id).groupBy("id").count().filter("count > 1").isEmpty()
        )
        tiebreaker = xxhash64(utf8(text)) if has_duplicates else lit(0).cast("bigint")
        return cls(
            df,
            struct(doc_id.isNull().alias("unnamed"), doc_id, tiebreaker.alias("tie")),
            utf8(text),
            has_duplicates,
        )

    def texts(self) -> DataFrame:
        """Return each row's ``document`` key and its ``text`` as bytes."""
        return self.rows.select(
            self.document.alias("document"), self.content.alias("text")
        )

    def texts_of(self, stored: DataFrame) -> DataFrame:
        """Join ``text`` onto a materialised DataFrame whose first column holds unique document keys."""
        matched_df = sparse_lookup(
            self.texts(), col("document"), stored, "inner", skewed=self.has_repeats
        )
        return (
            matched_df.dropDuplicates(["document"]) if self.has_repeats else matched_df
        )

    def annotated(self, stored: DataFrame) -> DataFrame:
        """Left join the corpus to a materialised DataFrame whose first column holds unique document keys."""
        return sparse_lookup(
            self.rows, self.document, stored, "left", skewed=self.has_repeats
        )


def row_digest(df: DataFrame) -> Column:
    """Return a digest that two rows share only if they are equal in every column."""
    values = [
        (
            to_json(struct(field_column(field)), _EXACT_JSON)
            if isinstance(field.dataType, _NESTED)
            else field_column(field)
        )
        for field in df.schema
    ]
    return digest(*values, *(value.isNull() for value in values))


def deduplicate_by_key(df: DataFrame, key: Column) -> DataFrame:
    """Return one ``row`` struct per ``key``, chosen deterministically by the smallest row digest."""
    keyed_df = df.select(
        key.alias("key"), struct("*").alias("row"), row_digest(df).alias("digest")
    )
    return keyed_df.groupBy("key").agg(min_by("row", "digest").alias("row"))


def build_row_proxies(df: DataFrame, **columns: Column) -> DataFrame:
    """Materialise a narrow proxy per row: ``row`` (digest), ``copy`` (zero-based duplicate index) and ``columns``."""
    narrow_df = df.select(
        row_digest(df).alias("row"),
        *(value.alias(name) for name, value in columns.items())
    )
    counts_df = narrow_df.groupBy(*narrow_df.columns).agg(
        (count("*") - 1).alias("last_copy")
    )
    chunks_df = counts_df.withColumn(
        "first_copy", explode(sequence(lit(0), "last_copy", lit(COPIES_PER_SHARE)))
    )
    repartitioned_df = chunks_df.repartition(
        num_shuffle_partitions(df.sparkSession), "row", "first_copy"
    )
    copy_indices = sequence(
        "first_copy", least(col("first_copy") + COPIES_PER_SHARE - 1, col("last_copy"))
    )
    return materialise(
        repartitioned_df.select("row", explode(copy_indices).alias("copy"), *columns)
    )


def seeded_row_hash(seed: str) -> Column:
    """Return a seeded 64-bit hash of a proxy's ``key`` (or its row digest, if null) and duplicate index."""
    return xxhash64(
        lit(seed),
        coalesce(col("key").cast("string"), col("row.high").cast("string")),
        "copy",
    )


def join_proxy_columns(df: DataFrame, proxy_df: DataFrame, *names: str) -> DataFrame:
    """Join the named proxy columns back onto the full rows, which are deduplicated before their only shuffle."""
    (temp_col,) = unique_column_names(df, 1)
    proxy_df = materialise(proxy_df.select("row", struct(*names).alias(temp_col)))
    joined_df = lookup(
        proxy_df, "row", deduplicate_by_key(df, row_digest(df)), may_broadcast=False
    )
    return (
        joined_df.select("row.*", temp_col)
        .withColumns({name: col(temp_col)[name] for name in names})
        .drop(temp_col)
    )
