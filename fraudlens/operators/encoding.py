"""Turn table columns into model inputs: category indexes, feature arrays, scales and class weights."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    stddev_pop,
    when,
)

from fraudlens.functions.numeric import is_finite
from fraudlens.operators.lookups import lookup
from fraudlens.operators.ordering import with_rank
from fraudlens.operators.partitioning import broadcast_if_small
from fraudlens.sources.workspace import materialise


@dataclass(frozen=True, eq=False)
class CategoryIndex:
    """A zero-based index of a column's values, by descending frequency with ties in code point order.

    Matches Spark ML's ``StringIndexer``, but is stored as a lookup table so that it also scales to
    uncleaned, high-cardinality columns.
    """

    column: str
    table: DataFrame
    size: int

    @classmethod
    def learn(cls, df: DataFrame, column: str) -> "CategoryIndex":
        counts = materialise(
            df.filter(col(column).isNotNull())
            .groupBy(column)
            .agg(count("*").alias("_rows"))
        )
        ranked = with_rank(counts, "_rank", [-col("_rows"), column])
        table = materialise(
            ranked.select(column, (col("_rank") - 1).cast("int").alias("_index"))
        )
        return cls(column, table, counts.count())

    def encode(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the index as ``output_col``. Null and unseen values map to the reserved index ``size``."""
        indexed = lookup(df, self.column, self.table, "left")
        return indexed.select(
            *df.columns, coalesce("_index", lit(self.size)).alias(output_col)
        )


def fixed_index_sql(column: str, values: Sequence[str], default: int = 0) -> str:
    """Build SQL that maps a value to its index in a fixed list. As a string, it can be saved inside a model."""
    cases = " ".join(
        f"WHEN {value!r} THEN {index}" for index, value in enumerate(values)
    )
    return f"CASE `{column}` {cases} ELSE {default} END"


def with_feature_list(
    df: DataFrame, features: Sequence[str], output_col: str = "features"
) -> DataFrame:
    """Assemble the features into an array of doubles, dropping rows with a null or NaN feature."""
    feature_array = array(*(col(name).cast("double") for name in features))
    return df.dropna(subset=list(features)).withColumn(output_col, feature_array)


def feature_scales(df: DataFrame, features: Sequence[str]) -> dict[str, float]:
    """Return the population standard deviation of each feature, or 1 if it is constant."""
    stddevs = df.agg(
        *(when(F.min(name) < F.max(name), stddev_pop(name)) for name in features)
    ).first()
    return {name: stddev or 1.0 for name, stddev in zip(features, stddevs)}


def with_scaled_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Keep the rows with finite features and add ``<feature>_scaled``: unit standard deviation, not centred."""
    finite_rows = df.filter(is_finite(*features))
    scales = feature_scales(finite_rows, features)
    return finite_rows.withColumns(
        {f"{name}_scaled": col(name) / scale for name, scale in scales.items()}
    )


def class_sizes(df: DataFrame, label: str) -> tuple[int, int]:
    """Return the row counts for labels 0 and 1, in that order."""
    return tuple(df.agg(count_if(col(label) == 0), count_if(col(label) == 1)).first())


def with_class_weights(
    df: DataFrame, label: str, output_col: str = "weight"
) -> DataFrame:
    """Keep the labelled rows and add balanced class weights: equal total weight per class and a mean of 1."""
    labelled = df.filter(col(label).isNotNull())
    sizes = broadcast_if_small(
        labelled.groupBy(label).agg(count("*").alias("_class_size"))
    )
    mean_size = sizes.agg(avg("_class_size")).first()[0]
    weight = lit(mean_size).cast("double") / col("_class_size")
    return labelled.join(sizes, label).select(*df.columns, weight.alias(output_col))
