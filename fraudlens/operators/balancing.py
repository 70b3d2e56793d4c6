"""Balance a binary training set by undersampling the majority class or oversampling the minority class."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    floor,
    get,
    inline,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from fraudlens.operators.encoding import class_sizes, feature_scales
from fraudlens.operators.lookups import lookup
from fraudlens.operators.neighbours import nearest_neighbours
from fraudlens.operators.partitioning import COPIES_PER_SHARE, num_shuffle_partitions
from fraudlens.operators.splits import SEED, with_class_samples
from fraudlens.sources.workspace import materialise

NEIGHBOURS = 5


def with_undersampling(
    df: DataFrame, label: str, key: str, seed: int = SEED
) -> DataFrame:
    """Add ``is_kept``: true for the minority class (0 or 1) and an equal-sized random sample of the majority."""
    minority_size = min(class_sizes(df, label))
    sampling_hash = xxhash64(lit("undersampling"), lit(seed), key)
    return with_class_samples(
        df, label, key, sampling_hash, lambda size: lit(minority_size), "is_kept"
    )


def synthetic_positives(
    df: DataFrame, features: Sequence[str], label: str, key: str, seed: int = SEED
) -> DataFrame:
    """Generate synthetic rows of class 1 with SMOTE (Chawla, Bowyer, Hall and Kegelmeyer, 2002).

    Given m positives and n negatives, each positive (``base_id``) yields floor(n / m) - 1 rows (``copy_no``),
    or none if m < 2. Each row is interpolated by a random ``fraction`` towards a random choice (``neighbour_id``)
    of the base row's five nearest positive neighbours. ``radius`` is the distance to the farthest of these.
    Distances use features scaled to unit standard deviation. Features must be finite and the key unique.
    """
    negatives, positives = class_sizes(df, label)
    num_copies = max(negatives // positives - 1, 0) if positives > 1 else 0
    point = array(
        *(col(name) / scale for name, scale in feature_scales(df, features).items())
    )
    values = struct(*(col(name).cast("double").alias(name) for name in features))
    minority = df.filter((col(label) == 1) & lit(num_copies > 0))
    minority = materialise(
        minority.select(
            col(key).cast("bigint").alias("id"),
            point.alias("point"),
            values.alias("base"),
        )
    )

    neighbours = nearest_neighbours(minority, NEIGHBOURS).select(
        col("id").alias("base_id"), "base", inline("neighbours")
    )
    neighbour_features = lookup(
        materialise(neighbours),
        "id",
        minority.select("id", col("base").alias("values")),
    )
    choices = sort_array(collect_list(struct("id", "values"))).alias("choices")
    base_rows = neighbour_features.groupBy("base_id", "base").agg(
        F.max("distance").alias("radius"), choices
    )
    batches = base_rows.withColumn(
        "first",
        explode(sequence(lit(1), lit(max(num_copies, 1)), lit(COPIES_PER_SHARE))),
    )
    copy_numbers = sequence(
        "first", least(col("first") + COPIES_PER_SHARE - 1, lit(num_copies))
    ).cast("array<bigint>")
    repartitioned = batches.repartition(
        num_shuffle_partitions(df.sparkSession), "base_id", "first"
    )

    def sample_uniform(salt: str) -> Column:
        return (
            shiftrightunsigned(xxhash64(lit(salt), lit(seed), "base_id", "copy_no"), 11)
            / 2.0**53
        )

    base = col("base")
    fraction = sample_uniform("fraction")
    neighbour = get(
        "choices", floor(sample_uniform("neighbour") * F.size("choices")).cast("int")
    )
    return repartitioned.withColumn("copy_no", explode(copy_numbers)).select(
        "base_id",
        "copy_no",
        neighbour["id"].alias("neighbour_id"),
        "radius",
        fraction.alias("fraction"),
        *(
            (base[name] + fraction * (neighbour["values"][name] - base[name])).alias(
                name
            )
            for name in features
        ),
    )


def with_synthetic_rows(
    df: DataFrame, synthetic: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Append the ``synthetic_positives`` output, flagged by ``is_synthetic``. Synthetic rows have a null key."""
    labelled_synthetic = synthetic.select(
        *features, lit(1).alias(label), lit(True).alias("is_synthetic")
    )
    return df.withColumn("is_synthetic", lit(False)).unionByName(
        labelled_synthetic, allowMissingColumns=True
    )
