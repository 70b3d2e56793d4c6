import math
from random import Random

from pyspark.sql.functions import col, lit

from fraudlens.operators import outliers
from fraudlens.operators.outliers import QUARTILES, outlier_counts
from fraudlens.sources.workspace import materialise
from tests.support import INF, NAN, assert_same_rows, create_df


def test_outlier_counts_match_sorted_reference_across_many_ranges(spark, many_ranges):
    rng = Random(1)
    groups = {
        "spread": [rng.choice([-1, 1]) * rng.lognormvariate(0, 2) for _ in range(401)],
        "tied": [rng.choice([0.0, -0.0, 0.0, 0.0, 7.0]) for _ in range(202)],
        "single": [3.0, NAN, INF, None],
        None: [float(rng.randrange(30)) for _ in range(99)],
    }

    def compute_expected_stats(values):
        finite_rows = sorted(
            (x, n % 3 == 0)
            for n, x in enumerate(values)
            if x is not None and math.isfinite(x)
        )
        q1, median, q3 = (
            finite_rows[math.ceil(k * len(finite_rows) / 4) - 1][0] for k in (1, 2, 3)
        )
        fences = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        low_labels = [is_fraud for x, is_fraud in finite_rows if x < fences[0]]
        high_labels = [is_fraud for x, is_fraud in finite_rows if x > fences[1]]
        fraud_count = sum(is_fraud for _, is_fraud in finite_rows)
        return (
            len(finite_rows),
            fraud_count,
            q1,
            median,
            q3,
            *fences,
            len(low_labels),
            len(high_labels),
            sum(low_labels + high_labels),
        )

    rows = [
        (name, x, (1, 0, None)[n % 3])
        for name, values in groups.items()
        for n, x in enumerate(values)
    ]
    result_df = outlier_counts(
        create_df(spark, rows, "kind string, x double, label int"),
        "kind",
        ["x"],
        col("label") == 1,
    )
    assert_same_rows(
        result_df,
        [
            (name, "x", *compute_expected_stats(values))
            for name, values in groups.items()
        ],
    )


def test_quartiles_do_not_materialise_all_distinct_values(spark, monkeypatch):
    materialised_dfs = []

    def materialise_and_record(df):
        materialised_dfs.append(materialise(df))
        return materialised_dfs[-1]

    monkeypatch.setattr(outliers, "materialise", materialise_and_record)
    input_df = spark.range(1, 20_001).selectExpr(
        "'all' AS kind", "double(id) AS x", "double(-id) AS y"
    )
    result_df = outlier_counts(input_df, "kind", ["x", "y"], lit(False)).select(
        "feature", *QUARTILES
    )
    assert_same_rows(
        result_df,
        [("x", 5000.0, 10_000.0, 15_000.0), ("y", -15_001.0, -10_001.0, -5001.0)],
    )
    assert max(df.count() for df in materialised_dfs) <= 20_000
