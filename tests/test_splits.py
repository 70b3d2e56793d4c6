import math
from collections import Counter

from pyspark.ml.feature import StringIndexer
from pyspark.sql.functions import lit, xxhash64

from fraudlens.operators import splits
from fraudlens.operators.encoding import CategoryIndex, with_scaled_features
from fraudlens.plans.encoding import holdout_split, stratified_split
from tests.support import (
    NAN,
    as_tuples,
    assert_same_rows,
    create_df,
    transaction,
    write_table,
)


def test_holdout_is_about_20_percent_of_distinct_rows_per_group(spark, data_dir):
    split_pdf = holdout_split(spark, data_dir).distinct().toPandas()
    assert not split_pdf.drop(columns="split").duplicated().any()
    groups = [
        group
        for column in ("type", "isfraud")
        for _, group in split_pdf.groupby(column, dropna=False)
    ]
    for group in (split_pdf, *groups):
        assert (
            abs((group.split == "test").sum() - 0.2 * len(group))
            <= 2 * math.sqrt(len(group)) + 1
        )


def test_split_assignment_is_stable_when_table_changes(spark):
    rows = [
        transaction(step=step, amount=amount)
        for step in range(50)
        for amount in (1.0, NAN, None)
    ]
    original_split_df = splits.with_holdout_split(
        create_df(spark, rows, "transactions")
    )
    extended_df = create_df(
        spark, [transaction(step=99), *rows[::-1], *rows], "transactions"
    ).repartition(3)
    assert_same_rows(
        splits.with_holdout_split(extended_df).where("step < 99").distinct(),
        original_split_df,
    )


def test_split_assignment_ignores_sign_of_zero_and_nan(spark):
    rows = [
        transaction(step=step, amount=amount)
        for step in range(50)
        for amount in (0.0, -0.0, NAN, -NAN)
    ]
    assert (
        splits.with_holdout_split(create_df(spark, rows, "transactions"))
        .distinct()
        .count()
        == 100
    )


def test_stratified_split_holds_out_lowest_hashes_per_class(spark, tmp_path):
    labels = [0] * 1001 + [1] * 10 + [2] * 2 + [3] + [None] * 5
    write_table(
        tmp_path,
        "labelled_payments",
        [(key, NAN, None, 0.5, label) for key, label in enumerate(labels)],
    )
    rows = (
        stratified_split(spark, str(tmp_path))
        .orderBy(xxhash64(lit(splits.SEED), "transaction_id"))
        .collect()
    )

    assert Counter(row.is_fraud for row in rows) == {0: 1001, 1: 10, 2: 2, 3: 1}
    for label, test_count in {0: 250, 1: 3, 2: 1, 3: 0}.items():
        assignments = [row.split for row in rows if row.is_fraud == label]
        assert assignments == ["test"] * test_count + ["train"] * (
            len(assignments) - test_count
        )


def test_category_index_matches_string_indexer(spark):
    train_df = create_df(
        spark,
        [(value,) for value in ["b", "a", "c", "c", None, None, None]],
        "kind string",
    )
    test_df = create_df(
        spark, [(value,) for value in ["a", "b", "c", "new", None]], "kind string"
    )
    indexer_model = StringIndexer(
        inputCol="kind", outputCol="index", handleInvalid="keep"
    ).fit(train_df)
    assert_same_rows(
        CategoryIndex.learn(train_df, "kind").encode(test_df, "index"),
        indexer_model.transform(test_df),
    )


def test_constant_feature_is_not_scaled(spark):
    df = create_df(spark, [(0.1, -2.0), (0.1, 2.0), (0.1, NAN)], "a double, b double")
    assert as_tuples(
        with_scaled_features(df, ["a", "b"]).select("a_scaled", "b_scaled")
    ) == [(0.1, -1.0), (0.1, 1.0)]
