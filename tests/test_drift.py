import numpy as np

from fraudlens.operators.drift import ks_distances
from tests.support import INF, NAN, assert_same_rows, create_df

FEATURES = ["wide", "within_one_bin", "tied"]
SCHEMA = ", ".join(f"{name} double" for name in FEATURES)


def generate_rows(seed: int, count: int, shift: float) -> np.ndarray:
    noise = np.random.default_rng(seed).normal(shift, size=(3, count))
    return np.column_stack(
        [1000 * noise[0], 5000 + noise[1] / 1000, np.round(noise[2])]
    )


def compute_ks_statistic(sample_a: np.ndarray, sample_b: np.ndarray) -> float:
    return max(
        abs(np.mean(sample_a <= x) - np.mean(sample_b <= x))
        for x in np.concatenate([sample_a, sample_b])
    )


def test_ks_distance_is_max_difference_between_empirical_cdfs(spark, many_ranges):
    baseline_rows = generate_rows(0, 700, 0.0)
    rows_by_day = {
        1: baseline_rows,
        2: generate_rows(1, 300, 0.0),
        3: generate_rows(2, 300, 0.5),
        4: generate_rows(3, 1, -50.0),
    }
    invalid_row = (NAN, INF, None)
    baseline_df = create_df(spark, [*baseline_rows.tolist(), invalid_row], SCHEMA)
    current_rows = [
        (day, *row) for day, rows in rows_by_day.items() for row in rows.tolist()
    ] + [(2, *invalid_row), (5, *invalid_row)]
    assert_same_rows(
        ks_distances(
            baseline_df,
            create_df(spark, current_rows, f"day int, {SCHEMA}"),
            FEATURES,
            "day",
        ),
        [
            (
                day,
                name,
                len(baseline_rows),
                len(rows),
                compute_ks_statistic(baseline_rows[:, index], rows[:, index]),
            )
            for day, rows in rows_by_day.items()
            for index, name in enumerate(FEATURES)
        ],
    )
