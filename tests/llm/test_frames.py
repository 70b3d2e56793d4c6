import random

import numpy as np
import pytest

from fraudlens.llm import frames
from fraudlens.llm.components import connected_components
from fraudlens.llm.copies import row_digest
from fraudlens.llm.frames import broadcast_model
from tests.llm.corpus import find_connected_components
from tests.support import as_tuples, create_df


def test_broadcast_rejects_oversized_model(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_MODEL_BYTES", 1000)
    with pytest.raises(ValueError, match="too large"):
        broadcast_model(spark, np.zeros(1000))


def test_row_digest_distinguishes_null_positions(spark):
    rows = [
        ("a", None, [1, None]),
        (None, "a", [1, None]),
        ("a", None, [None, 1]),
        ("a", None, [1, None]),
    ]
    df = create_df(spark, rows, "x string, y string, z array<int>")
    assert df.select(row_digest(df)).distinct().count() == 3


def test_connected_components_of_chain_star_and_random_graphs(spark, either_scale):
    rng = random.Random(1)
    edges = (
        [(n, n + 1) for n in range(80)]
        + [(100, n) for n in range(101, 140)]
        + [(150, 150)]
    )
    edges += [(rng.randrange(200, 280), rng.randrange(200, 280)) for _ in range(50)]
    node_labels = as_tuples(
        connected_components(create_df(spark, edges, "a bigint, b bigint"))
    )
    nodes = [node for node, _ in node_labels]
    assert sorted(nodes) == sorted({node for edge in edges for node in edge})
    assert find_connected_components(nodes, node_labels) == find_connected_components(
        nodes, edges
    )
    assert len({label for _, label in node_labels}) == len(
        set(find_connected_components(nodes, edges).values())
    )
