"""Property-based tests for invariants that hold for any input."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linkwalk import Walk, gini
from linkwalk.functions.formatting import format_six_decimals
from linkwalk.functions.numbers import to_significant_digits
from linkwalk.ranking.walk import JUMP_MODELS
from linkwalk.runtime.session import create_local_dataframe
from linkwalk.sources.gml_text import graph_entries
from tests import brute_force as plain
from tests.compare import as_dict, collect_rows

deterministic_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=60
)
vertex = st.integers(0, 7)
networks = st.lists(
    st.tuples(vertex, vertex, st.sampled_from([0.0, 1.0, 2.5, 1e6])),
    min_size=1,
    max_size=16,
).map(plain.Network.of)


@deterministic_settings
@given(
    st.lists(st.text(), unique=True, max_size=5),
    st.sampled_from([" ", "\r\n", '\t# ] "\n']),
)
def test_labels_round_trip_through_gml(labels, separator):
    def quote(label):
        return '"' + "".join(f"&#{ord(c)};" if c in '"&\n' else c for c in label) + '"'

    nodes = [
        ["node", "[", "id", str(i), "label", quote(label), "]"]
        for i, label in enumerate(labels)
    ]
    text = separator.join(
        ["graph", "[", *(token for node in nodes for token in node), "]"]
    )
    assert [node["label"] for node in graph_entries(text)["nodes"]] == labels


@settings(deterministic_settings, max_examples=6)
@given(
    st.lists(
        st.lists(st.integers(0, 6).map(float), min_size=1), min_size=8, max_size=20
    )
)
def test_sort_based_gini_matches_pairwise_definition(spark, groups):
    groups = [*groups, [1.0, 2.0, 3.0, 4.0], [0.0, 0.0, 0.0, 1.0], [0.1] * 50, [0.0]]
    rows = [
        (key, i, score)
        for key, scores in enumerate(groups)
        for i, score in enumerate(scores)
    ]
    actual_df = gini(
        create_local_dataframe(spark, rows, "key int, id int, score double"), ["key"]
    )
    expected = {key: plain.gini(scores) for key, scores in enumerate(groups)}
    assert list(expected.values())[-4:] == [0.25, 0.75, 0.0, None]
    assert as_dict(actual_df.select("key", "gini")) == pytest.approx(expected)


def make_edge_case_numbers():
    rng = np.random.default_rng(5)
    midpoints = (
        np.concatenate([np.arange(50), rng.integers(0, 10**9, 3000)]) + 0.5
    ) / 1e6
    log_uniform = 10.0 ** rng.uniform(-12, 25, 3000)
    boundaries = [
        0.0,
        5e-324,
        0.9999995,
        2.0**53,
        2.0**63,
        2.0**63 - 1024,
        1.7976931348623157e308,
    ]
    near_midpoints = [np.nextafter(midpoints, 0), np.nextafter(midpoints, np.inf)]
    return np.concatenate(
        [midpoints, *near_midpoints, log_uniform, np.arange(300) / 128, boundaries]
    ).tolist()


def test_format_six_decimals_matches_python(spark):
    numbers_df = create_local_dataframe(
        spark, [(x,) for x in make_edge_case_numbers()], "x double"
    ).repartition(2)
    for number, text in collect_rows(
        numbers_df.select("x", format_six_decimals(F.col("x")))
    ):
        assert text == f"{number:.6f}"


def test_to_significant_digits_matches_python(spark):
    values = [
        *(10.0 ** np.random.default_rng(1).uniform(-13, 3, 2000)),
        1e-4,
        9.9999999999e-5,
    ]
    numbers_df = create_local_dataframe(spark, [(x,) for x in values], "x double")
    for number, rounded in collect_rows(
        numbers_df.select("x", to_significant_digits(F.col("x")))
    ):
        assert rounded == float(f"{number:.8e}")
