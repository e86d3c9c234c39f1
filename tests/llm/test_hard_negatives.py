"""Test hard-negative mining against a brute-force reference that ranks all pairs for each anchor."""

import math
import random
from itertools import count, islice

import pytest
from pyspark.sql.functions import col, lit

from marketloom.llm import corpus, queries, queries_sql
from marketloom.llm.hard_negatives import (
    NEGATIVE,
    POSITIVE,
    MiningRules,
    mine_hard_negatives,
    walk_windows,
)
from tests.builders import make_df
from tests.compare import assert_same_rows, run_sql, sample_data

EMBEDDINGS_SCHEMA = "vec_id bigint, label string, embedding array<double>"


def reference_triplets(rows, is_anchor):
    points = {}
    for vec_id, label, vector in rows:
        if None not in (vec_id, label, vector) and all(
            x is not None and abs(x) < 1e9 for x in vector
        ):
            points[vec_id] = min((label, vector), points.get(vec_id, (label, vector)))
    for anchor in filter(is_anchor, points):
        label, vector = points[anchor]
        scores = {
            candidate: sum(
                math.floor(256 * x) * math.floor(256 * y)
                for x, y in zip(vector, points[candidate][1])
            )
            for candidate in points.keys() - {anchor}
        }
        ranked = sorted(scores, key=lambda candidate: (-scores[candidate], candidate))
        for positive in [
            candidate for candidate in ranked if points[candidate][0] == label
        ][:5]:
            positive_score, negatives = scores[positive], (
                candidate for candidate in ranked if points[candidate][0] != label
            )
            hard_negatives = [
                candidate
                for candidate in negatives
                if 80 * positive_score
                <= 100 * scores[candidate]
                <= 100 * positive_score
            ]
            yield from (
                (anchor, positive, rank, candidate, positive_score, scores[candidate])
                for rank, candidate in enumerate(hard_negatives[:5], 1)
            )


def make_edge_case_rows():
    rng = random.Random(5)
    # Low-cardinality components produce many tied scores, and a third of the rows share one vector.
    rows = [
        (i, rng.choice("aabc"), [rng.randint(-2, 3) / 4 for _ in range(3)])
        for i in range(-100, 200)
    ]
    rows += [(i, rng.choice("abc"), [0.5, 0.5, 0.5]) for i in range(200, 350)]
    rows += [
        (400, "a", [0.0] * 3),
        (410, "b", []),
        (420, "c", [0.7]),
        (430, "a", [0.3] * 3000),
        (440, "alone", [1.0]),
    ]
    rows += [(450, "far", [1.0, 0, 0]), (451, "far", [-1.0, 0, 0])]
    rows += [(2**63 - 8, "a", [0.75] * 3), (-(2**63), "b", [0.7] * 3)]
    rows += [
        (460, "big", [4e6 + 1 / 256]),
        (461, "big", [4e6 + 3 / 256]),
        (462, "a", [4e6 + 2 / 256]),
    ]
    invalid_vectors = [None, [None, 1.0], [math.nan], [math.inf], [1e300]]
    rows += [
        (500 + 10 * index, "a", vector) for index, vector in enumerate(invalid_vectors)
    ]
    return rows + [
        (600, None, [0.5] * 3),
        (None, "b", [0.5] * 3),
        *rows[:40],
        (0, "z", [9.0] * 3),
    ]


@pytest.mark.parametrize(
    "rules",
    [MiningRules(), MiningRules(anchor_block=30, row_block=100)],
    ids=["whole", "blocks"],
)
def test_triplets_match_brute_force_on_edge_cases(spark, rules):
    colliding_columns = {
        name: lit(name)
        for name in (
            "vector",
            "point",
            "is_anchor",
            "windows",
            "row_block",
            "key",
            "rank",
        )
    }
    triplets = mine_hard_negatives(
        make_df(EMBEDDINGS_SCHEMA, make_edge_case_rows()).withColumns(
            colliding_columns
        ),
        col("vec_id") % 10 == 0,
        rules,
    )
    expected = sorted(
        reference_triplets(make_edge_case_rows(), lambda vec_id: vec_id % 10 == 0)
    )
    assert {400, 410, 420, 430, 460} <= {triplet[0] for triplet in expected}
    assert sorted(map(tuple, triplets.collect())) == expected


def test_triplets_match_reference_sql_on_sample_data(spark):
    data_dir = sample_data("sf0.1")
    triplets = queries.triplet_report(corpus.read_table(spark, data_dir, "embeddings"))
    assert_same_rows(triplets, run_sql(queries_sql.HARD_NEGATIVES, data_dir))


def test_empty_input_returns_no_triplets(spark):
    assert queries.triplet_report(make_df(EMBEDDINGS_SCHEMA, [])).collect() == []


def test_score_windows_have_inclusive_bounds_and_yield_lazily():
    def generate_pairs():
        yield from [
            (7, 101, NEGATIVE, 1),
            (7, 100, POSITIVE, 9),
            (7, 100, NEGATIVE, 2),
            (7, 98, POSITIVE, 8),
        ]
        yield from ((7, 80 - step, NEGATIVE, 10 + step) for step in count())

    expected = [
        (7, 9, 1, 2, 100, 100),
        (7, 9, 2, 10, 100, 80),
        (7, 8, 1, 10, 98, 80),
        (7, 8, 2, 11, 98, 79),
    ]
    assert list(islice(walk_windows(generate_pairs(), MiningRules()), 4)) == expected
