"""Hard negatives against a comparison of all pairs. All vectors are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from isoterma.llm import negatives

SCHEMA = "vec_id long, embedding array<double>, label int, rank string"


def brute_force(rows, anchors):
    whole = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label, _ in rows}
    found = set()
    for anchor in anchors:
        label, vector = whole[anchor]
        score = {i: sum(a * b for a, b in zip(vector, v, strict=True)) for i, (_, v) in whole.items() if len(v) == len(vector)}
        order = sorted((i for i in score if i != anchor), key=lambda i: (-score[i], i))
        for p in [i for i in order if whole[i][0] == label][:5]:
            close = [i for i in order if whole[i][0] != label and 80 * score[p] <= 100 * score[i] <= 100 * score[p]][:5]
            found |= {(anchor, p, rank, i, score[p], score[i]) for rank, i in enumerate(close, 1)}
    return found


@pytest.mark.parametrize("scale", [1, 800])
def test_negatives_match_a_comparison_of_all_pairs(spark, monkeypatch, scale):
    monkeypatch.setattr(negatives, "ANCHORS", 5)
    monkeypatch.setattr(negatives, "SHARE", 40)
    monkeypatch.setattr(negatives, "FIELDS", 16)
    pick = np.random.default_rng(2)
    vectors = np.repeat(pick.standard_normal((12, 8)), 20, axis=0) + 0.2 * pick.standard_normal((240, 8))
    rows = [(i, (scale * v).tolist(), i % 3, "x") for i, v in enumerate(vectors)]
    rows += [(300 + i, rows[7][1], i % 2, "x") for i in range(40)] + [(400, [1.0, 2.0], 1, "x"), (410, [1.0, 2.5], 1, "x"), (411, [1.0, 2.4], 2, "x")]
    odd = [
        (500, None, 1, "x"), (510, [], 1, "x"), (520, [None] * 8, 1, "x"), (530, [math.nan] * 8, 1, "x"), (540, [math.inf] * 8, 1, "x"),
        (550, rows[0][1], None, "x"), (None, rows[0][1], 1, "x"), (560, [1e300] * 8, 1, "x"), rows[3],
    ]
    frame = spark.createDataFrame(rows + odd, SCHEMA)
    found = [tuple(r) for r in negatives.hard_negatives(frame, F.col("vec_id") % 10 == 0).collect()]
    assert len(found) == len(set(found))
    assert set(found) == brute_force(rows, [r[0] for r in rows if r[0] % 10 == 0])


def test_no_vectors_have_no_negatives(spark):
    assert negatives.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
