"""Nearest vectors by blocks equal a plain search, and the lists of a block pair stay small."""

from __future__ import annotations

import numpy as np
import pandas as pd

from bizlink.operators.knn import _score_vector_block


def test_lists_of_a_block_pair_hold_numbers_and_scores_only():
    rng = np.random.default_rng(2)
    # Few different vectors, so that many scores tie.
    vectors = [rng.integers(1, 4, 3).astype(np.float32) for _ in range(90)]
    left, right = (pd.DataFrame({"model": "m", "id": range(a, b), "vector": vectors[a:b]}) for a, b in ((0, 40), (40, 90)))
    got = _score_vector_block(5, 6, step=7)(left, right.sample(frac=1, random_state=1))
    assert list(got.columns) == ["left_id", "right_id", "score"]
    for i in range(40):
        cosines = [(-round(float(np.dot(vectors[i].astype(float), vectors[j].astype(float))
                                 / np.linalg.norm(vectors[i].astype(float)) / np.linalg.norm(vectors[j].astype(float))), 6), j)
                   for j in range(40, 90)]
        assert [(-r.score, r.right_id) for r in got[got["left_id"] == i].itertuples()] == sorted(cosines)[:5]
