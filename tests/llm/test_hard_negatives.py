"""Hard negatives against a full sort of all scores."""

from __future__ import annotations

import numpy as np
import pytest

from cinemetric.llm import hard_negatives as hn

SCHEMA = "id bigint, label int, vector array<bigint>, length string"


def _rows(scale: int = 60) -> list[tuple]:
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(6, 12))
    rows = [(i, int(i % 4), (scale * (centres[i % 6] + draw.normal(size=12) / 3)).astype(int).tolist()) for i in range(700)]
    # Copies under other labels, vectors of nothing, opposite and short ones.
    rows += [(700 + i, (rows[i][1] + 1) % 4, rows[i][2]) for i in range(0, 60)]
    rows += [(800 + i, 1, [0] * 12) for i in range(8)] + [(810 + i, 2, [-x for x in rows[i][2]]) for i in range(9)]
    return rows + [(820, 3, rows[0][2][:5]), (830, 1, [])]


def _expected(rows: list[tuple], every: int) -> list[tuple]:
    ids, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    vectors = np.array([[*r[2], *[0] * (12 - len(r[2]))] for r in rows])
    want = []
    for k in np.flatnonzero(ids % every == 0):
        scores = [sum(x * y for x, y in zip(v, vectors[k].tolist())) for v in vectors.tolist()]
        ranked = sorted(range(len(ids)), key=lambda j: (-scores[j], ids[j]))
        for p in [j for j in ranked if labels[j] == labels[k] and j != k][:5]:
            near = [j for j in ranked if labels[j] != labels[k] and 30 * scores[p] <= 100 * scores[j] <= 90 * scores[p]]
            want += [(ids[k], ids[p], n + 1, ids[j], scores[p], scores[j]) for n, j in enumerate(near[:10])]
    return sorted(tuple(map(int, w)) for w in want)


@pytest.mark.parametrize("scale", [60, 3_000_000])
def test_negatives_match_a_full_sort(spark, scale):
    rows = _rows(scale)
    odd = [(900, None, [1] * 12, "x"), (910, 1, None, "x"), (920, 1, [1, None], "x"), (930, 1, [2**33] * 12, "x"), (*rows[10], "x")]
    table = spark.createDataFrame([*((*r, "x") for r in rows), *odd], SCHEMA).repartition(5)
    for anchors_a_pass in (hn.ANCHORS_A_PASS, 30):
        found = hn.hard_negatives(table, "id % 10 = 0", anchors_a_pass=anchors_a_pass)
        assert sorted(map(tuple, found.collect())) == _expected(rows, 10)


def test_bounds_hold_for_every_score():
    draw = np.random.default_rng(1)
    anchors, rows = (draw.integers(-300, 300, (50, 6)) for _ in range(2))
    rows = rows[(rows @ anchors[0]) > 0]
    references = hn.reference_directions(anchors.astype(float), 4)
    lengths = [np.linalg.norm(x, axis=1) for x in (anchors, rows)]
    angles = [hn._angles(x.astype(float), n, references) for x, n in zip((anchors, rows), lengths)]
    own = hn.Anchors(np.arange(50), np.zeros(50), anchors, lengths[0], angles[0])
    for i in range(0, len(rows), 3):
        low, high = hn.score_bounds(own, lengths[1][i : i + 3], angles[1][i : i + 3])
        scores = anchors @ rows[i : i + 3].T
        assert (scores.min(axis=1) >= low).all() and (scores.max(axis=1) <= high).all()


def test_tables_without_anchors_or_rows(spark):
    table = spark.createDataFrame([(1, 1, [1, 2], "x")], SCHEMA)
    assert hn.hard_negatives(table, "id % 10 = 0").count() == 0
    assert hn.hard_negatives(table, "id = 1").count() == 0
    assert hn.hard_negatives(table.limit(0), "id = 1").count() == 0
