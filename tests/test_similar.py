"""Similar players against a comparison of all pairs."""

import numpy as np
import pytest

from snapmart.plans import similar


def distances(x):
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(2))
    np.fill_diagonal(d, np.inf)
    return np.sort(d, axis=1)


@pytest.fixture(scope="module")
def skills():
    """Made-up players of a few kinds; a third of them have the same skills."""
    rng = np.random.default_rng(3)
    x = rng.integers(20, 90, (12, 8))[rng.integers(0, 12, 900)] + rng.normal(0, 6, (900, 8)).round()
    x[::3] = x[0]
    return x


def players(spark, x):
    return spark.createDataFrame([(7 * i, v.tolist()) for i, v in enumerate(x)], "playerid long, skills array<double>")


def test_near_landmarks_hold_the_similar_players(spark, skills, monkeypatch):
    monkeypatch.setattr(similar, "BLOCK_PLAYERS", 50)
    got = similar.most_similar(players(spark, skills), compared=300, per_landmark=30).toPandas()
    assert (got.groupby("playerid")["similar_playerid"].nunique() == 10).all() and len(got) == 9000
    assert (got["playerid"] != got["similar_playerid"]).all()
    pairs = skills[got["playerid"] // 7] - skills[got["similar_playerid"] // 7]
    assert np.allclose(got["distance"], np.sqrt((pairs ** 2).sum(1)))
    assert got["distance"].sum() <= 1.02 * distances(skills)[:, :10].sum()
    ordered = got.sort_values(["playerid", "rank"])
    assert (ordered.groupby("playerid")["distance"].diff().dropna() >= 0).all()


def test_few_players_list_all_others(spark, skills):
    got = similar.most_similar(players(spark, skills[:4]), per_landmark=1).toPandas()
    assert sorted(zip(got["playerid"], got["similar_playerid"])) == [(7 * a, 7 * b) for a in range(4) for b in range(4) if a != b]
    assert similar.most_similar(players(spark, skills[:1])).count() == 0
    assert similar.most_similar(players(spark, skills).limit(0)).count() == 0


def test_only_the_nearest_landmarks_are_put_in_order(monkeypatch):
    rng = np.random.default_rng(5)
    squares, sizes = rng.random((40, 1000)), rng.integers(0, 9, 1000)
    sorted_columns, argsort = [], np.argsort
    monkeypatch.setattr(np, "argsort", lambda x, axis: sorted_columns.append(x.shape[1]) or argsort(x, axis=axis))
    for enough, most in ((100, 64), (700, 256), (10_000, 1000)):
        want = []
        for row, distances_of_row in enumerate(squares):
            held = 0
            for landmark in argsort(distances_of_row):
                if held <= enough and sizes[landmark]:
                    want.append((row, landmark))
                held += sizes[landmark]
        assert list(zip(*similar._visited(squares, sizes, enough), strict=True)) == want
        assert sorted_columns[-1] == most
