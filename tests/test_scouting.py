"""Elevens and playing styles against plain searches, on small made-up rows."""

from functools import cache

import numpy as np

from helpers import rows_of
from snapmart.plans import scouting
from snapmart.schemas import SKILLS

YEARS = [(1, 2021), (2, 2022)]


def test_assignment_is_the_best_of_all():
    rng = np.random.default_rng(2)
    for _ in range(60):
        worth = rng.integers(1, 20, (4, 6)).astype(float)
        worth[rng.random((4, 6)) < 0.5] = -np.inf

        @cache
        def best(row, used):
            if row == 4:
                return 0
            return max((worth[row, c] + best(row + 1, used | 1 << c) for c in range(6) if not used >> c & 1), default=-np.inf)

        got = scouting.best_assignment(worth)
        assert (best(0, 0) == -np.inf) if got is None else worth[range(4), got].sum() == best(0, 0)
        assert got is None or len(set(got)) == 4


def test_strongest_elevens(spark):
    """Made-up players of three nations; one can't fill every slot."""
    rng = np.random.default_rng(4)
    positions = sorted({*scouting.FORMATION, "SUB"})
    fact, players = [], []
    for p in range(90):
        nation = ["Ardenia", "Belmora", "Cor", None][p % 4 if p < 80 else 2]
        players += [(p, nation)] * (1 + p % 2)
        for year in (1, 2, 2):
            ids = [int(x) if rng.random() < 0.9 else None for x in rng.integers(0, len(positions), 2)]
            ids = [None if nation == "Cor" and i == positions.index("GK") else i for i in ids]
            fact.append((year, p, *ids, int(rng.integers(50, 99)) if p % 11 else None))
    fact += fact[:20] + [(9, 1, 1, 1, 99), (1, 999, 1, 1, 99)]
    got = scouting.strongest_elevens(
        spark.createDataFrame(fact, "yearid bigint, playerid bigint, positionid bigint, bestpositionid bigint, overall int"),
        spark.createDataFrame(players, "playerid bigint, nationality string"),
        spark.createDataFrame(YEARS, "yearid bigint, year int"),
        spark.createDataFrame(list(enumerate(positions)), "positionid bigint, position string")).collect()

    for year_id, year in YEARS:
        for nation in ("Ardenia", "Belmora", "Cor"):
            able, overall = {}, {}
            for y, p, a, b, o in fact:
                if y == year_id and (p, nation) in players:
                    able.setdefault(p, set()).update(positions[i] for i in (a, b) if i is not None)
                    overall[p] = max(overall.get(p, 0), o or 0)
            people = [p for p in able if overall[p]]
            # Best totals by the slots filled so far: players are taken or left one after the other.
            totals = {0: 0}
            for p in people:
                for filled, total in list(totals.items()):
                    for slot, position in enumerate(scouting.FORMATION):
                        if position in able[p] and not filled >> slot & 1:
                            key = filled | 1 << slot
                            totals[key] = max(totals.get(key, 0), total + overall[p])
            rows = sorted((r for r in got if r["year"] == year and r["nationality"] == nation), key=lambda r: r["slot"])
            if 2**11 - 1 not in totals:
                assert not rows
                continue
            assert [r["position"] for r in rows] == list(scouting.FORMATION)
            assert len({r["playerid"] for r in rows}) == 11
            assert all(r["position"] in able[r["playerid"]] and r["overall"] == overall[r["playerid"]] for r in rows)
            assert {r["total_overall"] for r in rows} == {sum(r["overall"] for r in rows)} == {totals[2**11 - 1]}
    assert {r["nationality"] for r in got} == {"Ardenia", "Belmora"}


def test_playing_styles_find_planted_shapes(spark):
    """Made-up players of eight shapes and any level; a missing skill takes the mean, an unused one is left out."""
    rng = np.random.default_rng(7)
    shapes = rng.integers(-20, 20, (8, len(SKILLS)))
    rows = []
    for p in range(400):
        values = [float(v) for v in 50 + shapes[p % 8] + rng.integers(-1, 2, len(SKILLS)) + rng.integers(-9, 9)]
        values[3] = None
        values[5] = None if p == 17 else values[5]
        rows += [(2, p, *values)] * (1 + p % 3 // 2) + [(1, p, *[1.0] * len(SKILLS))]
    fact = spark.createDataFrame(rows, "yearid bigint, playerid bigint, " + ", ".join(f"{s} double" for s in SKILLS))
    years = spark.createDataFrame(YEARS, "yearid bigint, year int")
    found = scouting.playing_styles(scouting.skill_shapes(fact, years, 2022), seeds=(1, 2, 3)).collect()
    styles = {r["playerid"]: r["style"] for r in found}
    assert len(found) == 400 and set(styles.values()) == set(range(1, 9))
    assert all(styles[p] == styles[p % 8] for p in styles if p != 17)
    assert max(r["distance"] for r in found if r["playerid"] != 17) < 10
    few = scouting.playing_styles(scouting.skill_shapes(fact.where("playerid < 3"), years, 2022), seeds=(1,))
    assert sorted(r[2] for r in rows_of(few)) == [0.0] * 3
    assert scouting.playing_styles(scouting.skill_shapes(fact.limit(0), years, 2022)).count() == 0
