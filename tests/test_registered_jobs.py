"""Jobs over the rating files against plain Python, on made-up player histories and on the odd tables."""

import random
import tempfile
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

import model
from helpers import dict_rows, rows_of
from snapmart.plans import checks, players
from snapmart.schemas import RAW_REPORT_COLUMNS, raw_columns, struct

KEYS = ["year", "id", "scraped_at"]
LOGO = "https://media.fieldstat.test/teams/"


@pytest.fixture(scope="module")
def histories(spark):
    """Made-up histories of a few players: values that conflict between and within the years,
    gaps in either year, repeated rows, players of one year only and clubs that change."""
    rng = random.Random(12)
    options = {
        "nationality": ["Ardenia", "ardenia", "Belmora", None], "flag": ["f/1.png", "f/old/1.png", None],
        "club": ["North", "North", "North", "South", "  ", None], "club_logo": [LOGO + "1/1.png", LOGO + "1/2.png", None],
        "height": ["180cm", "5'10", "190cm", "soon", None], "preferred_foot": ["Left", "Right", "NA", None],
        "body_type": ["Lean (185+)", "Normal (170-185)", "Unique", None],
    }
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for year in (2021, 2022):
        columns = raw_columns(year == 2022)
        rows = []
        for player in range(240):
            for n in range(rng.choice((0, 1, 1, 1, 2))):
                row = dict.fromkeys([c for c, _ in columns]) | {c: rng.choice(v) for c, v in options.items()}
                row |= {"id": rng.choice((f"{player}", f" {player} ")),
                        "scraped_at": datetime(year, 1, 1) + timedelta(hours=player * 3 + n)}
                # One label that only a single row of both files has.
                row["body_type"] = "Solo X" if (year, player) == (2022, 7) else row["body_type"]
                rows += [tuple(row.values())] * rng.choice((1, 1, 1, 2))
        spark.createDataFrame(rows, struct(columns)).write.parquet(f"{folder}/ratings_{year}.parquet")
    return folder


@pytest.fixture(scope="module")
def raw(histories):
    return [r | {"scraped_at": r["scraped_at"].to_pydatetime()} for r in model.read_raw(histories)]


def newest_wins(rows, column, same=None):
    """Older values of players with several different ones become the newest year's greatest."""
    seen = defaultdict(lambda: ([], [], []))
    for r in rows:
        every, newest, guard = seen[r["playerid"]]
        every.append(r[column])
        if r["year"] == 2022:
            newest.append(r[column])
            guard.append(r[same] if same else None)
    out = []
    for r in rows:
        every, newest, guard = ([v for v in x if v is not None] for x in seen[r["playerid"]])
        moved = same and (r[same] is None or not guard or r[same] != max(guard))
        replace = r["year"] == 2021 and len(set(every)) > 1 and newest and not moved
        out.append(max(newest) if replace else r[column])
    return out


def test_conflicts_of_made_up_histories(spark, histories, raw):
    values = defaultdict(set)
    for r in model.trimmed(raw):
        found = {"nationality": r["nationality"], "flag": r["flag"], "club_logo": r["club_logo"],
                 "preferred_foot": r["preferred_foot"], "height_cm": model.height_cm(r["height"]),
                 "bodytype": model.body_type(r["body_type"])}
        for attribute, value in found.items():
            values[attribute, model.to_int(r["id"])].add(value)
    want = [(*key, len(v - {None})) for key, v in values.items() if len(v - {None}) > 1]
    assert len(want) > 100
    assert rows_of(players.attribute_conflicts(spark, histories)) == sorted(want, key=repr)


@pytest.mark.parametrize("job, columns", [
    (players.reconciled_nationality_flag, {"nationality": ("nationality", None), "flag": ("flag", None)}),
    (players.reconciled_logos, {"club": ("clubname", None), "club_logo": ("clublogo", "clubname")}),
    (players.reconciled_height_foot_body,
     {"height_cm": ("height_cm", None), "preferredfoot": ("preferredfoot", None), "bodytype": ("bodytype", None)}),
])
def test_reconciled_made_up_histories(spark, histories, raw, job, columns):
    rows = model.parsed(raw)
    if "height_cm" in columns:
        counts = Counter(r["_label"] for r in rows)
        rows = [r for r in rows if r["_label"] is not None and counts[r["_label"]] > 1]
    results = {name: [r[c] for r in rows] if c == "clubname" else newest_wins(rows, c, same)
               for name, (c, same) in columns.items()}
    changed = sum(v != r[columns[name][0]] for name, x in results.items() for v, r in zip(x, rows, strict=True))
    assert changed > 10
    want = [{k: r[k] for k in KEYS} | {name: x[i] for name, x in results.items()} for i, r in enumerate(rows)]
    assert rows_of(job(spark, histories)) == dict_rows(want, [*KEYS, *columns])


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def odd_raw(odd):
    return model.read_raw(odd)


def test_stacking_trimming_and_blanks(spark, odd, odd_raw):
    columns = ["year", *RAW_REPORT_COLUMNS, "scraped_at"]
    text = set(RAW_REPORT_COLUMNS)
    trimmed = [{c: model.strip(r[c]) if c in text else r[c] for c in columns} for r in odd_raw]
    blank_free = [{c: model.na(r[c]) if c in text else r[c] for c in columns} for r in trimmed]
    assert rows_of(players.stacked_snapshots(spark, odd)) == dict_rows(odd_raw, columns)
    assert rows_of(players.trimmed_snapshots(spark, odd)) == dict_rows(trimmed, columns)
    assert rows_of(players.blank_free_snapshots(spark, odd)) == dict_rows(blank_free, columns)


def test_body_types_logos_and_work_rates(spark, odd, odd_raw):
    rows = model.trimmed(odd_raw)
    labels = Counter(model.body_label(r["body_type"]) for r in rows if r["body_type"] is not None)
    assert rows_of(players.body_type_counts(spark, odd)) == sorted(labels.items(), key=repr)
    assert 1 in labels.values()

    def jobs(r):
        rng = model.height_range(r["body_type"])
        lower, upper = model.bounds(rng)
        attack, defense = model.work_rate(r["work_rate"])
        return {**{k: r[k] for k in KEYS}, "id": r["_id"], "club": r["club"],
                "club_logo": None if r["club"] == "" else r["club_logo"], "heightrange": rng,
                "heightrangelowerbound": lower, "heightrangeupperbound": upper, "attackworkrate": attack,
                "defenseworkrate": defense, "bodytype": model.body_type(r["body_type"]),
                "_kept": labels[model.body_label(r["body_type"])] > 1}

    want = [jobs(r) for r in rows]
    for job, columns in [(players.clubless_logos_cleared, ["club", "club_logo"]),
                         (players.split_body_types, ["bodytype", "heightrange"]),
                         (players.height_range_bounds, ["heightrange", "heightrangelowerbound", "heightrangeupperbound"]),
                         (players.split_work_rates, ["attackworkrate", "defenseworkrate"])]:
        assert rows_of(job(spark, odd)) == dict_rows(want, KEYS + columns), job.__name__
    kept = [r for r in want if r["_kept"]]
    assert rows_of(players.rare_body_types_dropped(spark, odd)) == dict_rows(kept, [*KEYS, "bodytype"])


def test_keys_looked_up_for_raw_rows(spark, odd, odd_raw):
    def table(name, key, label):
        found = defaultdict(list)
        for r in spark.read.parquet(f"{odd}/{name}.parquet").collect():
            found[r[label]].append(r[key])
        return lambda value: found.get(value, [None]) if value is not None else [None]

    club, position = table("dimclub", "clubid", "clubname"), table("dimposition", "positionid", "position")
    rate = table("dimworkrate", "workrateid", "workratevalue")
    clubs, roles = [], []
    for r in model.trimmed(odd_raw):
        key = (r["year"], r["_id"], r["scraped_at"])
        clubs += [(*key, r["club"] or None, k) for k in club(r["club"] or None)]
        attack, defense = model.work_rate(r["work_rate"])
        roles += [(*key, p, b, a, d) for p in position(model.position(r["position"]) or None)
                  for b in position(r["best_position"] or None) for a in rate(attack) for d in rate(defense)]
    assert len(clubs) > len(odd_raw)
    assert rows_of(checks.club_keys_for_raw_rows(spark, odd)) == sorted(clubs, key=repr)
    assert rows_of(checks.role_keys_for_raw_rows(spark, odd)) == sorted(roles, key=repr)
