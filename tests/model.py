"""A plain-Python, row-at-a-time model of the cleaning rules, used as a brute-force check.

It is deliberately naive (dicts, loops, Python ``re``) and shares no code with the
Spark implementation.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter, defaultdict
from datetime import datetime

import pyarrow.parquet as pq

NA = {"N/A", "n/a", "NA", "<NA>", "#N/A", "NULL", "null", "NaN", "nan", "None"}
WS = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())
SKILLS = ["crossing", "finishing", "headingaccuracy", "shortpassing", "volleys", "dribbling",
          "curve", "fkaccuracy", "longpassing", "ballcontrol", "acceleration", "sprintspeed",
          "agility", "reactions", "balance", "shotpower", "jumping", "stamina", "strength",
          "longshots", "aggression", "interceptions", "positioning", "vision", "penalties",
          "composure", "marking", "standingtackle", "slidingtackle", "gkdiving", "gkhandling",
          "gkkicking", "gkpositioning", "gkreflexes"]
INT_RX = re.compile(r"[ \t\n\x0b\f\r]*[+-]?[0-9]+[ \t\n\x0b\f\r]*")
DEC_RX = re.compile(r"[ \t\n\x0b\f\r]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0b\f\r]*")
MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"


def na(v):
    return None if v is None or v == "" or v in NA else v


def strip(v):
    return None if v is None else v.strip(WS)


def to_int(v):
    return int(v) if v is not None and INT_RX.fullmatch(v) else None


def to_float(v):
    return float(v) if v is not None and DEC_RX.fullmatch(v) else None


def clean_name(t):
    if t is None:
        return None
    m = re.search(r"\D+", t)
    return (m.group(0).strip(WS) or None) if m else None


def repair_logo(t):
    if t is None:
        return None
    return re.sub(r"(https://media\.fieldstat\.test/teams/[0-9]+/)[^0-9]+([0-9]+\.png)", r"\1\2", t)


def money(t):
    if t is None:
        return None
    x = to_float(t.replace("€", "").replace("M", "").replace("K", ""))
    if x is None:
        return None
    return x * (1e6 if "M" in t else 1e3 if "K" in t else 1.0)


def work_rate(t):
    if t is None:
        return None, None
    parts = t.split("/ ")
    a = parts[0]
    d = parts[1] if len(parts) > 1 else None
    return na(strip(a)), na(strip(d))


def body_label(t):
    return None if t is None else t.split("(")[0]


def body_type(t):
    return None if t is None else body_label(t).strip(WS)


def height_range(t):
    if t is None or "(" not in t:
        return None
    return t.split("(")[1].rstrip(")")


def bounds(r):
    if r is None:
        return None, None
    parts = re.split("[+-]", r)
    p0 = to_int(parts[0])
    p1 = to_int(parts[1]) if len(parts) > 1 else None
    if r.endswith("-"):
        return None, p0
    return p0, p1


def position(t):
    if t is None:
        return None
    m = re.search(r"<.*>(.*)", t, re.S)
    if not m:
        return None
    word = ""
    for ch in m.group(1):
        if not (ch.isalpha() or unicodedata.category(ch) == "Nd" or ch == "_"):
            break
        word += ch
    return word


def loaned_from(t):
    if t is None:
        return None
    m = re.search(r"<[^<]*>([^<]*)<[^<]*>", t)
    return m.group(1) if m else None


def joined(t):
    if t is None:
        return None
    try:
        if re.fullmatch(rf"({MONTHS}) [0-9]{{1,2}}, [0-9]{{4}}", t):
            return datetime.strptime(t, "%b %d, %Y").date()
        if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", t):
            return datetime.strptime(t, "%Y-%m-%d").date()
    except ValueError:
        return None
    return None


def contract(t):
    if t is None:
        return None
    m = re.search(r"[0-9]{4}", t)
    return int(m.group(0)) if m else None


def height_cm(t):
    if t is None:
        return None
    if "cm" in t:
        return to_int(t.replace("cm", ""))
    if "'" in t:
        feet, _, inches = t.partition("'")
        if inches.endswith('"'):
            inches = inches[:-1]
        f = to_int(feet)
        i = 0 if inches == "" else to_int(inches)
        if f is None or i is None:
            return None
        return int(f * 30.48 + i * 2.54)
    return None


def weight_kg(t):
    if t is None:
        return None
    if "kg" in t:
        return to_int(t.replace("kg", ""))
    if "lbs" in t:
        p = to_int(t.replace("lbs", ""))
        return None if p is None else int(p * 0.453)
    return None


def real_face(t):
    return t not in ("No", "")


def jersey(t):
    x = to_float(t)
    if x is None or math.isinf(x) or x != math.floor(x) or abs(x) > 2147483647:
        return None
    return int(x)


def read_raw(folder):
    """Stacked raw rows: NA tokens NULL, values as stored, plus ``year``."""
    rows = []
    for name, year in (("ratings_2021", 2021), ("ratings_2022", 2022)):
        for r in pq.read_table(f"{folder}/{name}.parquet").to_pylist():
            out = {k: (na(v) if k != "scraped_at" else v.replace(tzinfo=None))
                   for k, v in r.items()}
            out.setdefault("defensive_awareness", None)
            out["year"] = year
            rows.append(out)
    return rows


def trimmed(rows):
    return [{k: (strip(v) if isinstance(v, str) else v) for k, v in r.items()} | {"_id": r["id"]}
            for r in rows]


def _reconcile(rows, columns, guard=None):
    by_player = defaultdict(list)
    for r in rows:
        by_player[r["playerid"]].append(r)
    for pid, group in by_player.items():
        if pid is None:
            continue
        updates = {}
        for c in columns:
            values = {r[c] for r in group if r[c] is not None}
            if len(values) <= 1:
                continue
            newest = [r[c] for r in group if r["year"] == 2022 and r[c] is not None]
            if not newest:
                continue
            updates[c] = max(newest)
        guard_new = None
        if guard:
            g = [r[guard[1]] for r in group if r["year"] == 2022 and r[guard[1]] is not None]
            guard_new = max(g) if g else None
        for r in group:
            if r["year"] == 2022:
                continue
            for c, v in updates.items():
                if guard and c == guard[0]:
                    if r[guard[1]] is None or guard_new is None or r[guard[1]] != guard_new:
                        continue
                r[c] = v
    return rows


def parsed(rows):
    out = []
    for r in trimmed(rows):
        a, d = work_rate(r["work_rate"])
        hr = height_range(r["body_type"])
        lo, up = bounds(hr)
        p = {
            "id": r["_id"], "scraped_at": r["scraped_at"], "year": r["year"],
            "_label": body_label(r["body_type"]),
            "playerid": to_int(r["id"]), "name": clean_name(r["name"]),
            "age": to_int(r["age"]), "photo": r["photo"], "nationality": r["nationality"],
            "flag": r["flag"], "overall": to_int(r["overall"]), "potential": to_int(r["potential"]),
            "clubname": r["club"], "clublogo": r["club_logo"], "value_euro": money(r["value"]),
            "wage_euro": money(r["wage"]), "special": to_int(r["special"]),
            "preferredfoot": na(r["preferred_foot"]),
            "internationalreputation": to_float(r["international_reputation"]),
            "weakfoot": to_float(r["weak_foot"]), "skillmoves": to_float(r["skill_moves"]),
            "attackworkrate": a, "defenseworkrate": d, "bodytype": body_type(r["body_type"]),
            "heightrange": hr, "heightrangelowerbound": lo, "heightrangeupperbound": up,
            "realface": real_face(r["real_face"]), "position": position(r["position"]),
            "jerseynumber": jersey(r["jersey_number"]), "joined": joined(r["joined"]),
            "loanedfrom": loaned_from(r["loaned_from"]),
            "contractvaliduntil": contract(r["contract_valid_until"]),
            "height_cm": height_cm(r["height"]), "weight_kg": weight_kg(r["weight"]),
            "bestposition": r["best_position"],
            "bestoverallrating": to_float(r["best_overall_rating"]),
            "releaseclause_euro": money(r["release_clause"]),
            "defensiveawareness": to_float(r["defensive_awareness"]),
        }
        for s in SKILLS:
            p[s] = to_float(r[s])
        out.append(p)
    return out


def keep_frequent(rows):
    counts = Counter(r["_label"] for r in rows if r["_label"] is not None)
    return [r for r in rows if r["_label"] is not None and counts[r["_label"]] >= 2]


def clean(rows):
    p = parsed(rows)
    _reconcile(p, ["nationality", "flag"])
    _reconcile(p, ["clublogo"], guard=("clublogo", "clubname"))
    for r in p:
        if r["clubname"] == "":
            r["clublogo"] = None
        r["clublogo"] = repair_logo(r["clublogo"])
    p = keep_frequent(p)
    _reconcile(p, ["height_cm", "preferredfoot", "bodytype"])
    for r in p:
        for k, v in list(r.items()):
            if isinstance(v, str) and k not in ("id", "_label"):
                r[k] = na(strip(v))
    return p


def star(clean_rows):
    """Dimensions and fact from clean rows (each a dict carrying ``scraped_at``)."""
    years = sorted({r["year"] for r in clean_rows if r["year"] is not None})
    positions = sorted({r["position"] for r in clean_rows if r["position"] is not None})
    rates = sorted({v for r in clean_rows for v in (r["attackworkrate"], r["defenseworkrate"])
                    if v is not None})
    clubs = sorted({(r["clubname"], r["clublogo"]) for r in clean_rows
                    if r["clubname"] is not None and r["clublogo"] is not None})
    dimyear = [(i, y) for i, y in enumerate(years, 1)]
    dimposition = [(i, p) for i, p in enumerate(positions, 1)]
    dimworkrate = [(i, w) for i, w in enumerate(rates, 1)]
    dimclub = [(i, n, logo) for i, (n, logo) in enumerate(clubs, 1)]
    first = {}
    for r in clean_rows:
        if r["playerid"] is None:
            continue
        cur = first.get(r["playerid"])
        if cur is None or (r["year"], r["scraped_at"]) < (cur["year"], cur["scraped_at"]):
            first[r["playerid"]] = r
    player_cols = ["playerid", "name", "photo", "nationality", "flag", "preferredfoot",
                   "bodytype", "heightrange", "heightrangelowerbound", "heightrangeupperbound",
                   "height_cm", "realface"]
    dimplayer = [tuple(r[c] for c in player_cols) for r in first.values()]

    def keys(table, value, label_index=1):
        found = [row[0] for row in table if value is not None and row[label_index] == value]
        return found or [None]

    fact = []
    for r in clean_rows:
        for club in keys(dimclub, r["clubname"]):
            for lender in keys(dimclub, r["loanedfrom"]):
                fact.append({
                    **r,
                    "yearid": keys(dimyear, r["year"])[0], "clubid": club, "loanedfromid": lender,
                    "positionid": keys(dimposition, r["position"])[0],
                    "bestpositionid": keys(dimposition, r["bestposition"])[0],
                    "attackworkrateid": keys(dimworkrate, r["attackworkrate"])[0],
                    "defenseworkrateid": keys(dimworkrate, r["defenseworkrate"])[0],
                })
    return {"dimyear": dimyear, "dimposition": dimposition, "dimworkrate": dimworkrate,
            "dimclub": dimclub, "dimplayer": dimplayer, "factplayerstats": fact}
