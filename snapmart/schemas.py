"""Declared schemas of the raw rating files, the clean table and the star schema.

Every schema is an ordered list of ``(name, spark type name)`` pairs so that the same
declaration drives reads, casts (``conform``), empty-table creation and reports.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 34 skill ratings, in file order.
SKILLS = (
    "crossing", "finishing", "headingaccuracy", "shortpassing", "volleys",
    "dribbling", "curve", "fkaccuracy", "longpassing", "ballcontrol",
    "acceleration", "sprintspeed", "agility", "reactions", "balance",
    "shotpower", "jumping", "stamina", "strength", "longshots",
    "aggression", "interceptions", "positioning", "vision", "penalties",
    "composure", "marking", "standingtackle", "slidingtackle", "gkdiving",
    "gkhandling", "gkkicking", "gkpositioning", "gkreflexes",
)

# Text columns of a raw yearly rating file, in file order. ``defensive_awareness``
# appears only from the 2022 edition on.
RAW_TEXT_COLUMNS = (
    "id", "name", "age", "photo", "nationality", "flag", "overall", "potential",
    "club", "club_logo", "value", "wage", "special", "preferred_foot",
    "international_reputation", "weak_foot", "skill_moves", "work_rate",
    "body_type", "real_face", "position", "jersey_number", "joined",
    "loaned_from", "contract_valid_until", "height", "weight",
    *SKILLS,
    "best_position", "best_overall_rating", "release_clause", "defensive_awareness",
)

# Raw columns returned by the scan-style reports: everything but the skills.
RAW_REPORT_COLUMNS = tuple(c for c in RAW_TEXT_COLUMNS if c not in SKILLS)

_TYPES = {
    "string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(),
    "double": T.DoubleType(), "boolean": T.BooleanType(), "date": T.DateType(),
    "timestamp": T.TimestampType(),
}


def struct(columns) -> T.StructType:
    """Build a ``StructType`` from ``(name, type name)`` pairs."""
    return T.StructType([T.StructField(n, _TYPES[t], True) for n, t in columns])


def raw_columns(has_defensive_awareness: bool = True):
    """Declared columns of one raw file: every value is text, plus the scrape time."""
    names = [c for c in RAW_TEXT_COLUMNS
             if has_defensive_awareness or c != "defensive_awareness"]
    return [(n, "string") for n in names] + [("scraped_at", "timestamp")]


# The clean player-year table: 70 columns in this order.
CLEAN_COLUMNS = (
    [("playerid", "bigint"), ("name", "string"), ("year", "int"), ("age", "int"),
     ("photo", "string"), ("nationality", "string"), ("flag", "string"),
     ("overall", "int"), ("potential", "int"), ("clubname", "string"),
     ("clublogo", "string"), ("value_euro", "double"), ("wage_euro", "double"),
     ("special", "int"), ("preferredfoot", "string"),
     ("internationalreputation", "double"), ("weakfoot", "double"),
     ("skillmoves", "double"), ("attackworkrate", "string"),
     ("defenseworkrate", "string"), ("bodytype", "string"), ("heightrange", "string"),
     ("heightrangelowerbound", "int"), ("heightrangeupperbound", "int"),
     ("realface", "boolean"), ("position", "string"), ("jerseynumber", "int"),
     ("joined", "date"), ("loanedfrom", "string"), ("contractvaliduntil", "int"),
     ("height_cm", "int"), ("weight_kg", "int")]
    + [(s, "double") for s in SKILLS]
    + [("bestposition", "string"), ("bestoverallrating", "double"),
       ("releaseclause_euro", "double"), ("defensiveawareness", "double")]
)
CLEAN_REPORT_COLUMNS = [c for c in CLEAN_COLUMNS if c[0] not in SKILLS]

DIMPLAYER_COLUMNS = [
    ("playerid", "bigint"), ("name", "string"), ("photo", "string"),
    ("nationality", "string"), ("flag", "string"), ("preferredfoot", "string"),
    ("bodytype", "string"), ("heightrange", "string"),
    ("heightrangelowerbound", "int"), ("heightrangeupperbound", "int"),
    ("height_cm", "int"), ("realface", "boolean"),
]
DIMCLUB_COLUMNS = [("clubid", "bigint"), ("clubname", "string"), ("clublogo", "string")]
DIMYEAR_COLUMNS = [("yearid", "bigint"), ("year", "int")]
DIMPOSITION_COLUMNS = [("positionid", "bigint"), ("position", "string")]
DIMWORKRATE_COLUMNS = [("workrateid", "bigint"), ("workratevalue", "string")]

FACT_KEY_COLUMNS = [
    ("yearid", "bigint"), ("playerid", "bigint"), ("clubid", "bigint"),
    ("positionid", "bigint"), ("bestpositionid", "bigint"),
    ("attackworkrateid", "bigint"), ("defenseworkrateid", "bigint"),
    ("loanedfromid", "bigint"),
]
FACT_COLUMNS = (
    FACT_KEY_COLUMNS
    + [("age", "int"), ("jerseynumber", "int"), ("overall", "int"),
       ("potential", "int"), ("value_euro", "double"), ("wage_euro", "double"),
       ("special", "int"), ("internationalreputation", "double"),
       ("weakfoot", "double"), ("skillmoves", "double"), ("joined", "date"),
       ("contractvaliduntil", "int"), ("weight_kg", "int")]
    + [(s, "double") for s in SKILLS]
    + [("bestoverallrating", "double"), ("releaseclause_euro", "double"),
       ("defensiveawareness", "double")]
)

# The six warehouse tables, dimensions first; drops go in reverse order (fact first).
STAR_TABLES = {
    "dimplayer": DIMPLAYER_COLUMNS,
    "dimclub": DIMCLUB_COLUMNS,
    "dimyear": DIMYEAR_COLUMNS,
    "dimposition": DIMPOSITION_COLUMNS,
    "dimworkrate": DIMWORKRATE_COLUMNS,
    "factplayerstats": FACT_COLUMNS,
}

# Primary keys of the dimensions.
PRIMARY_KEYS = {
    "dimplayer": "playerid", "dimclub": "clubid", "dimyear": "yearid",
    "dimposition": "positionid", "dimworkrate": "workrateid",
}

# Foreign keys of the fact: fact column -> (dimension, dimension key).
FOREIGN_KEYS = {
    "yearid": ("dimyear", "yearid"),
    "playerid": ("dimplayer", "playerid"),
    "clubid": ("dimclub", "clubid"),
    "positionid": ("dimposition", "positionid"),
    "bestpositionid": ("dimposition", "positionid"),
    "attackworkrateid": ("dimworkrate", "workrateid"),
    "defenseworkrateid": ("dimworkrate", "workrateid"),
    "loanedfromid": ("dimclub", "clubid"),
}

# Declared character limits of the warehouse text columns.
COLUMN_LIMITS = {
    "dimplayer": {"name": 255, "photo": 255, "nationality": 255, "flag": 255,
                  "preferredfoot": 50, "bodytype": 50, "heightrange": 50},
    "dimclub": {"clubname": 255, "clublogo": 255},
}


def names(columns) -> list[str]:
    return [n for n, _ in columns]
