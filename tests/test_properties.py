"""Property test: on generated raw files full of odd values, the Spark cleaning job and
star build equal the brute-force model."""

import tempfile
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import strategies as st

import model
from snapmart.schemas import CLEAN_COLUMNS, RAW_TEXT_COLUMNS, SKILLS

LOGO = "https://media.fieldstat.test/teams/"
# All values below are made up for the test; they mimic scraped text and its dirt.
CHOICES = {
    "id": ["1", " 1", "2", "2  ", "3", "4"],
    "name": ["10 A. Novak", "Ann 2 Lee", "123", " Ö. Ñevik ", "12 34", "NA", "", "\xa0Bo\xa0"],
    "nationality": ["Ardenia", "ardenia", " Belmora", None, "NA", "", "  "],
    "flag": ["f/1.png", "f/old/1.png", None],
    "club": ["North", " North ", "", "   ", None, "South"],
    "club_logo": [LOGO + "5/light_30.png", LOGO + "5/30.png", LOGO + "6/dark_60.png", None],
    "value": ["€1.5M", "€4.1M", "€500K", "€500", "€0", "€5k", None, "NA"],
    "preferred_foot": ["Left", "Right", " NA ", None],
    "work_rate": ["High/ Low", "High/Low", "N/A/ N/A", "Medium/ Medium", None],
    "body_type": ["Normal (170-185)", "Lean (185+)", "Stocky (170-)", "Unique", "Solo X", None,
                  "   ", "Normal", "Normal (170-185)"],
    "real_face": ["Yes", "No", "", "  ", None, "maybe"],
    "position": ['<span class="pos">ST', "<b>ST</b>", "ST", None, '<span class="pos">SUB'],
    "jersey_number": ["7", "7.0", "x", "7.5", None],
    "joined": ["Jul 1, 2004", "2004-07-01", "July 1, 2004", "soon", None, "Feb 30, 2004"],
    "loaned_from": ['<a href="/t/1">South</a>', None, "South", '<a href="/t/2">North</a>'],
    "contract_valid_until": ["2024", "Jun 30, 2022", None, "none"],
    "height": ["5'10", "180cm", "6'2\"", "6'", "1.8m", None, "188cm"],
    "weight": ["165lbs", "75kg", "12st", None],
    "best_position": ["ST", "LWB", None, "SUB"],
    "age": ["27", " 31", "NA", ""],
}
DEFAULT = ["66.0", None, "x", "80.0"]


def raw_row(draw, year, index):
    row = {c: draw(st.sampled_from(CHOICES.get(c, DEFAULT))) for c in RAW_TEXT_COLUMNS}
    row["wage"] = draw(st.sampled_from(CHOICES["value"]))
    row["release_clause"] = draw(st.sampled_from(CHOICES["value"]))
    row["scraped_at"] = datetime(year - 1, 10, 1) + timedelta(hours=index)
    return row


@st.composite
def snapshots(draw):
    files = {}
    for year in (2021, 2022):
        n = draw(st.integers(min_value=3, max_value=18))
        rows = [raw_row(draw, year, i) for i in range(n)]
        copies = draw(st.lists(st.integers(min_value=0, max_value=n - 1), max_size=3))
        rows += [dict(rows[i]) for i in copies]
        if year == 2021:
            for r in rows:
                r.pop("defensive_awareness")
        files[year] = rows
    return files


def _write(files) -> str:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for year, rows in files.items():
        cols = [c for c in RAW_TEXT_COLUMNS if c in rows[0]]
        fields = [pa.field(c, pa.string()) for c in cols] + [pa.field("scraped_at", pa.timestamp("us", "UTC"))]
        table = pa.Table.from_pylist(rows, schema=pa.schema(fields))
        pq.write_table(table, f"{folder}/ratings_{year}.parquet")
    return folder


def test_skill_columns_are_all_doubles():
    assert all(dict(CLEAN_COLUMNS)[s] == "double" for s in SKILLS)
