"""The Spark cleaning job against the brute-force model, on the small table copy that
holds NULLs, repeated rows and repeated keys."""

import pytest

import model
from helpers import dict_rows, rows_of
from snapmart.plans import players
from snapmart.schemas import CLEAN_COLUMNS, names


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def model_clean(odd):
    return model.clean(model.read_raw(odd))


def test_clean_table_matches_model(spark, odd, model_clean):
    cols = names(CLEAN_COLUMNS)
    got = rows_of(players.clean_table(spark, odd), cols)
    want = dict_rows(model_clean, cols)
    assert len(got) == len(want)
    assert got == want


@pytest.mark.parametrize("job, columns, fn", [
    ("cleaned_names", ["name"], lambda t: {"name": model.clean_name(t["name"])}),
    ("repaired_logo_urls", ["club_logo"], lambda t: {"club_logo": model.repair_logo(t["club_logo"])}),
    ("parsed_money", ["value_euro", "wage_euro", "releaseclause_euro"],
     lambda t: {"value_euro": model.money(t["value"]), "wage_euro": model.money(t["wage"]),
                "releaseclause_euro": model.money(t["release_clause"])}),
    ("positions_from_tags", ["position"], lambda t: {"position": model.position(t["position"])}),
    ("loan_clubs_from_tags", ["loanedfrom"], lambda t: {"loanedfrom": model.loaned_from(t["loaned_from"])}),
    ("joined_dates", ["joined"], lambda t: {"joined": model.joined(t["joined"])}),
    ("contract_years", ["contractvaliduntil"],
     lambda t: {"contractvaliduntil": model.contract(t["contract_valid_until"])}),
    ("heights_in_cm", ["height_cm"], lambda t: {"height_cm": model.height_cm(t["height"])}),
    ("weights_in_kg", ["weight_kg"], lambda t: {"weight_kg": model.weight_kg(t["weight"])}),
    ("real_face_flags", ["realface"], lambda t: {"realface": model.real_face(t["real_face"])}),
    ("jersey_numbers", ["jerseynumber"], lambda t: {"jerseynumber": model.jersey(t["jersey_number"])}),
])
def test_single_step_jobs_match_model(spark, odd, job, columns, fn):
    keys = ["year", "id", "scraped_at"]
    got = rows_of(getattr(players, job)(spark, odd), keys + columns)
    want = dict_rows([{**{k: t[k] if k != "id" else t["_id"] for k in keys}, **fn(t)}
                      for t in model.trimmed(model.read_raw(odd))], keys + columns)
    assert got == want
