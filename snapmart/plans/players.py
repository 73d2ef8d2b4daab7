"""The cleaning job: two raw yearly rating files to one clean player-year table.

Order matters and follows the way the data was first cleaned:

1. read each file with its declared text schema; NA tokens and empty text are NULL;
2. trim Unicode whitespace from every text value;
3. parse names, money, work rates, body types, tags, dates, units and flags;
4. reconcile nationality, flag and (for players who kept their club) club logo
   across editions, over all rows;
5. clear logos of club-less rows, then repair logo URLs;
6. drop rows whose raw body-type label occurs fewer than two times over both files;
7. reconcile height, preferred foot and body type among the kept rows;
8. trim every text value again and turn empty text and NA tokens into NULL.

The whole job is one lazy plan. Both reconciliations are per-player aggregates joined
back on ``playerid``; the player key is the only wide shuffle of full rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart import functions as sf
from snapmart.config import LOGO_URL_PREFIX, NA_TOKENS
from snapmart.operators.cleaning import blank_to_null, trim_strings
from snapmart.operators.filters import flag_frequent, keep_frequent, value_counts
from snapmart.operators.joins import checked_broadcast
from snapmart.operators.reconcile import find_conflicts, reconcile_to_newest
from snapmart.schemas import (
    CLEAN_COLUMNS, CLEAN_REPORT_COLUMNS, RAW_REPORT_COLUMNS, RAW_TEXT_COLUMNS, SKILLS, names,
)
from snapmart.session import keep_methods_compiled
from snapmart.sources.snapshots import EDITIONS, scan_snapshots, spread

KEY_COLUMNS = ["year", "id", "scraped_at"]

# Raw columns whose text has to be read as a number, a date or a tagged name, with their clean columns.
READ_AS = {
    "id": "playerid", "age": "age", "overall": "overall", "potential": "potential", "value": "value_euro",
    "wage": "wage_euro", "special": "special", "international_reputation": "internationalreputation",
    "weak_foot": "weakfoot", "skill_moves": "skillmoves", "position": "position", "jersey_number": "jerseynumber",
    "joined": "joined", "loaned_from": "loanedfrom", "contract_valid_until": "contractvaliduntil",
    "height": "height_cm", "weight": "weight_kg", **{s: s for s in SKILLS},
    "best_overall_rating": "bestoverallrating", "release_clause": "releaseclause_euro",
    "defensive_awareness": "defensiveawareness",
}

# Raw columns read as numbers without any other parsing.
PLAIN_NUMBERS = {"age", "overall", "potential", "special", "international_reputation", "weak_foot", "skill_moves",
                 *SKILLS, "best_overall_rating", "defensive_awareness"}


def newest_edition(editions: Mapping[str, tuple[int, bool]] = EDITIONS) -> int:
    return max(year for year, _ in editions.values())


# --------------------------------------------------------------------------------------
# Stacking and text passes
# --------------------------------------------------------------------------------------

def trimmed(raw: DataFrame, numbers: bool = True) -> DataFrame:
    """Stacked raw rows with every text value trimmed; the stored id is kept as ``id``.

    ``numbers=False`` leaves out the columns that hold plain numbers, most of the table.
    """
    present = [c for c in RAW_TEXT_COLUMNS if c in raw.columns]
    out = raw.withColumn("_trimmed_id", sf.unicode_trim("id"))
    out = trim_strings(out, [c for c in present if c != "id" and (numbers or c not in PLAIN_NUMBERS)])
    return out


def _number(c: str, kind: str) -> Column:
    # Only a text that can't be read as it is may need the slow trim.
    return F.coalesce(F.expr(f"try_cast(`{c}` AS {kind})"), sf.unicode_trim(F.col(c)).try_cast(kind))


def _as_int(c: str) -> Column:
    return _number(c, "INT")


def _as_double(c: str) -> Column:
    return _number(c, "DOUBLE")


def clean_values(t: DataFrame) -> dict[str, Column]:
    """The typed value of each clean column, from trimmed raw rows."""
    attack, defense = sf.split_work_rate("work_rate")
    lower, upper = sf.range_bounds(sf.height_range("body_type"))
    has_da = "defensive_awareness" in t.columns
    return {
        "playerid": sf.parse_integer("_trimmed_id", "bigint"),
        "name": sf.clean_name("name"),
        "year": F.col("year"),
        "age": _as_int("age"),
        "photo": F.col("photo"),
        "nationality": F.col("nationality"),
        "flag": F.col("flag"),
        "overall": _as_int("overall"),
        "potential": _as_int("potential"),
        "clubname": F.col("club"),
        "clublogo": F.col("club_logo"),
        "value_euro": sf.parse_money("value"),
        "wage_euro": sf.parse_money("wage"),
        "special": _as_int("special"),
        "preferredfoot": sf.null_if_token("preferred_foot"),
        "internationalreputation": _as_double("international_reputation"),
        "weakfoot": _as_double("weak_foot"),
        "skillmoves": _as_double("skill_moves"),
        "attackworkrate": attack,
        "defenseworkrate": defense,
        "bodytype": sf.body_type_label("body_type"),
        "heightrange": sf.height_range("body_type"),
        "heightrangelowerbound": lower,
        "heightrangeupperbound": upper,
        "realface": sf.yes_no_to_bool("real_face"),
        "position": sf.text_after_tag("position"),
        "jerseynumber": sf.jersey_to_int("jersey_number"),
        "joined": sf.parse_joined_date("joined"),
        "loanedfrom": sf.text_between_tags("loaned_from"),
        "contractvaliduntil": sf.contract_year("contract_valid_until"),
        "height_cm": sf.height_to_cm("height"),
        "weight_kg": sf.weight_to_kg("weight"),
        **{s: _as_double(s) for s in SKILLS},
        "bestposition": F.col("best_position"),
        "bestoverallrating": _as_double("best_overall_rating"),
        "releaseclause_euro": sf.parse_money("release_clause"),
        "defensiveawareness": (_as_double("defensive_awareness") if has_da
                               else F.lit(None).cast("double")),
    }


def parsed(raw: DataFrame, logo_prefix: str = LOGO_URL_PREFIX) -> DataFrame:
    """Typed values of every raw row, before reconciliation.

    Keeps ``year``, the stored ``id``, ``scraped_at`` and ``_label`` (the raw body-type
    label used for rare-label counting), plus the 70 clean columns under their clean
    names (``clublogo`` not yet cleared or repaired).
    """
    t = trimmed(raw, numbers=False)
    cols = clean_values(t)
    return t.select(
        F.col("id"), F.col("scraped_at"), sf.body_label("body_type").alias("_label"),
        *[cols[n].alias(n) for n in names(CLEAN_COLUMNS)])


def clean_players(raw: DataFrame, newest: int = 2022,
                  logo_prefix: str = LOGO_URL_PREFIX,
                  labels_from: DataFrame | None = None,
                  frequent_labels: DataFrame | None = None) -> DataFrame:
    """The clean table (70 columns) plus ``scraped_at``, from stacked NA-nulled raw rows.

    Body-type labels are counted straight from the scan (one column) of ``raw``, or of
    ``labels_from`` when the rows to clean are a part of a larger set (all rows of
    some players), or taken as given from ``frequent_labels`` (a ``label`` column of
    the labels held by at least two rows); the rows are spread over all cores before
    the per-row parsing.
    """
    keep_methods_compiled(raw.sparkSession)
    p = parsed(spread(raw), logo_prefix)
    if frequent_labels is not None:
        kept = checked_broadcast(frequent_labels.select(F.col("label").alias("_kf_value"),
                                                        F.lit(True).alias("_kept")))
        p = (p.join(kept, F.col("_label") == F.col("_kf_value"), "left").drop("_kf_value")
             .withColumn("_kept", F.coalesce(F.col("_kept"), F.lit(False))))
    else:
        source = labels_from if labels_from is not None else raw
        labels = source.select(sf.body_label(sf.unicode_trim("body_type")).alias("_label"))
        p = flag_frequent(p, "_label", "_kept", 2, counts_from=labels)
    kept_only = {"height_cm": "_kept", "preferredfoot": "_kept", "bodytype": "_kept"}
    p = reconcile_to_newest(p, "playerid", "year", newest,
                            ["nationality", "flag", "clublogo", *kept_only],
                            same_as={"clublogo": "clubname"}, among=kept_only)
    p = p.where(F.col("_kept"))
    club = F.col("clubname")
    logo = sf.repair_logo_url(F.when((club != "") | club.isNull(), F.col("clublogo")), logo_prefix)
    texts = [n for n, t in CLEAN_COLUMNS if t == "string"]
    p = p.withColumn("clublogo", logo).select(*names(CLEAN_COLUMNS), "scraped_at")
    return blank_to_null(trim_strings(p, texts), texts)


# --------------------------------------------------------------------------------------
# Jobs over the rating files
# --------------------------------------------------------------------------------------

def _raw(spark: SparkSession, tables_dir: str, spread_rows: bool = True) -> DataFrame:
    return scan_snapshots(spark, tables_dir, EDITIONS, spread_rows)


def clean_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All 70 clean columns plus ``scraped_at`` (used by the warehouse build)."""
    return clean_players(_raw(spark, tables_dir, spread_rows=False), newest_edition(),
                         LOGO_URL_PREFIX)


def clean_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean player-year table without the 34 skill ratings."""
    return clean_table(spark, tables_dir).select(*names(CLEAN_REPORT_COLUMNS))


def stacked_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both files stacked by name with the edition year, values as stored (NA tokens NULL)."""
    return _raw(spark, tables_dir).select("year", *RAW_REPORT_COLUMNS, "scraped_at")


def trimmed_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stacked files with leading and trailing Unicode whitespace removed."""
    raw = _raw(spark, tables_dir)
    return trim_strings(raw, RAW_TEXT_COLUMNS).select("year", *RAW_REPORT_COLUMNS, "scraped_at")


def blank_free_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trimmed stack with empty text and NA tokens turned into NULL."""
    t = trim_strings(_raw(spark, tables_dir), RAW_TEXT_COLUMNS)
    return blank_to_null(t, RAW_TEXT_COLUMNS, NA_TOKENS).select(
        "year", *RAW_REPORT_COLUMNS, "scraped_at")


def _per_row(spark: SparkSession, tables_dir: str, **columns) -> DataFrame:
    t = trimmed(_raw(spark, tables_dir))
    return t.select(*KEY_COLUMNS, *[c.alias(n) for n, c in columns.items()])


def cleaned_names(spark, tables_dir):
    """Player names cut to their first run of non-digit characters."""
    return _per_row(spark, tables_dir, name=sf.clean_name("name"))


def repaired_logo_urls(spark, tables_dir):
    """Club logo URLs with a non-digit prefix before the image number removed."""
    return _per_row(spark, tables_dir, club_logo=sf.repair_logo_url("club_logo"))


def parsed_money(spark, tables_dir):
    """Value, wage and release clause as euro doubles."""
    return _per_row(spark, tables_dir, value_euro=sf.parse_money("value"),
                    wage_euro=sf.parse_money("wage"),
                    releaseclause_euro=sf.parse_money("release_clause"))


def split_work_rates(spark, tables_dir):
    """Attack and defence work rates from the combined text."""
    attack, defense = sf.split_work_rate("work_rate")
    return _per_row(spark, tables_dir, attackworkrate=attack, defenseworkrate=defense)


def split_body_types(spark, tables_dir):
    """Body-type label and height-range text."""
    return _per_row(spark, tables_dir, bodytype=sf.body_type_label("body_type"),
                    heightrange=sf.height_range("body_type"))


def height_range_bounds(spark, tables_dir):
    """Height range with its lower and upper bounds as ints."""
    rng = sf.height_range("body_type")
    lower, upper = sf.range_bounds(rng)
    return _per_row(spark, tables_dir, heightrange=rng, heightrangelowerbound=lower,
                    heightrangeupperbound=upper)


def positions_from_tags(spark, tables_dir):
    """Position code after the HTML tag."""
    return _per_row(spark, tables_dir, position=sf.text_after_tag("position"))


def loan_clubs_from_tags(spark, tables_dir):
    """Lending club name inside the link."""
    return _per_row(spark, tables_dir, loanedfrom=sf.text_between_tags("loaned_from"))


def joined_dates(spark, tables_dir):
    """Join dates parsed from either accepted form."""
    return _per_row(spark, tables_dir, joined=sf.parse_joined_date("joined"))


def contract_years(spark, tables_dir):
    """Contract end year from a year or a date."""
    return _per_row(spark, tables_dir,
                    contractvaliduntil=sf.contract_year("contract_valid_until"))


def heights_in_cm(spark, tables_dir):
    """Heights as whole centimetres."""
    return _per_row(spark, tables_dir, height_cm=sf.height_to_cm("height"))


def weights_in_kg(spark, tables_dir):
    """Weights as whole kilograms."""
    return _per_row(spark, tables_dir, weight_kg=sf.weight_to_kg("weight"))


def real_face_flags(spark, tables_dir):
    """Real-face flag as a boolean that is never NULL."""
    return _per_row(spark, tables_dir, realface=sf.yes_no_to_bool("real_face"))


def jersey_numbers(spark, tables_dir):
    """Jersey numbers as nullable ints."""
    return _per_row(spark, tables_dir, jerseynumber=sf.jersey_to_int("jersey_number"))


def clubless_logos_cleared(spark, tables_dir):
    """Logos removed where the club is blank (stored as whitespace only)."""
    club = F.col("club")
    logo = F.when((club != "") | club.isNull(), F.col("club_logo"))
    return _per_row(spark, tables_dir, club=club, club_logo=logo)


def body_type_counts(spark, tables_dir):
    """Rows per raw body-type label (space before the parenthesis kept) over both files."""
    t = trimmed(_raw(spark, tables_dir)).select(sf.body_label("body_type").alias("bodytype"))
    return value_counts(t, "bodytype", "n")


def rare_body_types_dropped(spark, tables_dir):
    """Rows whose body-type label is held by at least two rows over both files."""
    t = trimmed(_raw(spark, tables_dir)).withColumn("_label", sf.body_label("body_type"))
    kept = keep_frequent(t, "_label", 2)
    return kept.select(*KEY_COLUMNS, sf.unicode_trim("_label").alias("bodytype"))


def reconciled_nationality_flag(spark, tables_dir):
    """2021 nationality and flag made to agree with 2022 where a player's values conflict."""
    p = parsed(_raw(spark, tables_dir))
    r = reconcile_to_newest(p, "playerid", "year", newest_edition(), ["nationality", "flag"])
    return r.select(*KEY_COLUMNS, "nationality", "flag")


def reconciled_logos(spark, tables_dir):
    """2021 club logos made to agree with 2022 for players who kept their club."""
    p = parsed(_raw(spark, tables_dir))
    r = reconcile_to_newest(p, "playerid", "year", newest_edition(), ["clublogo"],
                            same_as={"clublogo": "clubname"})
    return r.select(*KEY_COLUMNS, F.col("clubname").alias("club"),
                    F.col("clublogo").alias("club_logo"))


def reconciled_height_foot_body(spark, tables_dir):
    """Height, preferred foot and body type reconciled among rows kept by the rare-label drop."""
    p = parsed(_raw(spark, tables_dir))
    p = flag_frequent(p, "_label", "_kept", 2, counts_from=p.select("_label"))
    kept_only = {"height_cm": "_kept", "preferredfoot": "_kept", "bodytype": "_kept"}
    r = reconcile_to_newest(p, "playerid", "year", newest_edition(), list(kept_only),
                            among=kept_only).where(F.col("_kept"))
    return r.select(*KEY_COLUMNS, "height_cm", "preferredfoot", "bodytype")


def attribute_conflicts(spark, tables_dir):
    """Players whose nationality, flag, logo, foot, height or body type differs across rows."""
    t = trimmed(_raw(spark, tables_dir))
    attrs = t.select(
        sf.parse_integer("_trimmed_id", "bigint").alias("playerid"),
        F.col("nationality"), F.col("flag"), F.col("club_logo"), F.col("preferred_foot"),
        sf.height_to_cm("height").alias("height_cm"),
        sf.body_type_label("body_type").alias("bodytype"))
    return find_conflicts(attrs, "playerid", ["nationality", "flag", "club_logo",
                                              "preferred_foot", "height_cm", "bodytype"])


def duplicate_snapshot_keys(spark, tables_dir):
    """Player ids held by more than one row within one yearly file.

    ``n_distinct`` counts distinct whole rows; rows equal in stored id and scrape
    time are identical copies, so those two columns identify a whole row.
    """
    raw = _raw(spark, tables_dir).select(
        "year", "id", "scraped_at",
        sf.parse_integer(sf.unicode_trim("id"), "bigint").alias("playerid"))
    groups = raw.groupBy("year", "playerid").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("id", "scraped_at").alias("n_distinct"))
    return groups.where(F.col("n_rows") > 1).select("year", "playerid", "n_rows", "n_distinct")


def unreadable_texts(raw: DataFrame) -> DataFrame:
    """``year, column_name, raw_value, n_rows`` for each text that is not missing but has no clean value."""
    t = trimmed(raw)
    clean, types = clean_values(t), dict(CLEAN_COLUMNS)

    def unread(column: str) -> Column:
        text = F.col("_trimmed_id" if column == "id" else column)
        value = clean[READ_AS[column]]
        if types[READ_AS[column]] == "string":
            value = sf.null_if_token(sf.unicode_trim(value))
        found = F.struct(F.lit(column).alias("column_name"), text.alias("raw_value"))
        return F.when(sf.null_if_token(text).isNotNull() & value.isNull(), found)

    texts = F.array_compact(F.array(*[unread(c) for c in READ_AS if c in t.columns]))
    return (t.select("year", F.explode(texts).alias("t")).groupBy("year", "t.column_name", "t.raw_value")
            .agg(F.count(F.lit(1)).alias("n_rows")))


def unreadable_values(spark, tables_dir):
    """Raw texts of both files that cleaning would turn into NULL because it can't read them."""
    return unreadable_texts(_raw(spark, tables_dir))
