"""Analytical questions over the star schema.

Each top-1 question comes with its whole-table form. Joins to ``dimplayer`` count
repeated dimension rows again, as an inner join does. Where the question only needs
a sum, mean, minimum or maximum, the fact is first aggregated per player (or club)
with map-side partial aggregation, and the much smaller result is joined to the
dimension with the dimension's row multiplicity. That gives exactly the join-then-
aggregate answer without shuffling the fact on the dimension key, and a player or
club holding a large share of the rows is combined in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.operators.joins import checked_broadcast
from snapmart.operators.ranking import desc_first, top_k
from snapmart.sources.snapshots import read_table


def _tables(spark: SparkSession, tables_dir: str, *table_names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in table_names]


def _player_copies(dimplayer: DataFrame, *attrs: str) -> DataFrame:
    """``playerid, <attrs>, copies``: how many dimension rows each player/attribute pair has."""
    return dimplayer.groupBy("playerid", *attrs).agg(F.count(F.lit(1)).alias("copies"))


def _fact_years(fact: DataFrame, dimyear: DataFrame) -> DataFrame:
    """The fact with ``year`` from ``dimyear`` (inner join on ``yearid``)."""
    years = checked_broadcast(dimyear.select("yearid", "year"))
    return fact.join(years, "yearid")


# Year-over-year value change -------------------------------------------------------------

def value_changes(fact: DataFrame, dimplayer: DataFrame, dimyear: DataFrame) -> DataFrame:
    """One row per pair of a player's rows in consecutive years, times dimension copies.

    ``playerid, name, year_from, valueincrease``. The pairs are the requested output,
    so their number is the product of the two years' row counts for each player.
    """
    f = _fact_years(fact, dimyear).select("playerid", "year", "value_euro")
    a, b = f.alias("a"), f.alias("b")
    pairs = a.join(b, (F.col("a.playerid") == F.col("b.playerid"))
                   & (F.col("b.year") == F.col("a.year") + 1))
    pairs = pairs.select(F.col("a.playerid").alias("playerid"),
                         F.col("a.year").alias("year_from"),
                         (F.col("b.value_euro") - F.col("a.value_euro")).alias("valueincrease"))
    return (pairs.join(dimplayer.select("playerid", "name"), "playerid")
            .select("playerid", "name", "year_from", "valueincrease"))


def top_value_increase_from(fact: DataFrame, dimplayer: DataFrame, dimyear: DataFrame,
                            k: int = 1, nulls: str = "first") -> DataFrame:
    """Largest rise in value between consecutive years: ``playerid, name, valueincrease``.

    Instead of emitting every pair, each (player, year) is reduced to its lowest and
    highest value and whether any value is NULL. The best pair of two consecutive
    years is then ``max(next year) - min(this year)``, and it is NULL when either
    side holds a NULL (a NULL difference sorts first). Ties go to the lower playerid.
    """
    f = _fact_years(fact, dimyear)
    per_year = f.groupBy("playerid", "year").agg(
        F.min("value_euro").alias("vmin"), F.max("value_euro").alias("vmax"),
        F.max(F.col("value_euro").isNull().cast("int")).alias("has_null"))
    a, b = per_year.alias("a"), per_year.alias("b")
    best = a.join(b, (F.col("a.playerid") == F.col("b.playerid"))
                  & (F.col("b.year") == F.col("a.year") + 1)).select(
        F.col("a.playerid").alias("playerid"),
        F.when((F.col("a.has_null") + F.col("b.has_null")) == 0,
               F.col("b.vmax") - F.col("a.vmin")).alias("valueincrease"))
    players = dimplayer.select("playerid", "name").distinct()
    ranked = best.join(players, "playerid")
    order = [desc_first("valueincrease", nulls), F.col("playerid").asc(), F.col("name").asc()]
    return top_k(ranked, order, k).select("playerid", "name", "valueincrease")


# Total wage --------------------------------------------------------------------------------

def total_wages(fact: DataFrame, dimplayer: DataFrame) -> DataFrame:
    """Sum of ``wage_euro`` per (playerid, name) over the fact joined to ``dimplayer``."""
    per_player = fact.groupBy("playerid").agg(F.sum("wage_euro").alias("wage_sum"))
    joined = per_player.join(_player_copies(dimplayer, "name"), "playerid")
    return joined.select("playerid", "name",
                         (F.col("wage_sum") * F.col("copies")).alias("totalwage"))


def top_total_wage_from(fact, dimplayer, k: int = 1, nulls: str = "first") -> DataFrame:
    order = [desc_first("totalwage", nulls), F.col("playerid").asc(), F.col("name").asc_nulls_first()]
    return top_k(total_wages(fact, dimplayer), order, k)


# Club tenure -------------------------------------------------------------------------------

def club_tenures_from(fact: DataFrame, dimplayer: DataFrame, dimclub: DataFrame) -> DataFrame:
    """Earliest join and latest contract end per player and club, as a duration in years."""
    spans = (fact.where(F.col("joined").isNotNull() & F.col("contractvaliduntil").isNotNull())
             .groupBy("playerid", "clubid")
             .agg(F.min("joined").alias("join_date"),
                  F.max("contractvaliduntil").alias("last_year")))
    players = dimplayer.select("playerid", F.col("name").alias("player_name")).distinct()
    clubs = checked_broadcast(dimclub.select("clubid", "clubname").distinct())
    joined = spans.join(players, "playerid").join(clubs, "clubid")
    return joined.select(
        "playerid", "clubid", "player_name", "clubname", "join_date",
        (F.col("last_year") - F.year("join_date")).cast("int").alias("duration_years"))


def longest_club_tenure_from(fact, dimplayer, dimclub, k: int = 1) -> DataFrame:
    order = [F.desc_nulls_first("duration_years"), F.col("playerid").asc(),
             F.col("clubid").asc(), F.col("player_name").asc_nulls_first(),
             F.col("clubname").asc_nulls_first()]
    return top_k(club_tenures_from(fact, dimplayer, dimclub), order, k).select(
        "player_name", "clubname", "join_date", "duration_years")


# Weight by nation ---------------------------------------------------------------------------

def weight_by_nation(fact: DataFrame, dimplayer: DataFrame, dimyear: DataFrame,
                     year: int | None = None) -> DataFrame:
    """Mean ``weight_kg`` and joined row count per (year, nationality).

    The fact is summed per (player, year) first; the sums are scaled by each player's
    dimension copies, which is what joining row by row would count.
    """
    f = _fact_years(fact, dimyear)
    if year is not None:
        f = f.where(F.col("year") == year)
    per_player = f.groupBy("playerid", "year").agg(
        F.sum("weight_kg").alias("w_sum"), F.count("weight_kg").alias("w_n"),
        F.count(F.lit(1)).alias("rows"))
    joined = per_player.join(_player_copies(dimplayer, "nationality"), "playerid")
    grouped = joined.groupBy("year", "nationality").agg(
        F.sum(F.col("w_sum") * F.col("copies")).alias("w_sum"),
        F.sum(F.col("w_n") * F.col("copies")).alias("w_n"),
        F.sum(F.col("rows") * F.col("copies")).alias("n_rows"))
    return grouped.select(
        "year", "nationality",
        F.when(F.col("w_n") > 0, F.col("w_sum").cast("double") / F.col("w_n"))
        .alias("average_weight_kg"),
        F.col("n_rows").cast("bigint").alias("n_rows"))


def heaviest_nation_from(fact, dimplayer, dimyear, year: int = 2022, k: int = 1) -> DataFrame:
    order = [F.desc_nulls_first("average_weight_kg"), F.asc_nulls_first("nationality")]
    return top_k(weight_by_nation(fact, dimplayer, dimyear, year), order, k).select(
        "nationality", "average_weight_kg")


# Club rating ---------------------------------------------------------------------------------

def club_ratings(fact: DataFrame, dimclub: DataFrame, min_rows: int = 11,
                 distinct_players: bool = False) -> DataFrame:
    """Mean ``overall`` per club name over clubs with at least ``min_rows`` player rows.

    Keys that share a name pool together; rows are counted, not distinct players,
    unless ``distinct_players`` asks for the threshold on distinct player ids.
    """
    if distinct_players:
        joined = fact.join(dimclub.select("clubid", "clubname"), "clubid")
        grouped = joined.groupBy("clubname").agg(
            F.count_distinct("playerid").alias("n_rows"), F.avg("overall").alias("average_overall"))
        return grouped.where(F.col("n_rows") >= min_rows).select(
            "clubname", "average_overall", F.col("n_rows").cast("bigint").alias("n_rows"))
    per_club = fact.groupBy("clubid").agg(
        F.count("playerid").alias("n"), F.sum("overall").alias("o_sum"),
        F.count("overall").alias("o_n"))
    clubs = dimclub.select("clubid", "clubname")
    grouped = per_club.join(clubs, "clubid").groupBy("clubname").agg(
        F.sum("n").alias("n_rows"), F.sum("o_sum").alias("o_sum"), F.sum("o_n").alias("o_n"))
    return grouped.where(F.col("n_rows") >= min_rows).select(
        "clubname",
        F.when(F.col("o_n") > 0, F.col("o_sum").cast("double") / F.col("o_n"))
        .alias("average_overall"),
        F.col("n_rows").cast("bigint").alias("n_rows"))


def best_rated_club_from(fact, dimclub, min_rows: int = 11, k: int = 1,
                         distinct_players: bool = False) -> DataFrame:
    order = [F.desc_nulls_first("average_overall"), F.asc_nulls_first("clubname")]
    return top_k(club_ratings(fact, dimclub, min_rows, distinct_players), order, k).select(
        "clubname", "average_overall")


# Approximate distinct players ----------------------------------------------------------------

def approx_players_by_club(fact: DataFrame, dimclub: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct players per club name, from mergeable HLL sketches.

    One sketch per club key is built with partial aggregation, then the sketches of
    keys sharing a name are unioned, so the fact is never shuffled by name.
    """
    sketches = (fact.where(F.col("clubid").isNotNull())
                .groupBy("clubid")
                .agg(F.hll_sketch_agg("playerid", lg_k).alias("sk"),
                     F.count(F.lit(1)).alias("rows")))
    clubs = dimclub.select("clubid", "clubname")
    merged = sketches.join(clubs, "clubid").groupBy("clubname").agg(
        F.hll_union_agg("sk", True).alias("sk"))
    return merged.select("clubname", F.hll_sketch_estimate("sk").cast("bigint").alias("players"))


def approx_players_by_nation(fact: DataFrame, dimplayer: DataFrame, dimyear: DataFrame,
                             relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct players per (year, nationality)."""
    f = _fact_years(fact, dimyear).select("playerid", "year").distinct()
    joined = f.join(dimplayer.select("playerid", "nationality").distinct(), "playerid")
    return joined.groupBy("year", "nationality").agg(
        F.approx_count_distinct("playerid", relative_sd).cast("bigint").alias("players"))


# Denormalised views ---------------------------------------------------------------------------

def player_seasons(fact, dimplayer, dimclub, dimyear) -> DataFrame:
    """Each fact row with its player, club and year (inner joins; repeats repeat)."""
    f = _fact_years(fact, dimyear)
    f = f.join(checked_broadcast(dimclub.select("clubid", "clubname")), "clubid")
    f = f.join(dimplayer.select("playerid", "name", "nationality"), "playerid")
    return f.select("year", "playerid", "name", "nationality", "clubname", "overall",
                    "value_euro", "wage_euro")


def next_period_rows(fact: DataFrame, dimyear: DataFrame) -> DataFrame:
    """Each fact row paired with every row of the same player in the next year."""
    f = _fact_years(fact, dimyear).select("playerid", "year", "value_euro", "overall")
    a, b = f.alias("a"), f.alias("b")
    pairs = a.join(b, (F.col("a.playerid") == F.col("b.playerid"))
                   & (F.col("b.year") == F.col("a.year") + 1))
    return pairs.select(
        F.col("a.playerid").alias("playerid"), F.col("a.year").alias("year_from"),
        F.col("a.value_euro").alias("value_from"), F.col("b.value_euro").alias("value_to"),
        F.col("a.overall").alias("overall_from"), F.col("b.overall").alias("overall_to"))


def loans(fact: DataFrame, dimclub: DataFrame, dimyear: DataFrame) -> DataFrame:
    """Loaned rows with the club and the lending club by name."""
    f = _fact_years(fact.where(F.col("loanedfromid").isNotNull()), dimyear)
    clubs = checked_broadcast(dimclub.select("clubid", "clubname"))
    lenders = clubs.select(F.col("clubid").alias("loanedfromid"),
                           F.col("clubname").alias("lendername"))
    return (f.join(clubs, "clubid").join(lenders, "loanedfromid")
            .select("year", "playerid", "clubname", "lendername"))


def club_moves_from(fact: DataFrame, dimclub: DataFrame, dimyear: DataFrame) -> DataFrame:
    """Players whose club name changed between consecutive editions.

    Each player's rows are first reduced to distinct (player, year, club name), so
    repeated rows and club names held under two keys do not multiply pairs. One row per
    player, year and (from, to) pair of different names: ``playerid, year_from,
    club_from, club_to``.
    """
    clubs = checked_broadcast(dimclub.select("clubid", "clubname"))
    seasons = (_fact_years(fact, dimyear).join(clubs, "clubid")
               .select("playerid", "year", "clubname").distinct())
    a, b = seasons.alias("a"), seasons.alias("b")
    moves = a.join(b, (F.col("a.playerid") == F.col("b.playerid"))
                   & (F.col("b.year") == F.col("a.year") + 1)
                   & (F.col("a.clubname") != F.col("b.clubname")))
    return moves.select(F.col("a.playerid").alias("playerid"), F.col("a.year").alias("year_from"),
                        F.col("a.clubname").alias("club_from"), F.col("b.clubname").alias("club_to"))


# Jobs over a folder of warehouse tables -------------------------------------------------------

def top_value_increase(spark, tables_dir):
    """The player whose value rose most between consecutive editions."""
    return top_value_increase_from(*_tables(spark, tables_dir, "factplayerstats", "dimplayer", "dimyear"))


def value_change_by_player(spark, tables_dir):
    """Year-over-year value change for every pair of consecutive rows."""
    return value_changes(*_tables(spark, tables_dir, "factplayerstats", "dimplayer", "dimyear"))


def top_total_wage(spark, tables_dir):
    """The player with the largest total wage over all editions."""
    return top_total_wage_from(*_tables(spark, tables_dir, "factplayerstats", "dimplayer"))


def total_wage_by_player(spark, tables_dir):
    """Total wage per player over all editions."""
    return total_wages(*_tables(spark, tables_dir, "factplayerstats", "dimplayer"))


def longest_club_tenure(spark, tables_dir):
    """The longest stay at one club, from first join to latest contract end."""
    return longest_club_tenure_from(*_tables(spark, tables_dir, "factplayerstats", "dimplayer", "dimclub"))


def club_tenures(spark, tables_dir):
    """Tenure for every player and club."""
    return club_tenures_from(*_tables(spark, tables_dir, "factplayerstats", "dimplayer", "dimclub"))


def heaviest_nation(spark, tables_dir):
    """The nationality with the highest mean weight in 2022."""
    return heaviest_nation_from(*_tables(spark, tables_dir, "factplayerstats", "dimplayer", "dimyear"))


def avg_weight_by_nation(spark, tables_dir):
    """Mean weight per nationality and edition."""
    return weight_by_nation(*_tables(spark, tables_dir, "factplayerstats", "dimplayer", "dimyear"))


def best_rated_club(spark, tables_dir):
    """The club with the best mean rating among clubs with at least 11 rows."""
    return best_rated_club_from(*_tables(spark, tables_dir, "factplayerstats", "dimclub"))


def club_rating_table(spark, tables_dir):
    """Mean rating for every club with at least 11 rows."""
    return club_ratings(*_tables(spark, tables_dir, "factplayerstats", "dimclub"))


def approx_players_per_club(spark, tables_dir):
    """Approximate distinct players per club name."""
    return approx_players_by_club(*_tables(spark, tables_dir, "factplayerstats", "dimclub"))


def approx_players_per_nation(spark, tables_dir):
    """Approximate distinct players per nationality and edition."""
    return approx_players_by_nation(*_tables(spark, tables_dir, "factplayerstats", "dimplayer", "dimyear"))


def player_season_view(spark, tables_dir):
    """Fact rows with player, club and year."""
    return player_seasons(*_tables(spark, tables_dir, "factplayerstats", "dimplayer", "dimclub", "dimyear"))


def next_period_pairs(spark, tables_dir):
    """Each fact row paired with the next edition's rows of the same player."""
    return next_period_rows(*_tables(spark, tables_dir, "factplayerstats", "dimyear"))


def loan_pairs(spark, tables_dir):
    """Loaned players with club and lending club names."""
    return loans(*_tables(spark, tables_dir, "factplayerstats", "dimclub", "dimyear"))


def club_moves(spark, tables_dir):
    """Players whose club changed between consecutive editions."""
    return club_moves_from(*_tables(spark, tables_dir, "factplayerstats", "dimclub", "dimyear"))
