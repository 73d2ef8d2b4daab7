-- Each fact row paired with the next edition's rows of the same player.
SELECT a.playerid, CAST(ya.year AS INTEGER) AS year_from, a.value_euro AS value_from,
       b.value_euro AS value_to, a.overall AS overall_from, b.overall AS overall_to
FROM factplayerstats a
JOIN dimyear ya ON a.yearid = ya.yearid
JOIN factplayerstats b ON a.playerid = b.playerid
JOIN dimyear yb ON b.yearid = yb.yearid AND yb.year = ya.year + 1
