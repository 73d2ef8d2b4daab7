-- Each fact row with its player, club and year.
SELECT CAST(dy.year AS INTEGER) AS year, f.playerid, dp.name, dp.nationality, dc.clubname,
       f.overall, f.value_euro, f.wage_euro
FROM factplayerstats f
JOIN dimplayer dp ON f.playerid = dp.playerid
JOIN dimclub dc ON f.clubid = dc.clubid
JOIN dimyear dy ON f.yearid = dy.yearid
