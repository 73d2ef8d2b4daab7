-- Players whose club name changed between consecutive editions.
WITH seasons AS (
  SELECT DISTINCT f.playerid, dy.year, dc.clubname
  FROM factplayerstats f
  JOIN dimyear dy ON f.yearid = dy.yearid
  JOIN dimclub dc ON f.clubid = dc.clubid
)
SELECT a.playerid, CAST(a.year AS INTEGER) AS year_from, a.clubname AS club_from, b.clubname AS club_to
FROM seasons a
JOIN seasons b ON a.playerid = b.playerid AND b.year = a.year + 1 AND a.clubname <> b.clubname
