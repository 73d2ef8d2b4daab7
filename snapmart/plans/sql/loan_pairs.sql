-- Loaned rows with the club and the lending club by name.
SELECT CAST(dy.year AS INTEGER) AS year, f.playerid, c.clubname, l.clubname AS lendername
FROM factplayerstats f
JOIN dimyear dy ON f.yearid = dy.yearid
JOIN dimclub c ON f.clubid = c.clubid
JOIN dimclub l ON f.loanedfromid = l.clubid
WHERE f.loanedfromid IS NOT NULL
