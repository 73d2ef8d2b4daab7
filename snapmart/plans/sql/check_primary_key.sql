-- Dimension keys that are NULL or held by more than one row.
SELECT 'dimplayer' AS table_name, CAST(playerid AS BIGINT) AS key_value, COUNT(*) AS n_rows
FROM dimplayer GROUP BY playerid HAVING COUNT(*) > 1 OR playerid IS NULL
UNION ALL
SELECT 'dimclub', CAST(clubid AS BIGINT), COUNT(*) FROM dimclub
GROUP BY clubid HAVING COUNT(*) > 1 OR clubid IS NULL
UNION ALL
SELECT 'dimyear', CAST(yearid AS BIGINT), COUNT(*) FROM dimyear
GROUP BY yearid HAVING COUNT(*) > 1 OR yearid IS NULL
UNION ALL
SELECT 'dimposition', CAST(positionid AS BIGINT), COUNT(*) FROM dimposition
GROUP BY positionid HAVING COUNT(*) > 1 OR positionid IS NULL
UNION ALL
SELECT 'dimworkrate', CAST(workrateid AS BIGINT), COUNT(*) FROM dimworkrate
GROUP BY workrateid HAVING COUNT(*) > 1 OR workrateid IS NULL
