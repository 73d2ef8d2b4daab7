-- Non-NULL fact key values with no parent row in their dimension.
SELECT 'yearid' AS fk_column, CAST(f.yearid AS BIGINT) AS key_value, COUNT(*) AS n_rows
FROM factplayerstats f
WHERE f.yearid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dimyear d WHERE d.yearid = f.yearid)
GROUP BY f.yearid
UNION ALL
SELECT 'playerid' AS fk_column, CAST(f.playerid AS BIGINT) AS key_value, COUNT(*) AS n_rows
FROM factplayerstats f
WHERE f.playerid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dimplayer d WHERE d.playerid = f.playerid)
GROUP BY f.playerid
UNION ALL
SELECT 'clubid' AS fk_column, CAST(f.clubid AS BIGINT) AS key_value, COUNT(*) AS n_rows
FROM factplayerstats f
WHERE f.clubid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dimclub d WHERE d.clubid = f.clubid)
GROUP BY f.clubid
UNION ALL
SELECT 'positionid' AS fk_column, CAST(f.positionid AS BIGINT) AS key_value, COUNT(*) AS n_rows
FROM factplayerstats f
WHERE f.positionid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dimposition d WHERE d.positionid = f.positionid)
GROUP BY f.positionid
UNION ALL
SELECT 'bestpositionid' AS fk_column, CAST(f.bestpositionid AS BIGINT) AS key_value, COUNT(*) AS n_rows
FROM factplayerstats f
WHERE f.bestpositionid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dimposition d WHERE d.positionid = f.bestpositionid)
GROUP BY f.bestpositionid
UNION ALL
SELECT 'attackworkrateid' AS fk_column, CAST(f.attackworkrateid AS BIGINT) AS key_value, COUNT(*) AS n_rows
FROM factplayerstats f
WHERE f.attackworkrateid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dimworkrate d WHERE d.workrateid = f.attackworkrateid)
GROUP BY f.attackworkrateid
UNION ALL
SELECT 'defenseworkrateid' AS fk_column, CAST(f.defenseworkrateid AS BIGINT) AS key_value, COUNT(*) AS n_rows
FROM factplayerstats f
WHERE f.defenseworkrateid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dimworkrate d WHERE d.workrateid = f.defenseworkrateid)
GROUP BY f.defenseworkrateid
UNION ALL
SELECT 'loanedfromid' AS fk_column, CAST(f.loanedfromid AS BIGINT) AS key_value, COUNT(*) AS n_rows
FROM factplayerstats f
WHERE f.loanedfromid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dimclub d WHERE d.clubid = f.loanedfromid)
GROUP BY f.loanedfromid
