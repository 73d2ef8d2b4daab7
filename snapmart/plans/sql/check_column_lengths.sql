-- Warehouse text values longer than their declared limits, in characters.
SELECT 'dimplayer' AS table_name, 'name' AS column_name, CAST(playerid AS BIGINT) AS key_value,
       CAST(length(name) AS INTEGER) AS length
FROM dimplayer WHERE length(name) > 255
UNION
SELECT 'dimplayer' AS table_name, 'photo' AS column_name, CAST(playerid AS BIGINT) AS key_value,
       CAST(length(photo) AS INTEGER) AS length
FROM dimplayer WHERE length(photo) > 255
UNION
SELECT 'dimplayer' AS table_name, 'nationality' AS column_name, CAST(playerid AS BIGINT) AS key_value,
       CAST(length(nationality) AS INTEGER) AS length
FROM dimplayer WHERE length(nationality) > 255
UNION
SELECT 'dimplayer' AS table_name, 'flag' AS column_name, CAST(playerid AS BIGINT) AS key_value,
       CAST(length(flag) AS INTEGER) AS length
FROM dimplayer WHERE length(flag) > 255
UNION
SELECT 'dimplayer' AS table_name, 'preferredfoot' AS column_name, CAST(playerid AS BIGINT) AS key_value,
       CAST(length(preferredfoot) AS INTEGER) AS length
FROM dimplayer WHERE length(preferredfoot) > 50
UNION
SELECT 'dimplayer' AS table_name, 'bodytype' AS column_name, CAST(playerid AS BIGINT) AS key_value,
       CAST(length(bodytype) AS INTEGER) AS length
FROM dimplayer WHERE length(bodytype) > 50
UNION
SELECT 'dimplayer' AS table_name, 'heightrange' AS column_name, CAST(playerid AS BIGINT) AS key_value,
       CAST(length(heightrange) AS INTEGER) AS length
FROM dimplayer WHERE length(heightrange) > 50
UNION
SELECT 'dimclub' AS table_name, 'clubname' AS column_name, CAST(clubid AS BIGINT) AS key_value,
       CAST(length(clubname) AS INTEGER) AS length
FROM dimclub WHERE length(clubname) > 255
UNION
SELECT 'dimclub' AS table_name, 'clublogo' AS column_name, CAST(clubid AS BIGINT) AS key_value,
       CAST(length(clublogo) AS INTEGER) AS length
FROM dimclub WHERE length(clublogo) > 255
