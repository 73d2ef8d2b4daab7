-- Player ids held by more than one row within one yearly file, with distinct whole rows.
SELECT CAST(year AS INTEGER) AS year, playerid, COUNT(*) AS n_rows, COUNT(DISTINCT r) AS n_distinct
FROM (
  SELECT 2021 AS year, CAST(trim(r.id) AS BIGINT) AS playerid, r FROM ratings_2021 r
  UNION ALL
  SELECT 2022 AS year, CAST(trim(r.id) AS BIGINT) AS playerid, r FROM ratings_2022 r
)
GROUP BY year, playerid
HAVING COUNT(*) > 1
