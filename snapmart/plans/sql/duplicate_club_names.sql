-- Club names held under more than one key.
SELECT clubname, COUNT(*) AS n_keys, COUNT(DISTINCT clublogo) AS n_logos
FROM dimclub
GROUP BY clubname
HAVING COUNT(*) > 1
