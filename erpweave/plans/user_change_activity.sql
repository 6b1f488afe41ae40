-- Monthly change activity per user.
WITH c AS (SELECT DISTINCT * FROM cdpos)
SELECT USERNAME, CAST(date_trunc('month', timezone('UTC', CHANGED_AT)) AS DATE) AS month,
  count(*) AS changes, count(DISTINCT OBJNR) AS orders,
  count(*) FILTER (WHERE FNAME IN ('GLTRP', 'GSTRP', 'LTRMI')) AS date_changes
FROM c GROUP BY ALL
