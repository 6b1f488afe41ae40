-- Order headers with the first day of the basic start month (reporting month when missing).
SELECT SOURCE_SYSTEM_ERP, MANDT, AUFNR,
  CAST(date_trunc('month', CASE WHEN GSTRP IS NULL THEN DATE '2024-12-15'
    WHEN regexp_full_match(GSTRP, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(GSTRP, '%Y-%m-%d') AS DATE) END) AS DATE) AS start_date,
  GLTRP, GSTRI
FROM afko
