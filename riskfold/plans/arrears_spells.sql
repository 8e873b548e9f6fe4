-- Unbroken runs of months in arrears per outside loan.
WITH months AS (
  SELECT SK_ID_BUREAU, MONTHS_BALANCE, max(try_cast(trim(STATUS) AS DOUBLE)) AS level
  FROM bureau_balance WHERE MONTHS_BALANCE IS NOT NULL GROUP BY ALL
), marked AS (
  SELECT m.*, NOT EXISTS (SELECT 1 FROM months p WHERE p.SK_ID_BUREAU = m.SK_ID_BUREAU AND p.MONTHS_BALANCE = m.MONTHS_BALANCE - 1 AND p.level > 0) AS starts
  FROM months m WHERE level > 0
), runs AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY SK_ID_BUREAU ORDER BY MONTHS_BALANCE) AS run FROM marked
), spells AS (
  SELECT SK_ID_BUREAU, min(MONTHS_BALANCE) AS start_month, max(MONTHS_BALANCE) AS end_month, max(level) AS worst_level FROM runs GROUP BY SK_ID_BUREAU, run
)
SELECT SK_ID_BUREAU, start_month, end_month - start_month + 1 AS months, worst_level,
  end_month = (SELECT max(MONTHS_BALANCE) FROM months m WHERE m.SK_ID_BUREAU = s.SK_ID_BUREAU) AS ongoing
FROM spells s
