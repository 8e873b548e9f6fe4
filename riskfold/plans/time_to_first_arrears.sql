-- Share of outside loans without arrears by age in months.
WITH opened AS (
  SELECT SK_ID_BUREAU, floor(min(DAYS_CREDIT) / 30.0)::BIGINT AS opened FROM bureau WHERE DAYS_CREDIT IS NOT NULL GROUP BY ALL
), ages AS (
  SELECT SK_ID_BUREAU, MONTHS_BALANCE - opened AS age_months, max(try_cast(trim(STATUS) AS DOUBLE)) > 0 AS late
  FROM bureau_balance JOIN opened USING (SK_ID_BUREAU)
  WHERE try_cast(trim(STATUS) AS DOUBLE) IS NOT NULL AND MONTHS_BALANCE >= opened GROUP BY ALL
), risk AS (
  SELECT age_months, count(*) AS loans_at_risk, count(*) FILTER (late) AS first_arrears
  FROM ages a WHERE NOT EXISTS (SELECT 1 FROM ages b WHERE b.SK_ID_BUREAU = a.SK_ID_BUREAU AND b.late AND b.age_months < a.age_months)
  GROUP BY age_months
)
SELECT age_months, loans_at_risk, first_arrears,
  (SELECT product(1 - r.first_arrears / r.loans_at_risk) FROM risk r WHERE r.age_months <= t.age_months) AS share_without_arrears
FROM risk t
