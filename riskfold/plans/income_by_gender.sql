-- Mean income per gender without the 'XNA' code, with a 95% normal interval.
WITH g AS (
    SELECT CODE_GENDER,
           count(AMT_INCOME_TOTAL) AS n,
           avg(AMT_INCOME_TOTAL) AS mean_income,
           CASE WHEN count(AMT_INCOME_TOTAL) >= 2 THEN stddev_samp(AMT_INCOME_TOTAL) END AS sd_income
    FROM application
    WHERE CODE_GENDER IS NOT NULL AND CODE_GENDER <> 'XNA'
    GROUP BY CODE_GENDER
)
SELECT CODE_GENDER, CAST(n AS BIGINT) AS n, mean_income, sd_income,
       mean_income - 1.96 * sd_income / sqrt(n) AS ci_low,
       mean_income + 1.96 * sd_income / sqrt(n) AS ci_high
FROM g
