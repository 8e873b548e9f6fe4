-- Thirteen outside-credit features per client (DuckDB dialect, over a view named bureau).
WITH b AS (
    SELECT SK_ID_CURR, SK_ID_BUREAU, CREDIT_ACTIVE, DAYS_CREDIT,
           CASE WHEN isnan(AMT_CREDIT_SUM) THEN NULL ELSE AMT_CREDIT_SUM END AS credit,
           CASE WHEN isnan(AMT_CREDIT_SUM_DEBT) THEN NULL ELSE AMT_CREDIT_SUM_DEBT END AS debt,
           CASE WHEN isnan(AMT_CREDIT_MAX_OVERDUE) THEN NULL ELSE AMT_CREDIT_MAX_OVERDUE END AS overdue
    FROM bureau
    WHERE SK_ID_CURR IS NOT NULL
)
SELECT
    SK_ID_CURR,
    CAST(count(DISTINCT SK_ID_BUREAU) AS BIGINT) AS BUREAU_TOTAL_LOAN_COUNT,
    CAST(sum(CASE WHEN CREDIT_ACTIVE = 'Active' THEN 1 ELSE 0 END) AS BIGINT) AS BUREAU_ACTIVE_LOAN_COUNT,
    CAST(sum(CASE WHEN CREDIT_ACTIVE = 'Closed' THEN 1 ELSE 0 END) AS BIGINT) AS BUREAU_CLOSED_LOAN_COUNT,
    coalesce(sum(CASE WHEN CREDIT_ACTIVE = 'Active' THEN 1 ELSE 0 END)
             / nullif(sum(CASE WHEN CREDIT_ACTIVE IN ('Active', 'Closed') THEN 1 ELSE 0 END), 0), 0.0)
        AS BUREAU_ACTIVE_LOAN_RATIO,
    CAST(coalesce(max(DAYS_CREDIT), 0) AS BIGINT) AS BUREAU_DAYS_CREDIT_MOST_RECENT,
    CAST(coalesce(min(DAYS_CREDIT), 0) AS BIGINT) AS BUREAU_DAYS_CREDIT_OLDEST,
    CAST(coalesce(max(DAYS_CREDIT) - min(DAYS_CREDIT), 0) AS BIGINT) AS BUREAU_DAYS_CREDIT_SPAN,
    avg(CASE WHEN overdue > 0 THEN 1.0 ELSE 0.0 END) AS BUREAU_OVERDUE_LOAN_RATIO,
    coalesce(sum(debt) FILTER (WHERE CREDIT_ACTIVE = 'Active'), 0.0) AS BUREAU_ACTIVE_AMT_CREDIT_SUM_DEBT_SUM,
    coalesce(sum(credit) FILTER (WHERE CREDIT_ACTIVE = 'Active'), 0.0) AS BUREAU_ACTIVE_AMT_CREDIT_SUM_SUM,
    coalesce(sum(debt) FILTER (WHERE CREDIT_ACTIVE = 'Active')
             / nullif(sum(credit) FILTER (WHERE CREDIT_ACTIVE = 'Active'), 0), 0.0) AS BUREAU_ACTIVE_DEBT_RATIO,
    coalesce(max(overdue) FILTER (WHERE CREDIT_ACTIVE = 'Active'), 0.0) AS BUREAU_ACTIVE_AMT_CREDIT_MAX_OVERDUE_MAX,
    CAST(count(DISTINCT SK_ID_BUREAU) FILTER (WHERE DAYS_CREDIT > -365) AS BIGINT) AS BUREAU_RECENT_1Y_LOAN_COUNT
FROM b
GROUP BY SK_ID_CURR
