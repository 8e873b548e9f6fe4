-- Seventeen client-level bureau features rolled up from the loan frame.
WITH frame AS (
{bureau_loan_frame}
)
SELECT
    SK_ID_CURR,
    CAST(count(SK_ID_BUREAU) AS BIGINT) AS SK_ID_BUREAU_COUNT,
    max(BUREAU_BALANCE_DPD_MAX) AS BUREAU_BALANCE_DPD_MAX_MAX,
    avg(BUREAU_BALANCE_DPD_MAX) AS BUREAU_BALANCE_DPD_MAX_MEAN,
    avg(BUREAU_BALANCE_DPD_RATIO) AS BUREAU_BALANCE_DPD_RATIO_MEAN,
    max(BUREAU_BALANCE_DPD_RATIO) AS BUREAU_BALANCE_DPD_RATIO_MAX,
    CAST(coalesce(sum(BUREAU_BALANCE_HAS_POSITIVE_DPD), 0) AS BIGINT) AS BUREAU_BALANCE_HAS_POSITIVE_DPD_SUM,
    avg(BUREAU_BALANCE_HAS_POSITIVE_DPD) AS BUREAU_BALANCE_HAS_POSITIVE_DPD_MEAN,
    avg(BUREAU_BALANCE_MONTH_SPAN) AS BUREAU_BALANCE_MONTH_SPAN_MEAN,
    CAST(max(BUREAU_BALANCE_MONTH_SPAN) AS BIGINT) AS BUREAU_BALANCE_MONTH_SPAN_MAX,
    CAST(max(BUREAU_DAYS_CREDIT_MOST_RECENT) AS BIGINT) AS BUREAU_DAYS_CREDIT_MOST_RECENT_MAX,
    CAST(min(BUREAU_DAYS_CREDIT_MOST_RECENT) AS BIGINT) AS BUREAU_DAYS_CREDIT_MOST_RECENT_MIN,
    CAST(max(BUREAU_BALANCE_OLDEST_MONTH) AS BIGINT) AS BUREAU_BALANCE_OLDEST_MONTH_MAX,
    CAST(min(BUREAU_BALANCE_OLDEST_MONTH) AS BIGINT) AS BUREAU_BALANCE_OLDEST_MONTH_MIN,
    CAST(max(BUREAU_BALANCE_MOST_RECENT_MONTH) AS BIGINT) AS BUREAU_BALANCE_MOST_RECENT_MONTH_MAX,
    CAST(min(BUREAU_BALANCE_MOST_RECENT_MONTH) AS BIGINT) AS BUREAU_BALANCE_MOST_RECENT_MONTH_MIN,
    sum(BUREAU_BALANCE_DPD_RATIO * BUREAU_BALANCE_MONTH_SPAN)
        / nullif(sum(CASE WHEN BUREAU_BALANCE_DPD_RATIO IS NOT NULL THEN BUREAU_BALANCE_MONTH_SPAN END), 0)
        AS BUREAU_BALANCE_DPD_RATIO_WEIGHTED_MEAN,
    CAST(max(CASE WHEN {recent_column} >= -3 AND BUREAU_BALANCE_DPD_MAX > 0 THEN 1 ELSE 0 END) AS INTEGER)
        AS HAS_RECENT_DPD
FROM frame
WHERE SK_ID_CURR IS NOT NULL
GROUP BY SK_ID_CURR
