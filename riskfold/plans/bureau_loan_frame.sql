-- Every bureau row with its loan's balance features and its client's bureau features.
WITH loan_features AS (
{bureau_balance_features}
), client_features AS (
{bureau_features}
)
SELECT
    b.SK_ID_CURR, b.SK_ID_BUREAU,
    l.BUREAU_BALANCE_RECORD_COUNT, l.BUREAU_BALANCE_OLDEST_MONTH, l.BUREAU_BALANCE_MOST_RECENT_MONTH,
    l.BUREAU_BALANCE_DPD_MAX, l.BUREAU_BALANCE_MONTH_SPAN, l.BUREAU_BALANCE_DPD_RATIO,
    l.BUREAU_BALANCE_HAS_POSITIVE_DPD,
    c.BUREAU_TOTAL_LOAN_COUNT, c.BUREAU_ACTIVE_LOAN_COUNT, c.BUREAU_CLOSED_LOAN_COUNT,
    c.BUREAU_ACTIVE_LOAN_RATIO, c.BUREAU_DAYS_CREDIT_MOST_RECENT, c.BUREAU_DAYS_CREDIT_OLDEST,
    c.BUREAU_DAYS_CREDIT_SPAN, c.BUREAU_OVERDUE_LOAN_RATIO, c.BUREAU_ACTIVE_AMT_CREDIT_SUM_DEBT_SUM,
    c.BUREAU_ACTIVE_AMT_CREDIT_SUM_SUM, c.BUREAU_ACTIVE_DEBT_RATIO,
    c.BUREAU_ACTIVE_AMT_CREDIT_MAX_OVERDUE_MAX, c.BUREAU_RECENT_1Y_LOAN_COUNT
FROM bureau b
LEFT JOIN loan_features l ON b.SK_ID_BUREAU = l.SK_ID_BUREAU
LEFT JOIN client_features c ON b.SK_ID_CURR = c.SK_ID_CURR
