-- A query over outside credits and month rows as known a year back (day -365, month -12), offsets re-based.
WITH latest AS (
    SELECT * FROM main.bureau_snapshots
    WHERE DAYS_SNAPSHOT <= -365
    QUALIFY row_number() OVER (PARTITION BY SK_ID_BUREAU ORDER BY DAYS_SNAPSHOT DESC, SNAPSHOT_ID DESC) = 1
), bureau AS (
    SELECT b.SK_ID_CURR, b.SK_ID_BUREAU, b.DAYS_CREDIT + 365 AS DAYS_CREDIT, b.AMT_CREDIT_SUM,
           s.CREDIT_ACTIVE, s.AMT_CREDIT_SUM_DEBT, s.AMT_CREDIT_MAX_OVERDUE
    FROM main.bureau b LEFT JOIN latest s ON b.SK_ID_BUREAU = s.SK_ID_BUREAU
    WHERE b.DAYS_CREDIT <= -365
), bureau_balance AS (
    SELECT SK_ID_BUREAU, MONTHS_BALANCE + 12 AS MONTHS_BALANCE, STATUS
    FROM main.bureau_balance
    WHERE MONTHS_BALANCE <= -12
)
SELECT * FROM (
{query}
)
