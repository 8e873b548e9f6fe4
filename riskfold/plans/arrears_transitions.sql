-- Roll rates: moves of loans between status codes of neighbouring months.
WITH codes AS (
    SELECT DISTINCT SK_ID_BUREAU, MONTHS_BALANCE, STATUS FROM bureau_balance
    WHERE MONTHS_BALANCE IS NOT NULL AND STATUS IS NOT NULL
)
SELECT a.STATUS AS from_status, b.STATUS AS to_status, count(*) AS moves,
       count(*) / sum(count(*)) OVER (PARTITION BY a.STATUS) AS share
FROM codes a JOIN codes b ON a.SK_ID_BUREAU = b.SK_ID_BUREAU AND b.MONTHS_BALANCE = a.MONTHS_BALANCE + 1
GROUP BY a.STATUS, b.STATUS
