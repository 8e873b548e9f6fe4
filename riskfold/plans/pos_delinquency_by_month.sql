-- Share of POS/cash contracts past due per month offset, with the mean days past due.
SELECT MONTHS_BALANCE,
       CAST(count(DISTINCT SK_ID_PREV) AS BIGINT) AS contracts,
       CAST(count(DISTINCT SK_ID_PREV) FILTER (WHERE SK_DPD > 0) AS BIGINT) AS late,
       count(DISTINCT SK_ID_PREV) FILTER (WHERE SK_DPD > 0) / count(DISTINCT SK_ID_PREV) AS late_share,
       avg(SK_DPD) AS dpd_mean
FROM pos_cash_balance
WHERE MONTHS_BALANCE IS NOT NULL
GROUP BY MONTHS_BALANCE
