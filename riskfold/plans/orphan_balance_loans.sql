-- Loans with monthly balance rows but no outside-credit row.
SELECT SK_ID_BUREAU, CAST(count(*) AS BIGINT) AS row_count
FROM bureau_balance
WHERE SK_ID_BUREAU IS NOT NULL
  AND SK_ID_BUREAU NOT IN (SELECT SK_ID_BUREAU FROM bureau WHERE SK_ID_BUREAU IS NOT NULL)
GROUP BY SK_ID_BUREAU
