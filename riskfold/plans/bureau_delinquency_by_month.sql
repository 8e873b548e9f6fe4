-- Share of reporting outside loans in arrears per month offset.
WITH m AS (
    SELECT MONTHS_BALANCE, SK_ID_BUREAU,
           CASE WHEN regexp_matches(STATUS, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$')
                THEN CAST(regexp_extract(STATUS, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE)
           END AS level
    FROM bureau_balance
    WHERE MONTHS_BALANCE IS NOT NULL AND SK_ID_BUREAU IS NOT NULL
)
SELECT MONTHS_BALANCE,
       CAST(count(DISTINCT SK_ID_BUREAU) AS BIGINT) AS loans,
       CAST(count(DISTINCT SK_ID_BUREAU) FILTER (WHERE level IS NOT NULL) AS BIGINT) AS reported,
       CAST(count(DISTINCT SK_ID_BUREAU) FILTER (WHERE level > 0) AS BIGINT) AS delinquent,
       count(DISTINCT SK_ID_BUREAU) FILTER (WHERE level > 0)
           / nullif(count(DISTINCT SK_ID_BUREAU) FILTER (WHERE level IS NOT NULL), 0) AS delinquent_share
FROM m
GROUP BY MONTHS_BALANCE
