-- Seven delinquency features per outside loan (DuckDB dialect, over a view named bureau_balance).
WITH m AS (
    SELECT SK_ID_BUREAU, MONTHS_BALANCE,
           CASE WHEN regexp_matches(STATUS, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$')
                THEN CAST(regexp_extract(STATUS, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE)
           END AS level
    FROM bureau_balance
    WHERE SK_ID_BUREAU IS NOT NULL
)
SELECT
    SK_ID_BUREAU,
    CAST(count(MONTHS_BALANCE) AS BIGINT) AS BUREAU_BALANCE_RECORD_COUNT,
    CAST(coalesce(min(MONTHS_BALANCE), 0) AS BIGINT) AS BUREAU_BALANCE_OLDEST_MONTH,
    CAST(coalesce(max(MONTHS_BALANCE), 0) AS BIGINT) AS BUREAU_BALANCE_MOST_RECENT_MONTH,
    coalesce(max(level), 0.0) AS BUREAU_BALANCE_DPD_MAX,
    CAST(coalesce(max(MONTHS_BALANCE) - min(MONTHS_BALANCE), 0) AS BIGINT) AS BUREAU_BALANCE_MONTH_SPAN,
    coalesce(sum(CASE WHEN level > 0 THEN 1 ELSE 0 END) / nullif(count(MONTHS_BALANCE), 0), 0.0)
        AS BUREAU_BALANCE_DPD_RATIO,
    CAST(CASE WHEN max(level) > 0 THEN 1 ELSE 0 END AS INTEGER) AS BUREAU_BALANCE_HAS_POSITIVE_DPD
FROM m
GROUP BY SK_ID_BUREAU
