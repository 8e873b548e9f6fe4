-- Monthly status codes with their counts and parsed arrears levels.
SELECT STATUS, CAST(count(*) AS BIGINT) AS rows,
       CASE WHEN regexp_matches(STATUS, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$')
            THEN CAST(regexp_extract(STATUS, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE)
       END AS level
FROM bureau_balance
GROUP BY STATUS
