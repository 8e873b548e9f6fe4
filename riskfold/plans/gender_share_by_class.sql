-- Share of each declared gender within each label class; class totals include null genders.
WITH c AS (
    SELECT TARGET, CODE_GENDER, count(*) AS n FROM application GROUP BY TARGET, CODE_GENDER
), t AS (
    SELECT TARGET, count(*) AS total FROM application GROUP BY TARGET
)
SELECT c.TARGET, c.CODE_GENDER, CAST(c.n AS BIGINT) AS count, 100.0 * c.n / t.total AS pct
FROM c JOIN t ON c.TARGET IS NOT DISTINCT FROM t.TARGET
WHERE c.CODE_GENDER IS NOT NULL
