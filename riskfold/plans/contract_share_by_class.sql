-- Share of each contract type within each label class; class totals include null types.
WITH c AS (
    SELECT TARGET, NAME_CONTRACT_TYPE, count(*) AS n FROM application GROUP BY TARGET, NAME_CONTRACT_TYPE
), t AS (
    SELECT TARGET, count(*) AS total FROM application GROUP BY TARGET
)
SELECT c.TARGET, c.NAME_CONTRACT_TYPE, CAST(c.n AS BIGINT) AS count, 100.0 * c.n / t.total AS pct
FROM c JOIN t ON c.TARGET IS NOT DISTINCT FROM t.TARGET
WHERE c.NAME_CONTRACT_TYPE IS NOT NULL
