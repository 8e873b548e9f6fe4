-- Default rate per contract type and per gender value; null is a value.
SELECT 'NAME_CONTRACT_TYPE' AS column_name, NAME_CONTRACT_TYPE AS value,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(sum(CASE WHEN TARGET = 1 THEN 1 ELSE 0 END) AS BIGINT) AS defaults,
       sum(CASE WHEN TARGET = 1 THEN 1 ELSE 0 END) / count(*) AS default_rate
FROM application
GROUP BY NAME_CONTRACT_TYPE
UNION ALL
SELECT 'CODE_GENDER', CODE_GENDER,
       CAST(count(*) AS BIGINT),
       CAST(sum(CASE WHEN TARGET = 1 THEN 1 ELSE 0 END) AS BIGINT),
       sum(CASE WHEN TARGET = 1 THEN 1 ELSE 0 END) / count(*)
FROM application
GROUP BY CODE_GENDER
