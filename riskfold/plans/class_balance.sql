-- Applications per label value.
SELECT TARGET, CAST(count(*) AS BIGINT) AS count
FROM application
GROUP BY TARGET
