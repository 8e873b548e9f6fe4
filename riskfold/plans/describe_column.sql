-- Stored descriptions of the contract-type and gender columns of the application file.
SELECT "Table", "Row", min(Description) AS Description
FROM column_dictionary
WHERE "Table" = 'application_{train|test}.csv' AND "Row" IN ('NAME_CONTRACT_TYPE', 'CODE_GENDER')
GROUP BY "Table", "Row"
