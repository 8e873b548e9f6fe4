-- Row and column counts of the seven source tables.
SELECT 'application' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM application) AS row_count,
       (SELECT CAST(count(*) AS INTEGER) FROM (DESCRIBE application)) AS column_count
UNION ALL SELECT 'bureau', (SELECT count(*) FROM bureau), (SELECT count(*) FROM (DESCRIBE bureau))
UNION ALL SELECT 'bureau_balance', (SELECT count(*) FROM bureau_balance), (SELECT count(*) FROM (DESCRIBE bureau_balance))
UNION ALL SELECT 'previous_application', (SELECT count(*) FROM previous_application),
                 (SELECT count(*) FROM (DESCRIBE previous_application))
UNION ALL SELECT 'pos_cash_balance', (SELECT count(*) FROM pos_cash_balance), (SELECT count(*) FROM (DESCRIBE pos_cash_balance))
UNION ALL SELECT 'installments_payments', (SELECT count(*) FROM installments_payments),
                 (SELECT count(*) FROM (DESCRIBE installments_payments))
UNION ALL SELECT 'column_dictionary', (SELECT count(*) FROM column_dictionary), (SELECT count(*) FROM (DESCRIBE column_dictionary))
