-- Current clients with and without history in each source, and clients unknown to the applications.
WITH a AS (SELECT DISTINCT SK_ID_CURR FROM application),
h AS (
    SELECT DISTINCT 'bureau' AS source, SK_ID_CURR FROM bureau WHERE SK_ID_CURR IS NOT NULL
    UNION ALL
    SELECT DISTINCT 'bureau_balance', SK_ID_CURR FROM bureau
        WHERE SK_ID_CURR IS NOT NULL AND SK_ID_BUREAU IN (SELECT SK_ID_BUREAU FROM bureau_balance)
    UNION ALL
    SELECT DISTINCT 'previous_application', SK_ID_CURR FROM previous_application WHERE SK_ID_CURR IS NOT NULL
    UNION ALL
    SELECT DISTINCT 'pos_cash_balance', SK_ID_CURR FROM pos_cash_balance WHERE SK_ID_CURR IS NOT NULL
    UNION ALL
    SELECT DISTINCT 'installments_payments', SK_ID_CURR FROM installments_payments WHERE SK_ID_CURR IS NOT NULL
),
s AS (SELECT * FROM (VALUES ('bureau'), ('bureau_balance'), ('previous_application'),
                            ('pos_cash_balance'), ('installments_payments')) v(source))
SELECT s.source,
       CAST((SELECT count(*) FROM h WHERE h.source = s.source AND h.SK_ID_CURR IN (SELECT SK_ID_CURR FROM a)) AS BIGINT) AS clients,
       CAST((SELECT count(*) FROM a WHERE a.SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM h WHERE h.source = s.source)) AS BIGINT) AS clients_without,
       CAST((SELECT count(*) FROM h WHERE h.source = s.source AND h.SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM a)) AS BIGINT) AS unknown_clients
FROM s
