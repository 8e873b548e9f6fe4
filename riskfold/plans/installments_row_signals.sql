-- Delay, payment ratio and counted flags of every installment row.
WITH r AS (
    SELECT SK_ID_PREV, SK_ID_CURR, DAYS_INSTALMENT,
           CASE WHEN DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT < 0 THEN 0
                ELSE DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT END AS dpd,
           CASE WHEN isnan(AMT_PAYMENT) THEN NULL ELSE AMT_PAYMENT END AS paid,
           CASE WHEN isnan(AMT_INSTALMENT) THEN NULL ELSE AMT_INSTALMENT END AS due
    FROM installments_payments
)
SELECT SK_ID_PREV, SK_ID_CURR, DAYS_INSTALMENT, CAST(dpd AS BIGINT) AS dpd,
       CASE WHEN paid / (nullif(due, 0) + 1e-9) < 0 THEN 0.0 ELSE paid / (nullif(due, 0) + 1e-9) END AS pay_ratio,
       CAST(CASE WHEN dpd > 0 THEN 1 ELSE 0 END AS INTEGER) AS is_late,
       CAST(CASE WHEN dpd > 30 THEN 1 ELSE 0 END AS INTEGER) AS is_late_30,
       CAST(CASE WHEN paid + 1e-9 < due THEN 1 ELSE 0 END AS INTEGER) AS is_underpaid,
       CAST(CASE WHEN DAYS_INSTALMENT >= -90 THEN 1 ELSE 0 END AS INTEGER) AS is_recent_90d
FROM r
