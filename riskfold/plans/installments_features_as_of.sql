-- Installment features as known one year back (cutoff day -365): later payments unknown, days re-based.
WITH rewound AS (
    SELECT SK_ID_CURR, SK_ID_PREV,
           DAYS_INSTALMENT + 365 AS DAYS_INSTALMENT,
           CASE WHEN DAYS_ENTRY_PAYMENT > -365 THEN NULL ELSE DAYS_ENTRY_PAYMENT + 365 END AS DAYS_ENTRY_PAYMENT,
           AMT_INSTALMENT,
           CASE WHEN DAYS_ENTRY_PAYMENT > -365 THEN NULL ELSE AMT_PAYMENT END AS AMT_PAYMENT
    FROM installments_payments
    WHERE DAYS_INSTALMENT <= -365
)
{features}
