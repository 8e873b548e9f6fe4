-- Earlier-application features as known one year back (cutoff day -365), days re-based.
WITH rewound AS (
    SELECT SK_ID_CURR, SK_ID_PREV, NAME_CONTRACT_STATUS, DAYS_DECISION + 365 AS DAYS_DECISION,
           AMT_APPLICATION, AMT_CREDIT, AMT_ANNUITY, CNT_PAYMENT
    FROM previous_application
    WHERE DAYS_DECISION <= -365
)
{features}
