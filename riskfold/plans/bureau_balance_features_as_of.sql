-- Outside-loan status features as known twelve months back (cutoff month -12), months re-based.
WITH rewound AS (
    SELECT SK_ID_BUREAU, MONTHS_BALANCE + 12 AS MONTHS_BALANCE, STATUS
    FROM bureau_balance
    WHERE MONTHS_BALANCE <= -12
)
{features}
