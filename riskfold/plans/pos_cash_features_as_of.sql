-- POS/cash features as known twelve months back (cutoff month -12), months re-based.
WITH rewound AS (
    SELECT SK_ID_CURR, MONTHS_BALANCE + 12 AS MONTHS_BALANCE, SK_DPD, SK_DPD_DEF,
           CNT_INSTALMENT, CNT_INSTALMENT_FUTURE
    FROM pos_cash_balance
    WHERE MONTHS_BALANCE <= -12
)
{features}
