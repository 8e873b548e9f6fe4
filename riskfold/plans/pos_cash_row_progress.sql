-- Repayment progress and lateness flags of every POS/cash month.
SELECT SK_ID_PREV, SK_ID_CURR, MONTHS_BALANCE,
       coalesce((CASE WHEN isnan(CNT_INSTALMENT) THEN NULL ELSE CNT_INSTALMENT END
                 - CASE WHEN isnan(CNT_INSTALMENT_FUTURE) THEN NULL ELSE CNT_INSTALMENT_FUTURE END)
                / nullif(CASE WHEN isnan(CNT_INSTALMENT) THEN NULL ELSE CNT_INSTALMENT END, 0), 0.0) AS progress,
       CAST(CASE WHEN SK_DPD > 0 THEN 1 ELSE 0 END AS INTEGER) AS is_late,
       CAST(CASE WHEN SK_DPD_DEF > 0 THEN 1 ELSE 0 END AS INTEGER) AS is_late_def
FROM pos_cash_balance
