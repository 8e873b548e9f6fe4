-- Repayments and monthly reports of every approved earlier loan; {settlement} has one row per scheduled repayment.
WITH settled AS ({settlement})
SELECT SK_ID_PREV,
  (SELECT count(*) FROM settled s WHERE s.SK_ID_PREV = l.SK_ID_PREV) AS repayments,
  coalesce((SELECT sum(amount_due) FROM settled s WHERE s.SK_ID_PREV = l.SK_ID_PREV), 0) AS amount_due,
  coalesce((SELECT sum(amount_paid) FROM settled s WHERE s.SK_ID_PREV = l.SK_ID_PREV), 0) AS amount_paid,
  coalesce((SELECT sum(shortfall) FROM settled s WHERE s.SK_ID_PREV = l.SK_ID_PREV), 0) AS shortfall,
  (SELECT count(*) FROM settled s WHERE s.SK_ID_PREV = l.SK_ID_PREV AND dpd > 0) AS late_repayments,
  (SELECT count(*) FROM settled s WHERE s.SK_ID_PREV = l.SK_ID_PREV AND dpd > 30) AS late_30_repayments,
  (SELECT count(*) FROM settled s WHERE s.SK_ID_PREV = l.SK_ID_PREV AND settled_day IS NULL) AS unsettled_repayments,
  (SELECT max(dpd) FROM settled s WHERE s.SK_ID_PREV = l.SK_ID_PREV) AS dpd_max,
  (SELECT count(DISTINCT MONTHS_BALANCE) FROM pos_cash_balance p WHERE p.SK_ID_PREV = l.SK_ID_PREV) AS months_reported,
  EXISTS (SELECT 1 FROM pos_cash_balance p WHERE p.SK_ID_PREV = l.SK_ID_PREV AND NAME_CONTRACT_STATUS = 'Completed') AS completed
FROM (SELECT DISTINCT SK_ID_PREV FROM previous_application WHERE NAME_CONTRACT_STATUS = 'Approved') l
