-- One row per scheduled repayment: part payments merged, with the day on which they covered the amount due.
WITH p AS (
    SELECT DISTINCT SK_ID_CURR, SK_ID_PREV, NUM_INSTALMENT_NUMBER, DAYS_INSTALMENT, DAYS_ENTRY_PAYMENT,
           CASE WHEN isnan(NUM_INSTALMENT_VERSION) THEN NULL ELSE NUM_INSTALMENT_VERSION END AS version,
           CASE WHEN isnan(AMT_INSTALMENT) THEN NULL ELSE AMT_INSTALMENT END AS due,
           CASE WHEN isnan(AMT_PAYMENT) THEN NULL ELSE AMT_PAYMENT END AS paid
    FROM installments_payments
), r AS (
    SELECT SK_ID_PREV, NUM_INSTALMENT_NUMBER, min(DAYS_INSTALMENT) AS due_day, max(due) AS amount_due,
           count(paid) AS payments, coalesce(sum(paid), 0.0) AS amount_paid
    FROM p GROUP BY SK_ID_PREV, NUM_INSTALMENT_NUMBER
), s AS (
    SELECT SK_ID_PREV, NUM_INSTALMENT_NUMBER, min(t) AS settled_day
    FROM (
        SELECT r.SK_ID_PREV, r.NUM_INSTALMENT_NUMBER, a.DAYS_ENTRY_PAYMENT AS t, any_value(r.amount_due) AS due,
               coalesce(sum(b.paid), 0.0) AS so_far
        FROM r
        JOIN (SELECT DISTINCT SK_ID_PREV, NUM_INSTALMENT_NUMBER, DAYS_ENTRY_PAYMENT FROM p) a
          ON a.SK_ID_PREV = r.SK_ID_PREV AND a.NUM_INSTALMENT_NUMBER IS NOT DISTINCT FROM r.NUM_INSTALMENT_NUMBER
        JOIN p b
          ON b.SK_ID_PREV = r.SK_ID_PREV AND b.NUM_INSTALMENT_NUMBER IS NOT DISTINCT FROM r.NUM_INSTALMENT_NUMBER
         AND b.DAYS_ENTRY_PAYMENT <= a.DAYS_ENTRY_PAYMENT
        GROUP BY r.SK_ID_PREV, r.NUM_INSTALMENT_NUMBER, a.DAYS_ENTRY_PAYMENT
    )
    WHERE so_far >= due - 1e-9
    GROUP BY SK_ID_PREV, NUM_INSTALMENT_NUMBER
)
SELECT r.SK_ID_PREV, r.NUM_INSTALMENT_NUMBER, due_day, amount_due, payments, amount_paid,
       CASE WHEN amount_due IS NOT NULL THEN greatest(round(amount_due - amount_paid, 2), 0.0) END AS shortfall,
       settled_day, CASE WHEN settled_day - due_day IS NOT NULL THEN greatest(settled_day - due_day, 0) END AS dpd
FROM r LEFT JOIN s
  ON s.SK_ID_PREV = r.SK_ID_PREV AND s.NUM_INSTALMENT_NUMBER IS NOT DISTINCT FROM r.NUM_INSTALMENT_NUMBER
