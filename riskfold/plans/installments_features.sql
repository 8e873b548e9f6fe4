-- Ten installment lateness features per client (DuckDB dialect, over installments_payments).
WITH r AS (
    SELECT SK_ID_CURR, DAYS_INSTALMENT,
           CASE WHEN DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT < 0 THEN 0
                ELSE DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT END AS dpd,
           CASE WHEN isnan(AMT_PAYMENT) THEN NULL ELSE AMT_PAYMENT END AS paid,
           CASE WHEN isnan(AMT_INSTALMENT) THEN NULL ELSE AMT_INSTALMENT END AS due
    FROM installments_payments
    WHERE SK_ID_CURR IS NOT NULL
), s AS (
    SELECT *,
           CASE WHEN paid / (nullif(due, 0) + 1e-9) < 0 THEN 0.0 ELSE paid / (nullif(due, 0) + 1e-9) END AS pr
    FROM r
), g AS (
    SELECT SK_ID_CURR,
           avg(dpd) AS dpd_mean, max(dpd) AS dpd_max,
           avg(CASE WHEN dpd > 0 THEN 1.0 ELSE 0.0 END) AS late_ratio,
           avg(CASE WHEN dpd > 30 THEN 1.0 ELSE 0.0 END) AS late30_ratio,
           avg(pr) AS pr_mean, min(pr) AS pr_min,
           avg(CASE WHEN paid + 1e-9 < due THEN 1.0 ELSE 0.0 END) AS low_ratio,
           avg(dpd) FILTER (WHERE DAYS_INSTALMENT >= -90) AS recent_dpd,
           avg(CASE WHEN dpd > 0 THEN 1.0 ELSE 0.0 END) FILTER (WHERE DAYS_INSTALMENT >= -90) AS recent_late,
           regr_slope(CAST(dpd AS DOUBLE), CAST(DAYS_INSTALMENT AS DOUBLE)) AS trend
    FROM s
    GROUP BY SK_ID_CURR
)
SELECT
    SK_ID_CURR,
    coalesce(dpd_mean, 0.0) AS INST_DPD_MEAN,
    CAST(coalesce(dpd_max, 0) AS BIGINT) AS INST_DPD_MAX,
    late_ratio AS INST_LATE_RATIO,
    late30_ratio AS INST_DPD_30_RATIO,
    coalesce(pr_mean, 0.0) AS INST_PAYMENT_RATIO_MEAN,
    coalesce(pr_min, 0.0) AS INST_PAYMENT_RATIO_MIN,
    low_ratio AS INST_LOW_PAYMENT_RATIO,
    coalesce(recent_dpd, 0.0) AS INST_RECENT_DPD_MEAN_90D,
    coalesce(recent_late, 0.0) AS INST_RECENT_LATE_RATIO_90D,
    coalesce(CASE WHEN isnan(trend) THEN NULL ELSE trend END, 0.0) AS INST_DPD_TREND
FROM g
