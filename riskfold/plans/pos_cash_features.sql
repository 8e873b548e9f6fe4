-- Twelve POS/cash features per client (DuckDB dialect, over pos_cash_balance).
WITH p AS (
    SELECT SK_ID_CURR, MONTHS_BALANCE, SK_DPD, SK_DPD_DEF,
           CASE WHEN isnan(CNT_INSTALMENT) THEN NULL ELSE CNT_INSTALMENT END AS total,
           CASE WHEN isnan(CNT_INSTALMENT_FUTURE) THEN NULL ELSE CNT_INSTALMENT_FUTURE END AS left_
    FROM pos_cash_balance
    WHERE SK_ID_CURR IS NOT NULL
), g AS (
    SELECT SK_ID_CURR,
           count(MONTHS_BALANCE) AS m,
           min(MONTHS_BALANCE) AS m_min, max(MONTHS_BALANCE) AS m_max,
           max(SK_DPD) AS dpd_max, avg(SK_DPD) AS dpd_mean, max(SK_DPD_DEF) AS dpd_def_max,
           avg(coalesce((total - left_) / nullif(total, 0), 0.0)) AS progress_mean,
           sum(CASE WHEN SK_DPD > 0 THEN 1 ELSE 0 END) AS n_late,
           sum(CASE WHEN SK_DPD_DEF > 0 THEN 1 ELSE 0 END) AS n_late_def,
           sum(CASE WHEN SK_DPD > 0 AND MONTHS_BALANCE > -365 THEN 1 ELSE 0 END) AS n_late_recent
    FROM p
    GROUP BY SK_ID_CURR
)
SELECT
    SK_ID_CURR,
    CAST(m AS BIGINT) AS POS_RECORD_COUNT,
    CAST(coalesce(m_min, 0) AS BIGINT) AS POS_MONTHS_OLDEST,
    CAST(coalesce(m_max, 0) AS BIGINT) AS POS_MONTHS_MOST_RECENT,
    CAST(coalesce(dpd_max, 0) AS BIGINT) AS POS_DPD_MAX,
    coalesce(dpd_mean, 0.0) AS POS_DPD_MEAN,
    CAST(coalesce(dpd_def_max, 0) AS BIGINT) AS POS_DPD_DEF_MAX,
    coalesce(progress_mean, 0.0) AS POS_INSTALLMENT_PROGRESS_MEAN,
    CAST(coalesce(m_max - m_min, 0) AS BIGINT) AS POS_MONTH_SPAN,
    coalesce(n_late / nullif(m, 0), 0.0) AS POS_DPD_RATIO,
    coalesce(n_late_def / nullif(m, 0), 0.0) AS POS_DPD_DEF_RATIO,
    coalesce(n_late_recent / nullif(m, 0), 0.0) AS POS_RECENT_1Y_DPD_RATIO,
    CAST(CASE WHEN dpd_max > 0 THEN 1 ELSE 0 END AS INTEGER) AS POS_HAS_DPD_FLAG
FROM g
