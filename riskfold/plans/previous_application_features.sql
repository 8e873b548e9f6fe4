-- Eighteen earlier-application features per client (DuckDB dialect, over previous_application).
WITH p AS (
    SELECT SK_ID_CURR, SK_ID_PREV, NAME_CONTRACT_STATUS, DAYS_DECISION,
           CASE WHEN isnan(AMT_APPLICATION) THEN NULL ELSE AMT_APPLICATION END AS app,
           CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END AS credit,
           CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END AS annuity,
           CASE WHEN isnan(CNT_PAYMENT) THEN NULL ELSE CNT_PAYMENT END AS cnt
    FROM previous_application
    WHERE SK_ID_CURR IS NOT NULL
), g AS (
    SELECT SK_ID_CURR,
           count(DISTINCT SK_ID_PREV) AS n,
           sum(CASE WHEN NAME_CONTRACT_STATUS = 'Approved' THEN 1 ELSE 0 END) AS ap,
           sum(CASE WHEN NAME_CONTRACT_STATUS = 'Refused' THEN 1 ELSE 0 END) AS rf,
           max(DAYS_DECISION) AS dd_max, min(DAYS_DECISION) AS dd_min,
           sum(CASE WHEN DAYS_DECISION > -365 THEN 1 ELSE 0 END) AS last_1y,
           avg(credit) AS credit_mean, max(credit) AS credit_max, avg(app) AS app_mean,
           avg(annuity) AS annuity_mean, avg(cnt) AS cnt_mean, max(cnt) AS cnt_max,
           avg(coalesce(credit / nullif(app, 0), 0.0)) AS ratio_mean,
           avg(credit - app) AS diff_mean
    FROM p
    GROUP BY SK_ID_CURR
)
SELECT
    SK_ID_CURR,
    CAST(n AS BIGINT) AS PREV_APP_COUNT,
    CAST(ap AS BIGINT) AS PREV_APPROVED_COUNT,
    CAST(rf AS BIGINT) AS PREV_REFUSED_COUNT,
    CAST(coalesce(dd_max, 0) AS BIGINT) AS PREV_DAYS_DECISION_MOST_RECENT,
    CAST(coalesce(dd_min, 0) AS BIGINT) AS PREV_DAYS_DECISION_OLDEST,
    CAST(last_1y AS BIGINT) AS PREV_LAST_1Y_APP_COUNT,
    coalesce(credit_mean, 0.0) AS PREV_AMT_CREDIT_MEAN,
    coalesce(credit_max, 0.0) AS PREV_AMT_CREDIT_MAX,
    coalesce(app_mean, 0.0) AS PREV_AMT_APPLICATION_MEAN,
    coalesce(annuity_mean, 0.0) AS PREV_AMT_ANNUITY_MEAN,
    coalesce(cnt_mean, 0.0) AS PREV_CNT_PAYMENT_MEAN,
    coalesce(cnt_max, 0.0) AS PREV_CNT_PAYMENT_MAX,
    coalesce(ratio_mean, 0.0) AS PREV_CREDIT_TO_APPLICATION_RATIO_MEAN,
    coalesce(diff_mean, 0.0) AS PREV_CREDIT_MINUS_APPLICATION_MEAN,
    coalesce(ap / nullif(n, 0), 0.0) AS PREV_APPROVAL_RATIO,
    coalesce(rf / nullif(n, 0), 0.0) AS PREV_REFUSED_RATIO,
    CAST(CASE WHEN rf > 0 THEN 1 ELSE 0 END AS INTEGER) AS PREV_HAS_REFUSED_FLAG,
    CAST(coalesce(dd_max - dd_min, 0) AS BIGINT) AS PREV_DAYS_DECISION_SPAN
FROM g
