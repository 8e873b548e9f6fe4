-- Status flags and granted-versus-requested measures of every earlier application.
WITH p AS (
    SELECT SK_ID_PREV, SK_ID_CURR, NAME_CONTRACT_STATUS, DAYS_DECISION,
           CASE WHEN isnan(AMT_APPLICATION) THEN NULL ELSE AMT_APPLICATION END AS app,
           CASE WHEN isnan(AMT_CREDIT) THEN NULL ELSE AMT_CREDIT END AS credit
    FROM previous_application
)
SELECT SK_ID_PREV, SK_ID_CURR,
       CAST(CASE WHEN NAME_CONTRACT_STATUS = 'Approved' THEN 1 ELSE 0 END AS INTEGER) AS is_approved,
       CAST(CASE WHEN NAME_CONTRACT_STATUS = 'Refused' THEN 1 ELSE 0 END AS INTEGER) AS is_refused,
       CAST(CASE WHEN DAYS_DECISION > -365 THEN 1 ELSE 0 END AS INTEGER) AS is_last_1y,
       coalesce(credit / nullif(app, 0), 0.0) AS credit_to_application,
       credit - app AS credit_minus_application
FROM p
