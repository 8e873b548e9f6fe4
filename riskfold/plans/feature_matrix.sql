-- One row per application: label plus the 70 client features, nulls where a client has no history.
WITH bf AS (
{bureau_features}
), bc AS (
{bureau_client_features}
), pa AS (
{previous_application_features}
), pc AS (
{pos_cash_features}
), ip AS (
{installments_features}
)
SELECT a.SK_ID_CURR, a.TARGET,
       bf.* EXCLUDE (SK_ID_CURR), bc.* EXCLUDE (SK_ID_CURR), pa.* EXCLUDE (SK_ID_CURR),
       pc.* EXCLUDE (SK_ID_CURR), ip.* EXCLUDE (SK_ID_CURR)
FROM application a
LEFT JOIN bf ON a.SK_ID_CURR = bf.SK_ID_CURR
LEFT JOIN bc ON a.SK_ID_CURR = bc.SK_ID_CURR
LEFT JOIN pa ON a.SK_ID_CURR = pa.SK_ID_CURR
LEFT JOIN pc ON a.SK_ID_CURR = pc.SK_ID_CURR
LEFT JOIN ip ON a.SK_ID_CURR = ip.SK_ID_CURR
