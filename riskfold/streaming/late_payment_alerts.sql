-- One alert per payment row with a client key paid more than 30 days after its due day.
SELECT SK_ID_PREV, SK_ID_CURR, NUM_INSTALMENT_NUMBER, DAYS_INSTALMENT, DAYS_ENTRY_PAYMENT,
       DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT AS dpd
FROM installments_payments
WHERE SK_ID_CURR IS NOT NULL AND DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT > 30
