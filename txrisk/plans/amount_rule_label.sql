SELECT DISTINCT TRANSACTION_ID, TX_AMOUNT,
       CASE WHEN TX_AMOUNT > 220 THEN 1 ELSE 0 END AS TX_FRAUD,
       CASE WHEN TX_AMOUNT > 220 THEN 1 ELSE 0 END AS TX_FRAUD_SCENARIO
FROM new_transactions
