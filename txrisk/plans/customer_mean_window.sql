WITH t AS (SELECT DISTINCT TRANSACTION_ID, CUSTOMER_ID, TX_AMOUNT FROM transactions)
SELECT TRANSACTION_ID, CUSTOMER_ID, TX_AMOUNT,
       avg(TX_AMOUNT) OVER (PARTITION BY CUSTOMER_ID) AS customer_mean
FROM t
