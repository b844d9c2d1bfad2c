WITH t AS (SELECT DISTINCT TRANSACTION_ID, TERMINAL_ID, TX_AMOUNT FROM transactions)
SELECT TRANSACTION_ID, TERMINAL_ID, TX_AMOUNT,
       avg(TX_AMOUNT) OVER (PARTITION BY TERMINAL_ID) AS terminal_mean
FROM t
