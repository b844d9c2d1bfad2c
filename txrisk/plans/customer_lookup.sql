WITH t AS (SELECT DISTINCT TRANSACTION_ID, CUSTOMER_ID, TERMINAL_ID, TX_AMOUNT FROM transactions)
SELECT CUSTOMER_ID, avg(TX_AMOUNT) AS f_mean_customer_TX_AMOUNT,
       count(DISTINCT TERMINAL_ID) AS f_unq_terminals_per_customer
FROM t GROUP BY 1
