WITH t AS (SELECT DISTINCT TRANSACTION_ID, TERMINAL_ID, TX_AMOUNT FROM transactions)
SELECT TERMINAL_ID, avg(TX_AMOUNT) AS f_mean_terminal_TX_AMOUNT FROM t GROUP BY 1
