WITH t AS (SELECT DISTINCT TRANSACTION_ID, CUSTOMER_ID, TERMINAL_ID, TX_AMOUNT FROM transactions),
m AS (SELECT *, avg(TX_AMOUNT) OVER (PARTITION BY CUSTOMER_ID) AS customer_mean,
             avg(TX_AMOUNT) OVER (PARTITION BY TERMINAL_ID) AS terminal_mean FROM t)
SELECT TRANSACTION_ID, CUSTOMER_ID, TERMINAL_ID, TX_AMOUNT,
       CASE WHEN TX_AMOUNT > 220 THEN 1 ELSE 0 END AS amount_rule,
       customer_mean, terminal_mean,
       CASE WHEN customer_mean = 0 THEN NULL ELSE TX_AMOUNT / customer_mean END AS f_customer_amount_ratio,
       CASE WHEN terminal_mean = 0 THEN NULL ELSE TX_AMOUNT / terminal_mean END AS f_terminal_amount_ratio
FROM m
