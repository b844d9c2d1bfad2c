WITH t AS (SELECT DISTINCT TRANSACTION_ID, CUSTOMER_ID, TERMINAL_ID, TX_AMOUNT FROM transactions),
m AS (SELECT *, avg(TX_AMOUNT) OVER (PARTITION BY CUSTOMER_ID) AS cm,
             avg(TX_AMOUNT) OVER (PARTITION BY TERMINAL_ID) AS tm FROM t)
SELECT TRANSACTION_ID,
       CASE WHEN cm = 0 THEN NULL ELSE TX_AMOUNT / cm END AS f_customer_amount_ratio,
       CASE WHEN tm = 0 THEN NULL ELSE TX_AMOUNT / tm END AS f_terminal_amount_ratio
FROM m
