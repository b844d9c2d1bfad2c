WITH t AS (SELECT DISTINCT TRANSACTION_ID, CUSTOMER_ID, TERMINAL_ID, TX_AMOUNT, TX_TIME_SECONDS, TX_FRAUD
           FROM transactions),
c AS (SELECT CUSTOMER_ID, avg(TX_AMOUNT) AS cm, count(DISTINCT TERMINAL_ID) AS nt FROM t GROUP BY 1),
m AS (SELECT TERMINAL_ID, avg(TX_AMOUNT) AS tm FROM t GROUP BY 1)
SELECT TRANSACTION_ID, TX_FRAUD, TX_AMOUNT AS f_TX_AMOUNT, TX_TIME_SECONDS AS f_TX_TIME_SECONDS,
       cm AS f_mean_customer_TX_AMOUNT, tm AS f_mean_terminal_TX_AMOUNT,
       nt AS f_unq_terminals_per_customer,
       CASE WHEN cm = 0 THEN NULL ELSE TX_AMOUNT / cm END AS f_customer_amount_ratio,
       CASE WHEN tm = 0 THEN NULL ELSE TX_AMOUNT / tm END AS f_terminal_amount_ratio
FROM t JOIN c USING (CUSTOMER_ID) JOIN m USING (TERMINAL_ID)
