WITH t AS (SELECT DISTINCT TRANSACTION_ID, CUSTOMER_ID, TERMINAL_ID, TX_AMOUNT, TX_TIME_SECONDS, date
           FROM transactions),
c AS (SELECT CUSTOMER_ID, avg(TX_AMOUNT) AS cm, count(DISTINCT TERMINAL_ID) AS nt FROM t GROUP BY 1),
m AS (SELECT TERMINAL_ID, avg(TX_AMOUNT) AS tm FROM t GROUP BY 1),
f AS (SELECT date, TX_AMOUNT AS f_TX_AMOUNT, TX_TIME_SECONDS::DOUBLE AS f_TX_TIME_SECONDS,
             cm AS f_mean_customer_TX_AMOUNT, tm AS f_mean_terminal_TX_AMOUNT,
             nt::DOUBLE AS f_unq_terminals_per_customer,
             CASE WHEN cm = 0 THEN NULL ELSE TX_AMOUNT / cm END AS f_customer_amount_ratio,
             CASE WHEN tm = 0 THEN NULL ELSE TX_AMOUNT / tm END AS f_terminal_amount_ratio
      FROM t JOIN c USING (CUSTOMER_ID) JOIN m USING (TERMINAL_ID)),
u AS (SELECT * FROM f UNPIVOT INCLUDE NULLS (value FOR feature IN (
      f_TX_AMOUNT, f_TX_TIME_SECONDS, f_mean_customer_TX_AMOUNT, f_mean_terminal_TX_AMOUNT,
      f_unq_terminals_per_customer, f_customer_amount_ratio, f_terminal_amount_ratio)))
SELECT date, feature, count(*) AS rows, count(value) AS "values", avg(value) AS mean,
       stddev_samp(value) AS sd
FROM u GROUP BY date, feature
