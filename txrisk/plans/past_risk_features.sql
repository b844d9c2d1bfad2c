WITH t AS (SELECT DISTINCT TRANSACTION_ID, date, CUSTOMER_ID, TERMINAL_ID, TX_AMOUNT, TX_FRAUD FROM transactions),
c AS (SELECT a.CUSTOMER_ID, a.date, count(b.date) AS n, avg(b.TX_AMOUNT) AS mean
      FROM (SELECT DISTINCT CUSTOMER_ID, date FROM t) a LEFT JOIN t b
        ON b.CUSTOMER_ID = a.CUSTOMER_ID AND b.date BETWEEN a.date - 14 AND a.date - 1 GROUP BY ALL),
d AS (SELECT TERMINAL_ID, date, count(*) AS n, count(*) FILTER (WHERE TX_FRAUD = 1) AS frauds FROM t GROUP BY ALL),
m AS (SELECT a.TERMINAL_ID, a.date, coalesce(sum(b.n), 0)::BIGINT AS n, sum(b.frauds) / sum(b.n) AS share
      FROM d a LEFT JOIN d b ON b.TERMINAL_ID = a.TERMINAL_ID AND b.date BETWEEN a.date - 28 AND a.date - 1 GROUP BY ALL)
SELECT TRANSACTION_ID, date, TX_FRAUD, TX_AMOUNT, c.n AS customer_count, c.mean AS customer_mean,
       TX_AMOUNT / nullif(c.mean, 0) AS customer_ratio, m.n AS terminal_count, m.share AS terminal_fraud_share
FROM t JOIN c USING (CUSTOMER_ID, date) JOIN m USING (TERMINAL_ID, date)
