WITH t AS (SELECT DISTINCT TRANSACTION_ID, TERMINAL_ID, TX_FRAUD FROM transactions),
g AS (SELECT TERMINAL_ID, count(*) AS transactions, count(*) FILTER (WHERE TX_FRAUD = 1) AS frauds
      FROM t GROUP BY TERMINAL_ID HAVING count(*) >= 50),
r AS (SELECT *, frauds / transactions AS fraud_rate FROM g)
SELECT (row_number() OVER (ORDER BY fraud_rate DESC, frauds DESC, TERMINAL_ID))::INTEGER AS rank,
       TERMINAL_ID, transactions, frauds, fraud_rate
FROM r ORDER BY rank LIMIT 20
