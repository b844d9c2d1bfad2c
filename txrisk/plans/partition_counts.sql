SELECT date, count(*) AS rows, count(DISTINCT TRANSACTION_ID) AS distinct_transactions,
       count(*) FILTER (WHERE TX_FRAUD = 1) AS frauds
FROM transactions GROUP BY date
