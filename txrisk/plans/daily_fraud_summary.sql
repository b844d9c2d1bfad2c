WITH t AS (SELECT DISTINCT TRANSACTION_ID, date, TX_AMOUNT, TX_FRAUD, TX_FRAUD_SCENARIO FROM transactions)
SELECT date, count(*) AS transactions,
       count(*) FILTER (WHERE TX_FRAUD = 1) AS frauds,
       count(*) FILTER (WHERE TX_FRAUD_SCENARIO = 1) AS amount_frauds,
       count(*) FILTER (WHERE TX_FRAUD_SCENARIO = 2) AS terminal_frauds,
       count(*) FILTER (WHERE TX_FRAUD_SCENARIO = 3) AS card_frauds,
       coalesce(sum(TX_AMOUNT) FILTER (WHERE TX_FRAUD = 1), 0) AS fraud_amount,
       avg(CASE WHEN TX_FRAUD = 1 THEN 1.0 ELSE 0.0 END) AS fraud_rate
FROM t GROUP BY date
