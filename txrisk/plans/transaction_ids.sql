WITH t AS (SELECT DISTINCT TRANSACTION_ID, TX_DATETIME, CUSTOMER_ID FROM new_transactions)
SELECT TRANSACTION_ID, TX_DATETIME,
       row_number() OVER (ORDER BY TX_DATETIME, CUSTOMER_ID, TRANSACTION_ID) - 1 AS new_id
FROM t
