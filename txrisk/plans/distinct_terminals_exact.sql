WITH t AS (SELECT DISTINCT TRANSACTION_ID, CUSTOMER_ID, TERMINAL_ID FROM transactions),
c AS (SELECT CUSTOMER_ID, count(DISTINCT TERMINAL_ID) AS distinct_terminals FROM t GROUP BY 1)
SELECT t.TRANSACTION_ID, t.CUSTOMER_ID, c.distinct_terminals FROM t JOIN c USING (CUSTOMER_ID)
