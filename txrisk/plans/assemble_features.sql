WITH t AS (SELECT DISTINCT TRANSACTION_ID, CUSTOMER_ID, TERMINAL_ID, TX_AMOUNT, TX_TIME_SECONDS, TX_FRAUD
           FROM transactions),
c AS (SELECT CUSTOMER_ID, avg(TX_AMOUNT) AS cm, count(DISTINCT TERMINAL_ID) AS nt FROM t GROUP BY 1),
m AS (SELECT TERMINAL_ID, avg(TX_AMOUNT) AS tm FROM t GROUP BY 1),
f AS (SELECT TRANSACTION_ID, TX_FRAUD, TX_AMOUNT AS a, TX_TIME_SECONDS::DOUBLE AS s, cm, tm, nt::DOUBLE AS nt,
             CASE WHEN cm = 0 THEN NULL ELSE TX_AMOUNT / cm END AS rc,
             CASE WHEN tm = 0 THEN NULL ELSE TX_AMOUNT / tm END AS rt
      FROM t JOIN c USING (CUSTOMER_ID) JOIN m USING (TERMINAL_ID))
SELECT TRANSACTION_ID, TX_FRAUD,
       CASE WHEN rc IS NULL OR rt IS NULL THEN NULL ELSE [a, s, cm, tm, nt, rc, rt] END AS features
FROM f
