WITH t AS (SELECT DISTINCT TRANSACTION_ID, CUSTOMER_ID, TERMINAL_ID, TX_AMOUNT, TX_TIME_SECONDS, TX_FRAUD,
                           TX_FRAUD_SCENARIO FROM transactions),
c AS (SELECT CUSTOMER_ID, avg(TX_AMOUNT) AS cm, count(DISTINCT TERMINAL_ID) AS nt FROM t GROUP BY 1),
tm AS (SELECT TERMINAL_ID, avg(TX_AMOUNT) AS tm FROM t GROUP BY 1),
f AS (SELECT t.*, cm, tm, nt, CASE WHEN cm = 0 THEN NULL ELSE TX_AMOUNT / cm END AS rc,
             CASE WHEN tm = 0 THEN NULL ELSE TX_AMOUNT / tm END AS rt
      FROM t JOIN c USING (CUSTOMER_ID) JOIN tm USING (TERMINAL_ID)),
m AS (SELECT * FROM model_registry WHERE model_name = 'card_fraud_model' AND stage = 'Production'),
g AS (SELECT f.*, m.threshold, m.intercept + m.coefficients[1] * CASE WHEN m.stds[1] = 0 THEN 0 ELSE (TX_AMOUNT - m.means[1]) / m.stds[1] END + m.coefficients[2] * CASE WHEN m.stds[2] = 0 THEN 0 ELSE (TX_TIME_SECONDS - m.means[2]) / m.stds[2] END
             + m.coefficients[3] * CASE WHEN m.stds[3] = 0 THEN 0 ELSE (cm - m.means[3]) / m.stds[3] END + m.coefficients[4] * CASE WHEN m.stds[4] = 0 THEN 0 ELSE (tm - m.means[4]) / m.stds[4] END + m.coefficients[5] * CASE WHEN m.stds[5] = 0 THEN 0 ELSE (nt - m.means[5]) / m.stds[5] END
             + m.coefficients[6] * CASE WHEN m.stds[6] = 0 THEN 0 ELSE (rc - m.means[6]) / m.stds[6] END + m.coefficients[7] * CASE WHEN m.stds[7] = 0 THEN 0 ELSE (rt - m.means[7]) / m.stds[7] END AS margin FROM f, m),
s AS (SELECT *, 1 / (1 + exp(-margin)) AS p,
             CASE WHEN margin IS NULL THEN NULL WHEN 1 / (1 + exp(-margin)) > threshold THEN 1.0 ELSE 0.0 END::DOUBLE AS prediction
      FROM g),
k AS (SELECT count(*) FILTER (WHERE TX_FRAUD = 1 AND prediction = 1) AS n11,
             count(*) FILTER (WHERE TX_FRAUD = 0 AND prediction = 1) AS n01,
             count(*) FILTER (WHERE TX_FRAUD = 1 AND prediction = 0) AS n10,
             count(*) FILTER (WHERE TX_FRAUD = 0 AND prediction = 0) AS n00 FROM s WHERE p IS NOT NULL)
,
x AS (SELECT 1 AS label, n11 AS tp, n01 AS fp, n10 AS fn FROM k
      UNION ALL SELECT 0, n00, n10, n01 FROM k),
y AS (SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall FROM x)
SELECT label, tp, fp, fn, precision, recall,
       coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS fbeta FROM y
