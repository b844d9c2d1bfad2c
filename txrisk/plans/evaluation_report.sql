WITH t AS (SELECT DISTINCT TRANSACTION_ID, CUSTOMER_ID, TERMINAL_ID, TX_AMOUNT, TX_TIME_SECONDS, TX_FRAUD
           FROM transactions),
c AS (SELECT CUSTOMER_ID, avg(TX_AMOUNT) AS cm, count(DISTINCT TERMINAL_ID) AS nt FROM t GROUP BY 1),
tm AS (SELECT TERMINAL_ID, avg(TX_AMOUNT) AS tm FROM t GROUP BY 1),
f AS (SELECT t.*, cm, tm, nt, CASE WHEN cm = 0 THEN NULL ELSE TX_AMOUNT / cm END AS rc,
             CASE WHEN tm = 0 THEN NULL ELSE TX_AMOUNT / tm END AS rt,
             CASE WHEN (((('0x' || substr(md5(concat_ws(':', 'split', '42', TRANSACTION_ID)), 1, 8))::UBIGINT) + 0.5) / 4294967296.0) < 0.7 THEN 'train' ELSE 'test' END AS split
      FROM t JOIN c USING (CUSTOMER_ID) JOIN tm USING (TERMINAL_ID)),
m AS (SELECT * FROM model_registry WHERE model_name = 'card_fraud_model' AND stage = 'Production'),
g AS (SELECT f.split, f.TX_FRAUD AS y, m.threshold,
             m.intercept + m.coefficients[1] * CASE WHEN m.stds[1] = 0 THEN 0 ELSE (TX_AMOUNT - m.means[1]) / m.stds[1] END + m.coefficients[2] * CASE WHEN m.stds[2] = 0 THEN 0 ELSE (TX_TIME_SECONDS - m.means[2]) / m.stds[2] END
             + m.coefficients[3] * CASE WHEN m.stds[3] = 0 THEN 0 ELSE (cm - m.means[3]) / m.stds[3] END + m.coefficients[4] * CASE WHEN m.stds[4] = 0 THEN 0 ELSE (tm - m.means[4]) / m.stds[4] END + m.coefficients[5] * CASE WHEN m.stds[5] = 0 THEN 0 ELSE (nt - m.means[5]) / m.stds[5] END
             + m.coefficients[6] * CASE WHEN m.stds[6] = 0 THEN 0 ELSE (rc - m.means[6]) / m.stds[6] END + m.coefficients[7] * CASE WHEN m.stds[7] = 0 THEN 0 ELSE (rt - m.means[7]) / m.stds[7] END AS margin
      FROM f, m WHERE rc IS NOT NULL AND rt IS NOT NULL),
s AS (SELECT split, y, 1 / (1 + exp(-margin)) AS p,
             CASE WHEN 1 / (1 + exp(-margin)) > threshold THEN 1 ELSE 0 END AS pred FROM g),
h AS (SELECT split, p, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y <> 1) AS neg
      FROM s GROUP BY split, p),
roc AS (SELECT split, sum(pos * (below + 0.5 * neg)) / (sum(pos) * sum(neg)) AS value FROM (
          SELECT split, pos, neg, coalesce(sum(neg) OVER (PARTITION BY split ORDER BY p
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM h) GROUP BY split),
cu AS (SELECT split, p, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, sum(pos) OVER (PARTITION BY split) AS npos
       FROM h WINDOW w AS (PARTITION BY split ORDER BY p DESC ROWS UNBOUNDED PRECEDING)),
pr0 AS (SELECT split, p, tp / npos AS rec, tp / (tp + fp) AS prec FROM cu),
pr1 AS (SELECT split, rec, prec, coalesce(lag(rec) OVER (PARTITION BY split ORDER BY p DESC), 0) AS rec0,
               coalesce(lag(prec) OVER (PARTITION BY split ORDER BY p DESC), prec) AS prec0 FROM pr0),
pr AS (SELECT split, sum((rec - rec0) * (prec + prec0) / 2) AS value FROM pr1 GROUP BY split),
k AS (SELECT split, count(*) FILTER (WHERE y = 1 AND pred = 1) AS n11, count(*) FILTER (WHERE y = 0 AND pred = 1) AS n01,
             count(*) FILTER (WHERE y = 1 AND pred = 0) AS n10, count(*) FILTER (WHERE y = 0 AND pred = 0) AS n00
      FROM s GROUP BY split),
x AS (SELECT *, n11 + n01 + n10 + n00 AS n,
             coalesce(n11 / nullif(n11 + n01, 0), 0) AS p1, coalesce(n11 / nullif(n11 + n10, 0), 0) AS r1,
             coalesce(n00 / nullif(n00 + n10, 0), 0) AS p0, coalesce(n00 / nullif(n00 + n01, 0), 0) AS r0 FROM k),
w AS (SELECT *, (n11 + n10) / n AS w1, (n00 + n01) / n AS w0,
             coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f0 FROM x)
SELECT split, 'areaUnderROC' AS metric, value FROM roc
UNION ALL SELECT split, 'areaUnderPR', value FROM pr
UNION ALL SELECT split, 'accuracy', (n11 + n00) / n FROM w
UNION ALL SELECT split, 'weightedPrecision', w1 * p1 + w0 * p0 FROM w
UNION ALL SELECT split, 'weightedRecall', w1 * r1 + w0 * r0 FROM w
UNION ALL SELECT split, 'f1', w1 * f1 + w0 * f0 FROM w
