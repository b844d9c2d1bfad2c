WITH t AS (SELECT DISTINCT TRANSACTION_ID, CUSTOMER_ID, TERMINAL_ID, TX_AMOUNT, TX_TIME_SECONDS, TX_FRAUD, date
           FROM transactions),
c AS (SELECT CUSTOMER_ID, avg(TX_AMOUNT) AS cm, count(DISTINCT TERMINAL_ID) AS nt FROM t GROUP BY 1),
m AS (SELECT TERMINAL_ID, avg(TX_AMOUNT) AS tm FROM t GROUP BY 1),
f AS (SELECT TRANSACTION_ID, date, TX_FRAUD, TX_AMOUNT AS a, TX_TIME_SECONDS AS s, cm, tm, nt,
             CASE WHEN cm = 0 THEN NULL ELSE TX_AMOUNT / cm END AS rc,
             CASE WHEN tm = 0 THEN NULL ELSE TX_AMOUNT / tm END AS rt
      FROM t JOIN c USING (CUSTOMER_ID) JOIN m USING (TERMINAL_ID)),
st AS (SELECT avg(a) AS m_a, stddev_samp(a) AS s_a, avg(s) AS m_s, stddev_samp(s) AS s_s, avg(cm) AS m_cm, stddev_samp(cm) AS s_cm, avg(tm) AS m_tm, stddev_samp(tm) AS s_tm, avg(nt) AS m_nt, stddev_samp(nt) AS s_nt, avg(rc) AS m_rc, stddev_samp(rc) AS s_rc, avg(rt) AS m_rt, stddev_samp(rt) AS s_rt FROM f),
n AS (SELECT count(*) AS n FROM f)
SELECT TRANSACTION_ID, [CASE WHEN a IS NULL THEN NULL WHEN coalesce(st.s_a, 0) = 0 THEN 0.0 ELSE (a - st.m_a) / st.s_a END, CASE WHEN s IS NULL THEN NULL WHEN coalesce(st.s_s, 0) = 0 THEN 0.0 ELSE (s - st.m_s) / st.s_s END, CASE WHEN cm IS NULL THEN NULL WHEN coalesce(st.s_cm, 0) = 0 THEN 0.0 ELSE (cm - st.m_cm) / st.s_cm END, CASE WHEN tm IS NULL THEN NULL WHEN coalesce(st.s_tm, 0) = 0 THEN 0.0 ELSE (tm - st.m_tm) / st.s_tm END, CASE WHEN nt IS NULL THEN NULL WHEN coalesce(st.s_nt, 0) = 0 THEN 0.0 ELSE (nt - st.m_nt) / st.s_nt END, CASE WHEN rc IS NULL THEN NULL WHEN coalesce(st.s_rc, 0) = 0 THEN 0.0 ELSE (rc - st.m_rc) / st.s_rc END, CASE WHEN rt IS NULL THEN NULL WHEN coalesce(st.s_rt, 0) = 0 THEN 0.0 ELSE (rt - st.m_rt) / st.s_rt END] AS scaledFeatures
FROM f, st, n WHERE (((('0x' || substr(md5(concat_ws(':', 'publish', '42', TRANSACTION_ID)), 1, 8))::UBIGINT) + 0.5) / 4294967296.0) < 4 / n.n
