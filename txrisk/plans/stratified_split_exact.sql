WITH t AS (SELECT DISTINCT TRANSACTION_ID, TX_FRAUD FROM transactions),
r AS (SELECT *, row_number() OVER (PARTITION BY TX_FRAUD ORDER BY (((('0x' || substr(md5(concat_ws(':', 'split', '42', TRANSACTION_ID)), 1, 8))::UBIGINT) + 0.5) / 4294967296.0), TRANSACTION_ID) AS rn,
             count(*) OVER (PARTITION BY TX_FRAUD) AS n FROM t)
SELECT TRANSACTION_ID, TX_FRAUD, CASE WHEN rn <= ceil(0.3 * n) THEN 'test' ELSE 'train' END AS split FROM r
