SELECT DISTINCT * FROM transactions WHERE (((('0x' || substr(md5(concat_ws(':', 'sample', '42', TRANSACTION_ID)), 1, 8))::UBIGINT) + 0.5) / 4294967296.0) < 0.7
