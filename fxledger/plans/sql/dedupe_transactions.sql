-- One row per staged id.
SELECT DISTINCT * FROM pay_txn
