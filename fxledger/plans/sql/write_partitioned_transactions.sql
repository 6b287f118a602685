-- Staged transactions with their business date.
SELECT *, CAST(transaction_dt AS DATE) AS business_date FROM pay_txn
