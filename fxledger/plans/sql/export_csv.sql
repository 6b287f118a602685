-- Staged transactions, unchanged by the CSV round trip.
SELECT * FROM pay_txn
