"""Jobs: each reads the ledger tables under a root folder and composes
operators. Every job has the signature ``(spark, root) -> DataFrame``."""
