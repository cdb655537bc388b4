"""Status constants used by audit tables, ingestion gate decisions and checks."""

# Audit statuses and ingestion gate outcomes.
RUNNING = "RUNNING"
SUCCESS = "SUCCESS"
FAILED = "FAILED"
DUPLICATE_CONTENT = "DUPLICATE_CONTENT"
ACCEPTED = "ACCEPTED"
SKIPPED = "SKIPPED"
WITHDRAWN = "WITHDRAWN"

# File structure validation results.
UNREADABLE = "UNREADABLE"
EMPTY = "EMPTY"
BAD_HEADER = "BAD_HEADER"
NO_ROWS = "NO_ROWS"
OK = "OK"

# Line-level parse errors.
TOO_FEW_CELLS = "TOO_FEW_CELLS"
TOO_MANY_CELLS = "TOO_MANY_CELLS"
BAD_VALUE = "BAD_VALUE"

# Source of the file content hash used by the ingestion gate.
FROM_AUDIT = "AUDIT"
FROM_BYTES = "BYTES"

# Processing stages of a landing file, in addition to the audit statuses.
NOT_STARTED = "NOT_STARTED"
BRONZE_DONE = "BRONZE_DONE"
SILVER_DONE = "SILVER_DONE"

# Reconciliation results, including those that apply only to landing files.
PASS = "PASS"
FAIL = "FAIL"
PENDING = "PENDING"
IGNORED = "IGNORED"
STRANDED = "STRANDED"
UNMOVED = "UNMOVED"

# Target table names as they appear in audit records.
BRONZE_TARGET = "bronze.transactions_raw"
SILVER_TARGET = "silver.transactions"
