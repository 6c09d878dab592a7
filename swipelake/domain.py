"""Domain constants for card transactions and the jobs that deliver them."""

# Transaction columns, in source file order.
TRANSACTION_COLUMNS = (
    "person_name",
    "acct_num",
    "card_company",
    "card_number",
    "txn_datetime",
    "merch_name",
    "merch_cat",
    "txn_amount",
    "currency",
    "pay_meth",
    "city",
    "txn_type",
    "bill_cyc",
    "txn_status",
)

# Transaction timestamp format in source files. Timestamps are UTC.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Allowed values of the categorical transaction columns.
CATEGORIES = ("Grocery", "Electronics", "Clothing", "Dining", "Travel", "Health")
PAYMENT_METHODS = (
    "UPI",
    "Credit Card",
    "Debit Card",
    "Mobile Payment",
    "Bank Transfer",
    "NEFT",
    "RTGS",
)
TRANSACTION_TYPES = ("Purchase", "Refund", "Withdrawal", "Deposit")
TRANSACTION_STATUSES = ("Approved", "Declined", "Pending", "Reversed")
CURRENCY = "INR"
BILLING_CYCLES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

# Maps each categorical column to its allowed values.
CODED_FIELDS = {
    "merch_cat": CATEGORIES,
    "pay_meth": PAYMENT_METHODS,
    "txn_type": TRANSACTION_TYPES,
    "txn_status": TRANSACTION_STATUSES,
    "bill_cyc": BILLING_CYCLES,
    "currency": (CURRENCY,),
}

PURCHASE, REFUND, WITHDRAWAL, DEPOSIT = TRANSACTION_TYPES
APPROVED, DECLINED, PENDING, REVERSED = TRANSACTION_STATUSES

# Job statuses in the ledger.
CREATED = "CREATED"
EXTRACTED = "EXTRACTED"
RUNNING = "RUNNING"
TRANSFORMED = "TRANSFORMED"
FAILED = "FAILED"
UNFINISHED_STATUSES = (CREATED, EXTRACTED, RUNNING)

# Valid transitions from each status; None represents a job that does not exist yet.
JOB_STATUS_TRANSITIONS = {
    None: (CREATED,),
    CREATED: (EXTRACTED, FAILED),
    EXTRACTED: (RUNNING,),
    RUNNING: (TRANSFORMED, FAILED),
}
