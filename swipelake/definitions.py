"""Reference SQL definitions of the queries.

Each package stores them in its ``sql`` folder, in DuckDB's dialect. They specify the expected
results without regard to scale, serving as both documentation and an independent check on the jobs.
"""

from pathlib import Path

# The ``txns`` CTE available to every statement: transactions with parsed amount, time and date.
TYPED_TRANSACTIONS_SQL = r"""
SELECT *, CAST(txn_time AS DATE) AS txn_date,
       CAST(date_trunc('month', txn_time) AS DATE) AS txn_month
FROM (
    SELECT *,
           CASE WHEN regexp_full_match(txn_amount, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN TRY_CAST(trim(txn_amount) AS DECIMAL(12, 2)) END AS amount,
           CASE WHEN regexp_full_match(txn_datetime,
                                       '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                     AND txn_datetime NOT LIKE '0000%'
                THEN TRY_CAST(txn_datetime AS TIMESTAMP) END AS txn_time
    FROM card_txns
)"""


def get_sql_definitions() -> dict[str, str]:
    """Return the full SQL statement for each query that has one, keyed by query name."""
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {
        file.stem: with_typed_transactions(file.read_text("utf-8")) for file in files
    }


def with_typed_transactions(statement: str) -> str:
    """Wrap a statement in a query that defines the ``txns`` CTE."""
    return f"WITH txns AS ({TYPED_TRANSACTIONS_SQL})\nSELECT * FROM (\n{statement})"
