"""Row-level transaction transforms: type casting for reports and PII masking for analysts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipelake.functions.parsing import is_unparseable
from swipelake.functions.periods import txn_date
from swipelake.functions.text import hmac_sha256, mask_card
from swipelake.sources.dataset import cast_transaction_types

SECRET_CONFIG_KEY = "spark.swipelake.masking.secret"


def cast_with_error_flags(raw_df: DataFrame) -> DataFrame:
    """Cast transaction columns, add ``txn_date``, and flag unparseable amounts and timestamps."""
    with_text_df = raw_df.withColumns(
        {"amount_text": F.col("txn_amount"), "time_text": F.col("txn_datetime")}
    )
    return cast_transaction_types(with_text_df).select(
        *raw_df.columns,
        txn_date(),
        is_unparseable(F.col("amount_text"), F.col("txn_amount")).alias("amount_bad"),
        is_unparseable(F.col("time_text"), F.col("txn_datetime")).alias("time_bad"),
    )


def masked(txns: DataFrame, secret: bytes) -> DataFrame:
    """Tokenize customer names, mask card numbers and drop account details.

    Tokens are deterministic for a given secret, so analysts can track a customer across exports.
    The secret appears in the query plan, so treat Spark event logs as equally sensitive.
    """
    if not secret:
        raise ValueError(
            f"Set {SECRET_CONFIG_KEY}: without a secret, a token reveals its name."
        )
    return txns.select(
        "job_id",
        hmac_sha256(F.col("person_name"), secret).alias("person_token"),
        mask_card(F.col("card_number")).alias("card_masked"),
        "card_company",
        F.col("txn_datetime").alias("txn_time"),
        "merch_name",
        "merch_cat",
        F.col("txn_amount").alias("amount"),
        "city",
        "txn_status",
    )


def get_masking_secret(spark: SparkSession) -> bytes:
    """Return the masking secret from the session config, or empty bytes if it is unset."""
    return spark.conf.get(SECRET_CONFIG_KEY, "").encode("utf-8")
