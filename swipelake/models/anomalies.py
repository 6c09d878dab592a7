"""Unsupervised anomaly scoring of transactions against their card's history.

Each transaction is compared with the card's other transactions (leave-one-out), so an outlier
cannot skew its own baseline. All scores are log-likelihood ratios: 0 is typical, and each extra
point means e times rarer. Cards with little history have no established baseline and score low.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipelake.functions.conditions import present
from swipelake.models.features import log_amount
from swipelake.operators.joins import Lookup
from swipelake.session import run_concurrently

# Categorical features scored by value frequency, mapped to their source columns.
_BEHAVIOUR_COLUMNS = {"place": "city", "merchant": "merch_name"}
_HOURS_PER_BAND = 3
# Pseudo-count for smoothing a card's amount statistics towards those of all cards.
_PRIOR_ROWS = 5
# Degrees of freedom of the Student's t-distribution assumed for log amounts.
_TAIL = 7
_MIN_VARIANCE = 0.01


def compute_anomaly_scores(txns: DataFrame) -> DataFrame:
    """Add amount, hour, place and merchant anomaly scores to every transaction.

    ``anomaly_score`` is their sum and ``main_reason`` names the largest. Features with missing
    values score 0.
    """
    card_txns = txns.filter(present("card_number"))
    count_tasks = (
        partial(_count_feature_values, card_txns, feature)
        for feature in _BEHAVIOUR_COLUMNS
    )
    feature_counts = dict(
        zip(_BEHAVIOUR_COLUMNS, run_concurrently(txns.sparkSession, count_tasks))
    )
    profiles = _build_card_profiles(card_txns, feature_counts)

    # Join the wide profiles last to keep rows narrow in the other joins.
    enriched = txns
    for lookup in (*feature_counts.values(), profiles):
        enriched = lookup.join(enriched)
    scores = {
        "amount": _amount_score(profiles.rows),
        "hour": _rarity_score(F.get("hours", _hour_band()), F.col("hour_usual")),
        **{
            name: _rarity_score(F.col(f"{name}_count"), F.col(f"{name}_usual"))
            for name in _BEHAVIOUR_COLUMNS
        },
    }
    scored = enriched.select(
        *txns.columns, *(score.alias(f"{name}_score") for name, score in scores.items())
    )
    score_cols = {name: F.col(f"{name}_score") for name in scores}
    top = F.greatest(
        *(
            F.struct(col.alias("score"), F.lit(name).alias("name"))
            for name, col in score_cols.items()
        )
    )
    return scored.withColumns(
        {
            "anomaly_score": sum(score_cols.values()),
            "main_reason": F.when(top["score"] > 0, top["name"]),
        }
    )


def _hour_band() -> Column:
    return (F.hour("txn_datetime") / _HOURS_PER_BAND).cast("int")


def _count_feature_values(txns: DataFrame, habit: str) -> Lookup:
    keys = ["card_number", _BEHAVIOUR_COLUMNS[habit]]
    count_col = f"{habit}_count"
    counts = (
        txns.filter(present(*keys)).groupBy(*keys).agg(F.count("*").alias(count_col))
    )
    return Lookup(counts, keys, load=count_col)


def _build_card_profiles(txns: DataFrame, feature_counts: dict[str, Lookup]) -> Lookup:
    """Aggregate each card's log-amount moments and expected value frequency per feature."""
    bands = range(24 // _HOURS_PER_BAND)
    profiles = (
        txns.select(
            "card_number", log_amount().alias("size"), _hour_band().alias("band")
        )
        .groupBy("card_number")
        .agg(
            F.count("*").alias("card_rows"),
            F.count("size").alias("sizes"),
            F.sum("size").alias("size_sum"),
            F.sum(F.col("size") ** 2).alias("size_squares"),
            F.array(*(F.count_if(F.col("band") == band) for band in bands)).alias(
                "hours"
            ),
        )
    )
    band_counts = [F.col("hours")[band] for band in bands]
    profiles = profiles.withColumn(
        "hour_usual", F.try_divide(sum(n**2 for n in band_counts), sum(band_counts))
    )
    for feature, counts in feature_counts.items():
        count = F.col(f"{feature}_count")
        expected = (F.sum(count**2) / F.sum(count)).alias(f"{feature}_usual")
        profiles = profiles.join(
            counts.rows.groupBy("card_number").agg(expected), "card_number", "left"
        )
    return Lookup(profiles, ["card_number"], load="card_rows")


def _rarity_score(count: Column, expected_count: Column) -> Column:
    """Score a value's rarity, replacing the current row in both counts with a 0.5 pseudo-count."""
    return F.greatest(F.log((expected_count - 0.5) / (count - 0.5)), F.lit(0.0))


def _amount_score(profiles: DataFrame) -> Column:
    """Score how far the amount deviates from the card's other amounts."""
    moments = (
        F.try_divide(F.sum(name), F.sum("sizes"))
        for name in ("size_sum", "size_squares")
    )
    global_mean, global_mean_sq = profiles.agg(*map(F.zeroifnull, moments)).first()
    log_amt = log_amount()
    weight = F.col("sizes") - 1 + _PRIOR_ROWS
    mean = (F.col("size_sum") - log_amt + _PRIOR_ROWS * global_mean) / weight
    mean_sq = (
        F.col("size_squares") - log_amt**2 + _PRIOR_ROWS * global_mean_sq
    ) / weight
    variance = F.greatest(mean_sq - mean**2, F.lit(_MIN_VARIANCE))
    return F.zeroifnull(
        (_TAIL + 1) / 2 * F.log1p((log_amt - mean) ** 2 / variance / _TAIL)
    )
