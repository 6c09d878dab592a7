"""Graph analysis of customers linked by shared cards, accounts and merchants."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipelake.domain import DECLINED
from swipelake.fraud.verdicts import get_defrauded_cards
from swipelake.functions.conditions import has_status, present
from swipelake.operators import graph
from swipelake.operators.joins import join_lookup
from swipelake.session import checkpoint


def find_linked_groups(txns: DataFrame) -> DataFrame:
    """Group customers into connected components based on shared cards or accounts.

    Each group is labeled with the customer name that sorts first. Small groups tend to be
    households, while large ones with many declines tend to be fraud rings.
    """
    card_accounts = _get_customer_card_accounts(txns)
    components = graph.connected_components(_build_customer_links(card_accounts))
    customers = checkpoint(
        card_accounts.groupBy("person_name")
        .agg(F.sum("declines").alias("declines"))
        .join(
            components.withColumnRenamed("node", "person_name"), "person_name", "left"
        )
        .withColumn("component", F.coalesce("component", "person_name"))
    )
    groups = customers.groupBy("component").agg(
        F.min("person_name").alias("group_name"),
        F.count("*").alias("group_size"),
        F.sum("declines").alias("group_declines"),
    )
    return join_lookup(customers, groups, ["component"], load="group_size").drop(
        "component", "declines"
    )


def compute_distance_to_fraud(txns: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute each customer's hop count to the nearest user of a defrauded card.

    Each hop is a shared card or account. Unreachable customers are excluded.
    """
    card_accounts = _get_customer_card_accounts(txns)
    defrauded_cards = get_defrauded_cards(reviews).select("card_number")
    sources = join_lookup(
        card_accounts, defrauded_cards, ["card_number"], "left_semi"
    ).select("person_name")
    distances = graph.find_nearest_sources(
        _build_customer_links(card_accounts), sources
    )
    return distances.toDF("person_name", "hops", "nearest_source")


def score_merchant_risk(
    txns: DataFrame,
    reviews: DataFrame,
    iterations: int = 10,
    restart_probability: float = 0.15,
) -> DataFrame:
    """Score merchants by PageRank on the card-merchant graph, seeded with defrauded cards."""
    edges = txns.select("card_number", "merch_name").dropna().toDF("node", "link")
    seeds = get_defrauded_cards(reviews).select("card_number")
    scores = graph.compute_link_pagerank(edges, seeds, iterations, restart_probability)
    return scores.toDF("merch_name", "card_count", "risk_score")


def _get_customer_card_accounts(txns: DataFrame) -> DataFrame:
    """Count declines per customer, card and account. This is the only scan of the transactions."""
    grouped = txns.filter(present("person_name")).groupBy(
        "person_name", "card_number", "acct_num"
    )
    return checkpoint(grouped.agg(F.count_if(has_status(DECLINED)).alias("declines")))


def _build_customer_links(card_accounts: DataFrame) -> DataFrame:
    # The prefixes keep a card from matching an account with the same number.
    links = F.array(
        F.concat(F.lit("card:"), "card_number"), F.concat(F.lit("acct:"), "acct_num")
    )
    edges = card_accounts.select(
        F.col("person_name").alias("node"), F.explode(links).alias("link")
    )
    return edges.filter(present("link"))
