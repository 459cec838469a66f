"""Queries that train models on the customer extract and apply them."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlight.functions import customers
from ledgerlight.models import odds, scoring, segments
from ledgerlight.operators.deliveries import to_bronze
from ledgerlight.sources.datasets import CSV_LINES, CUSTOMERS
from ledgerlight.sources.tables import Warehouse


def exit_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the churn odds ratio of each numeric attribute, controlling for the others."""
    return odds.exit_odds_ratios(CUSTOMERS.read(spark, data_dir))


def exit_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each record's churn risk, saving the trained model and its holdout metrics."""
    result = scoring.train_and_score(
        CUSTOMERS.read(spark, data_dir), scoring.EXIT_RISK, Warehouse.scratch(spark)
    )
    return result.scored.select(
        "rownumber", "customerid", "held_out", "exited", "exit_risk"
    )


def delivery_exit_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a churn model on the extract, then score every CSV row with the saved model."""
    warehouse = Warehouse.scratch(spark)
    scoring.train_and_score(
        CUSTOMERS.read(spark, data_dir), scoring.EXIT_RISK, warehouse
    )
    scored_df = scoring.score_with_stored_model(
        to_bronze(CSV_LINES.read(spark, data_dir)), scoring.EXIT_RISK, warehouse
    )
    return scored_df.select("rownumber", "customerid", "exited", "exit_risk")


def card_offer_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each record's propensity to hold a card and flag retained customers without one as prospects."""
    extract_df = CUSTOMERS.read(spark, data_dir)
    result = scoring.train_and_score(
        extract_df, scoring.CARD_PROPENSITY, Warehouse.scratch(spark)
    )
    is_prospect = (customers.has_no_card() & customers.is_retained()).eqNullSafe(True)
    return result.scored.select(
        "rownumber",
        "held_out",
        "hascrcard",
        is_prospect.alias("is_prospect"),
        "propensity",
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each record to one of six customer segments, saving each segment's size and feature means."""
    segmented_df = segments.segment_customers(CUSTOMERS.read(spark, data_dir))
    Warehouse.scratch(spark).table("segment_profiles").overwrite(
        segments.segment_profiles(segmented_df)
    )
    return segmented_df.select("rownumber", "customerid", "segment")
