"""Adjusted odds ratios: each feature's association with customer churn, controlling for the others."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from ledgerlight import schema
from ledgerlight.functions.customers import is_valid_flag
from ledgerlight.models.features import standardize_columns
from ledgerlight.models.regression import fit_logistic, log_odds
from ledgerlight.sources.figures import create_literal_df

FEATURES = (*schema.NUMERIC_COLUMNS, "hascrcard", "isactivemember")
ODDS_SCHEMA = "term string, odds_ratio double, rows_used bigint"
WEIGHT_TOLERANCE = 1e-5


def exit_odds_ratios(bronze_df: DataFrame, penalty: float = 0.0005) -> DataFrame:
    """Return the exit odds ratio for a one standard deviation increase in each feature.

    The ``intercept`` row holds the odds for an average customer. The logistic regression is fitted on
    rows with non-null features and valid flags, and minimizes mean log loss plus ``penalty`` times the
    sum of squared feature weights. The result is empty unless both classes are present.
    """
    valid_df = bronze_df.dropna(subset=FEATURES)
    for flag in schema.FLAG_COLUMNS:
        valid_df = valid_df.where(is_valid_flag(flag))
    n_rows, n_exits = valid_df.agg(count("*"), F.sum("exited")).first()
    if not n_exits or n_exits == n_rows:
        return create_literal_df(bronze_df.sparkSession, [], ODDS_SCHEMA)

    initial_weights = [log_odds(n_exits / n_rows)] + [0.0] * len(FEATURES)
    weights = fit_logistic(
        valid_df,
        "exited",
        standardize_columns(valid_df, FEATURES),
        initial_weights,
        penalty,
        WEIGHT_TOLERANCE,
    )
    odds_ratios = [
        (term, math.exp(weight), n_rows)
        for term, weight in zip(("intercept", *FEATURES), weights)
    ]
    return create_literal_df(bronze_df.sparkSession, odds_ratios, ODDS_SCHEMA)
