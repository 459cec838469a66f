"""Train and apply scorecards that predict a binary customer flag, such as churn or credit card ownership."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerlight import schema
from ledgerlight.models.bins import NUMERIC_BINS
from ledgerlight.models.quality import (
    METRICS_SCHEMA,
    ClassificationMetrics,
    evaluate_predictions,
)
from ledgerlight.models.scorecard import Scorecard
from ledgerlight.sources.figures import create_literal_df
from ledgerlight.sources.scratch import pin
from ledgerlight.sources.tables import Table, Warehouse

log = logging.getLogger(__name__)

# Hold out one in five customers. Splitting by customer ID keeps all of a customer's records in the same set.
HOLD_OUT_EVERY = 5


@dataclass(frozen=True)
class Target:
    """A prediction target: label column, output score column, input attributes and number of numeric bins."""

    flag: str
    score: str
    attributes: tuple[str, ...]
    ranges: int = NUMERIC_BINS

    def scorecard_table(self, warehouse: Warehouse) -> Table:
        return warehouse.table(f"{self.score}_scorecard")

    def quality_table(self, warehouse: Warehouse) -> Table:
        return warehouse.table(f"{self.score}_quality")


EXIT_RISK = Target(
    "exited",
    "exit_risk",
    (*schema.NUMERIC_COLUMNS, "geography", "gender", "hascrcard", "isactivemember"),
)
CARD_PROPENSITY = Target(
    "hascrcard", "propensity", (*schema.NUMERIC_COLUMNS, "geography", "isactivemember")
)


@dataclass(frozen=True)
class TrainingResult:
    scored: DataFrame
    scorecard: Scorecard
    quality: ClassificationMetrics


def train_and_score(
    bronze_df: DataFrame, target: Target, warehouse: Warehouse
) -> TrainingResult:
    """Train a scorecard on an extract and score all of its records, including the holdout set.

    The scorecard is saved for scoring later extracts, along with its holdout metrics.
    """
    spark = bronze_df.sparkSession
    columns = dict.fromkeys(
        ["rownumber", "customerid", *schema.FLAG_COLUMNS, *target.attributes]
    )
    is_holdout = (col("customerid") % HOLD_OUT_EVERY).eqNullSafe(0)
    records_df = pin(
        bronze_df.select(*columns).distinct().withColumn("held_out", is_holdout)
    )
    scorecard = Scorecard.fit(
        records_df.where(~col("held_out")),
        target.flag,
        target.attributes,
        target.ranges,
    )
    scored_df = records_df.withColumn(target.score, scorecard.probability())
    metrics = evaluate_predictions(
        scored_df.where("held_out"), target.flag, target.score
    )

    target.scorecard_table(warehouse).overwrite(scorecard.to_frame(spark))
    target.quality_table(warehouse).overwrite(
        create_literal_df(spark, [metrics], METRICS_SCHEMA)
    )
    log.info("%s on held-out records: %s", target.score, metrics)
    return TrainingResult(scored_df, scorecard, metrics)


def score_with_stored_model(
    df: DataFrame, target: Target, warehouse: Warehouse
) -> DataFrame:
    """Score a batch or streaming DataFrame with the scorecard saved by :func:`train_and_score`."""
    scorecard = Scorecard.from_frame(target.scorecard_table(warehouse).attach().read())
    return df.withColumn(target.score, scorecard.probability())
