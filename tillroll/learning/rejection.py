"""Score newly scanned receipts by rejection probability to prioritize them for review."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, count_if, exp, lit, when

from tillroll.functions.numbers import ratio
from tillroll.functions.text import is_valid_barcode, is_valid_description
from tillroll.functions.times import SECONDS_PER_DAY, seconds_between
from tillroll.operators.joins import join_child_aggregates
from tillroll.operators.periods import timestamp_literal
from tillroll.operators.ranking import running_total
from tillroll.plans.anomalies import find_duplicate_scans
from tillroll.plans.warehouse import Warehouse
from tillroll.schemas import ACCEPTED, REJECTED
from tillroll.sources.literals import create_literal_df
from tillroll.sources.scratch import materialize
from tillroll.sources.targets import FolderTarget

log = logging.getLogger(__name__)

INTERCEPT = "intercept"


@dataclass(frozen=True)
class RejectionModel:
    """Logistic regression model, stored as one weight per feature name plus the intercept."""

    weights: Mapping[str, float]

    @classmethod
    def fit(cls, examples: DataFrame) -> RejectionModel:
        """Fit the model on the labelled rows from :func:`build_receipt_features`.

        All features have low cardinality, so receipts are aggregated in one pass into counts per
        label and feature combination. The optimizer then iterates over those weighted rows.
        """
        feature_names = list(_build_feature_columns())
        weighted_examples = (
            examples.filter(col("was_rejected").isNotNull())
            .groupBy(col("was_rejected").cast("double").alias("label"), *feature_names)
            .count()
            .select("label", array(*feature_names).alias("values"), "count")
        )
        # Add one all-zero example per class as a prior, so the weights are finite for any input.
        prior = [(label, [0.0] * len(feature_names), 1) for label in (0.0, 1.0)]
        with_prior = weighted_examples.union(
            create_literal_df(examples.sparkSession, prior, weighted_examples.schema)
        )
        training_df = materialize(with_prior.hint("rebalance"))
        estimator = LogisticRegression(
            weightCol="count", regParam=0.001, maxIter=50, tol=1e-5
        )
        model = estimator.fit(
            training_df.withColumn("features", array_to_vector("values"))
        )
        weights = dict(zip(feature_names, model.coefficients.toArray().tolist()))
        return cls({INTERCEPT: model.intercept, **weights})

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> RejectionModel:
        return cls(dict(FolderTarget(spark, folder).read("weights").collect()))

    def save(self, spark: SparkSession, folder: str) -> None:
        weights = create_literal_df(
            spark, list(self.weights.items()), "feature string, weight double"
        )
        FolderTarget(spark, folder).replace("weights", weights.hint("rebalance"))

    def score(self) -> Column:
        """Return the rejection probability for rows from :func:`build_receipt_features`."""
        weighted_sum = sum(
            col(name) * self.weights[name] for name in _build_feature_columns()
        )
        return 1 / (1 + exp(-(weighted_sum + self.weights[INTERCEPT])))


def build_receipt_features(warehouse: Warehouse) -> DataFrame:
    """Build each receipt's ``was_rejected`` label and the features available at scan time."""

    def invalid_share(is_valid: Column) -> Column:
        return 1 - count_if(is_valid) / count("*")

    duplicate_scans = find_duplicate_scans(warehouse.receipts, warehouse.items)
    receipts = join_child_aggregates(
        warehouse.receipts.join(duplicate_scans, "receipt_id", "left"),
        warehouse.items,
        "receipt_id",
        count("*").alias("lines"),
        F.sum("quantity_purchased").alias("actual_count"),
        F.sum("final_price").alias("line_total"),
        F.max("item_price").alias("highest_price"),
        invalid_share(is_valid_barcode("barcode")).alias("without_barcode"),
        invalid_share(is_valid_description("description")).alias("without_description"),
    )
    status = col("rewards_receipt_status")
    return receipts.select(
        "receipt_id",
        "date_scanned",
        when(status.isin(ACCEPTED, REJECTED), status == REJECTED).alias("was_rejected"),
        *[
            coalesce(c.cast("double"), lit(0.0)).alias(name)
            for name, c in _build_feature_columns().items()
        ],
    )


def _build_feature_columns() -> dict[str, Column]:
    """Return the feature expressions, keyed by name.

    To avoid target leakage, features must not use the status, later dates or points, all of which
    result from the review decision.
    """
    age_days = seconds_between("purchase_date", "date_scanned") / SECONDS_PER_DAY
    total = col("total_spent")
    return {
        "no_purchase_date": age_days.isNull(),
        "purchased_after_scan": age_days < 0,
        "over_a_week_old": age_days > 7,
        "over_two_weeks_old": age_days > 14,
        "over_a_month_old": age_days > 30,
        "placeholder_purchase_date": age_days > 3650,
        "created_after_scan": col("create_date") > col("date_scanned"),
        "repeat_scan": col("original_receipt_id").isNotNull(),
        "no_lines": col("lines").isNull(),
        "many_lines": col("lines") > 30,
        "count_mismatch": col("purchased_item_count") != col("actual_count"),
        "total_mismatch": total != col("line_total"),
        "no_positive_total": total.isNull() | (total <= 0),
        "large_total": total > 400,
        "costly_item": col("highest_price") > 100,
        "share_without_barcode": F.round("without_barcode", 1),
        "share_without_description": F.round("without_description", 1),
    }


def compute_auc(scored: DataFrame) -> DataFrame:
    """Return one row with the rejected and accepted counts and the ROC AUC of the scores."""
    counts_by_score = scored.groupBy("rejection_score").agg(
        count_if("was_rejected").cast("double").alias("rejected"),
        count_if(~col("was_rejected")).cast("double").alias("accepted"),
    )
    cumulative = running_total(
        counts_by_score, [], ["rejection_score"], col("accepted"), "accepted_so_far"
    )
    concordant_pairs = col("rejected") * (col("accepted_so_far") - col("accepted") / 2)
    return cumulative.agg(
        F.sum("rejected").cast("long").alias("rejected"),
        F.sum("accepted").cast("long").alias("accepted"),
        ratio(F.sum(concordant_pairs), F.sum("rejected") * F.sum("accepted")).alias(
            "rightly_ordered"
        ),
    )


def predict_rejections(
    spark: SparkSession, warehouse: Warehouse, cutoff: datetime, model_folder: str
) -> DataFrame:
    """Train on receipts scanned before ``cutoff`` and score those scanned at or after it.

    The model and its ``quality`` metrics on the scored receipts are written to ``model_folder``.
    """
    features = materialize(build_receipt_features(warehouse))
    is_training = col("date_scanned") < timestamp_literal(cutoff)
    model = RejectionModel.fit(features.filter(is_training))
    model.save(spark, model_folder)

    scored = features.filter(~is_training).select(
        "receipt_id", "was_rejected", model.score().alias("rejection_score")
    )
    metrics = (
        FolderTarget(spark, model_folder).table("quality").replace(compute_auc(scored))
    )
    log.info("Share of rightly ordered pairs: %s", metrics.first().rightly_ordered)
    return scored
