"""Predict a barcode's brand or category from its receipt item descriptions.

There is one label per brand, so a dense label-by-token weight matrix would not fit on a single
machine. The model is a sparse table instead: each token votes for the few labels it most often
co-occurs with. Training is an aggregation and scoring is a join.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    concat,
    count,
    exp,
    explode,
    get,
    lit,
    log1p,
    min_by,
    struct,
    substring,
    when,
)

from tillroll.functions.numbers import ratio
from tillroll.functions.text import consonants, unaccented_words
from tillroll.operators.joins import add_scalar_columns, join_lookup
from tillroll.plans.attribution import get_barcode_descriptions
from tillroll.plans.warehouse import Warehouse
from tillroll.schemas import UNKNOWN
from tillroll.session import run_concurrently
from tillroll.sources.scratch import materialize
from tillroll.sources.targets import FolderTarget

log = logging.getLogger(__name__)

# A token votes for a label only if at least this share of its barcodes has that label. This
# filters out uninformative tokens, such as sizes, that occur with every label.
MIN_SHARE = 0.2
# Labelled barcodes ending in these digits form the holdout set used to measure accuracy.
HOLDOUT_SUFFIXES = ("0", "5")
# Added to every barcode to retain those with no other tokens and to count label frequencies.
_BIAS_TOKEN = ""


@dataclass(frozen=True)
class WordVoteModel:
    """Barcode classifier based on weighted token voting.

    ``votes`` holds ``token, label, weight`` rows. ``fallback`` holds the most frequent label and
    its share of the training barcodes.
    """

    votes: DataFrame
    fallback: DataFrame

    @classmethod
    def fit(cls, training_df: DataFrame) -> WordVoteModel:
        """Fit the model on :func:`tokenize` output that includes each barcode's ``label``."""
        counts = materialize(training_df.groupBy("token", "label").count())
        token_totals = counts.groupBy("token").agg(F.sum("count").alias("total"))
        # Smooth by adding one to the denominator, so rare tokens get less weight than common ones.
        share = col("count") / (col("total") + 1)
        votes = (
            join_lookup(
                counts.filter(col("token") != _BIAS_TOKEN), token_totals, "token"
            )
            .filter(share >= MIN_SHARE)
            .select("token", "label", (-log1p(-share * share)).alias("weight"))
        )
        fallback = counts.filter(col("token") == _BIAS_TOKEN).agg(
            min_by("label", struct(-col("count"), "label")).alias("usual_label"),
            ratio(F.max("count"), F.sum("count")).alias("usual_share"),
        )
        return cls(votes, fallback)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> WordVoteModel:
        model_store = FolderTarget(spark, folder)
        return cls(model_store.read("votes"), model_store.read("fallback"))

    def save(self, folder: str) -> None:
        spark = self.votes.sparkSession
        model_store = FolderTarget(spark, folder)
        tables = {"votes": self.votes, "fallback": self.fallback}
        run_concurrently(
            spark,
            {
                name: partial(model_store.replace, name, df)
                for name, df in tables.items()
            },
        )

    def predict(self, tokens: DataFrame) -> DataFrame:
        """Return a ``prediction`` and ``confidence`` for each barcode in :func:`tokenize` output.

        Additional barcode-level columns are passed through.
        """
        group_cols = tokens.drop("token").columns
        scores = (
            join_lookup(tokens, self.votes, "token", "left")
            .groupBy(*group_cols, "label")
            .agg(F.round(F.sum("weight"), 9).alias("score"))
        )
        sort_key = when(col("label").isNotNull(), struct(-col("score"), "label"))
        top_score_share = F.max("score") / F.sum("score")
        top_labels = scores.groupBy(*group_cols).agg(
            min_by("label", sort_key).alias("label"),
            F.round(top_score_share * (1 - exp(-F.max("score"))), 6).alias(
                "confidence"
            ),
        )
        return add_scalar_columns(top_labels, self.fallback).select(
            *group_cols,
            coalesce("label", "usual_label").alias("prediction"),
            coalesce("confidence", "usual_share").alias("confidence"),
        )


def tokenize(descriptions: DataFrame) -> DataFrame:
    """Explode descriptions into distinct ``barcode, token`` rows, preserving other columns.

    The first word, usually the brand, is also emitted in its consonant-only form so that receipt
    abbreviations match the full spelling.
    """
    key_cols = descriptions.drop("description").columns
    with_words = descriptions.select(
        *key_cols, unaccented_words("description").alias("words")
    )
    extra_tokens = array_compact(array(lit(_BIAS_TOKEN), consonants(get("words", 0))))
    tokens = explode(concat("words", extra_tokens)).alias("token")
    return with_words.select(*key_cols, tokens).distinct()


def predict_missing(
    spark: SparkSession, warehouse: Warehouse, label_col: str, model_folder: str
) -> DataFrame:
    """Train on a brand dimension column and predict it for barcodes where it is missing.

    A holdout set of labelled barcodes is also scored and flagged as ``held_out``. The model, the
    ``predictions`` and the holdout ``accuracy`` are written to ``model_folder``.
    """
    labels = warehouse.brands.filter(col(label_col) != UNKNOWN).select(
        "barcode", col(label_col).alias("truth")
    )
    descriptions = join_lookup(
        get_barcode_descriptions(warehouse.items), labels, "barcode", "left"
    )
    examples = materialize(tokenize(descriptions))
    has_label = col("truth").isNotNull()
    is_training = has_label & ~substring("barcode", -1, 1).isin(*HOLDOUT_SUFFIXES)

    training_df = examples.filter(is_training).withColumnRenamed("truth", "label")
    WordVoteModel.fit(training_df).save(model_folder)
    scored = WordVoteModel.load(spark, model_folder).predict(
        examples.filter(~is_training)
    )

    model_store = FolderTarget(spark, model_folder)
    predictions = model_store.table("predictions").replace(scored)
    metrics = predictions.filter(has_label).agg(
        count("*").alias("held_out"),
        avg(col("prediction").eqNullSafe(col("truth")).cast("int")).alias("accuracy"),
    )
    holdout_count, accuracy = model_store.table("accuracy").replace(metrics).first()
    log.info(
        "Accuracy for %s on %d held-out barcodes: %s",
        label_col,
        holdout_count,
        accuracy,
    )
    return predictions.select(
        "barcode",
        has_label.alias("held_out"),
        col("prediction").alias(f"predicted_{label_col}"),
        "confidence",
    )
