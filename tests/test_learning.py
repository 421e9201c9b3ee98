"""Tests for the ML models, evaluated on held-out data."""

import pytest
from pyspark.sql.functions import col, concat, lower, mode, substring_index, when

from tests.support import (
    assert_same_rows,
    expected,
    make_staging,
    table,
    collect_tuples,
    parse_utc,
    make_warehouse,
)
from tillroll.learning.barcodes import WordVoteModel, predict_missing, tokenize
from tillroll.learning.discovery import discover_unlisted_brands
from tillroll.learning.rejection import (
    RejectionModel,
    predict_rejections,
    build_receipt_features,
)
from tillroll.plans.staging import Staging
from tillroll.plans.warehouse import Warehouse
from tillroll.queries import predictions
from tillroll.sources.delivery import read_table
from tillroll.sources.literals import create_literal_df
from tillroll.sources.targets import FolderTarget

CUT_OFF = parse_utc("2024-04-01")


def make_warehouse_with_overrides(
    spark, data_dir: str, name: str, /, **overrides
) -> Warehouse:
    """Build a warehouse from `data_dir`, overriding columns of the named staging table."""
    tables = Staging.in_folder(spark, data_dir).by_name()
    tables[name] = tables[name].withColumns(overrides)
    return Warehouse.from_staging(Staging(tables.get))


@pytest.mark.parametrize("column, least", [("name", 0.85), ("category", 0.85)])
def test_barcode_model_meets_minimum_holdout_accuracy(
    spark, large_sample_dir, tmp_path, column, least
):
    warehouse = Warehouse.from_staging(Staging.in_folder(spark, large_sample_dir))
    predicted = collect_tuples(predict_missing(spark, warehouse, column, str(tmp_path)))
    true_labels = {
        row["barcode"]: row[column]
        for row in expected(large_sample_dir, "dim_brands").to_pylist()
    }
    correct = [
        label == true_labels[barcode]
        for barcode, held_out, label, _ in predicted
        if held_out
    ]

    assert sum(correct) / len(correct) >= least
    metrics = collect_tuples(FolderTarget(spark, str(tmp_path)).read("accuracy"))
    assert metrics == [(len(correct), pytest.approx(sum(correct) / len(correct)))]


def test_every_held_out_or_unlabelled_barcode_gets_a_training_label(spark, any_dir):
    brand_names = {
        row["barcode"]: row["name"]
        for row in expected(any_dir, "dim_brands").to_pylist()
    }
    with_description = {
        item["barcode"]
        for item in expected(any_dir, "typed_items").to_pylist()
        if item["description"] not in (None, "", "ITEM NOT FOUND")
    } - {None, "", "UNKNOWN"}
    labelled = {
        barcode
        for barcode in with_description
        if brand_names.get(barcode, "UNKNOWN") != "UNKNOWN"
    }
    training = {barcode for barcode in labelled if barcode[-1] not in "05"}

    predicted = collect_tuples(predictions.predict_barcode_brand(spark, any_dir))
    assert sorted(row[:2] for row in predicted) == sorted(
        (b, b in labelled) for b in with_description - training
    )
    assert {row[2] for row in predicted} <= {
        brand_names[barcode] for barcode in training
    }
    assert all(0 <= row[3] <= 1 for row in predicted)


def test_held_out_labels_do_not_leak_into_predictions(spark, sample_dir, tmp_path):
    is_held_out = col("barcode").rlike("[05]$") & (col("name") != "UNKNOWN")
    masked_warehouse = make_warehouse_with_overrides(
        spark,
        sample_dir,
        "stg_brands",
        name=when(is_held_out, "?").otherwise(col("name")),
    )
    assert_same_rows(
        predict_missing(spark, masked_warehouse, "name", str(tmp_path)),
        predictions.predict_barcode_brand(spark, sample_dir),
    )


def test_saved_model_scores_unseen_abbreviated_and_tokenless_descriptions(
    spark, tmp_path
):
    brand_by_barcode = {"1": "Orchard", "2": "Quayside", "3": "Quayside"}
    warehouse = make_warehouse(
        spark,
        items=[
            {"receipt_id": "r", "barcode": b, "description": f"{n} tea"}
            for b, n in brand_by_barcode.items()
        ],
        brands=[
            {"brand_id": b, "barcode": b, "brand_code": n, "name": n}
            for b, n in brand_by_barcode.items()
        ],
    )
    predict_missing(spark, warehouse, "name", str(tmp_path))
    descriptions_df = create_literal_df(
        spark, [("8", "ORCHRD JAM"), ("9", "???")], "barcode string, description string"
    )
    scored_df = WordVoteModel.load(spark, str(tmp_path)).predict(
        tokenize(descriptions_df)
    )
    assert dict(collect_tuples(scored_df, "barcode", "prediction")) == {
        "8": "Orchard",
        "9": "Quayside",
    }


def test_prediction_is_null_without_training_labels(spark, tmp_path):
    warehouse = make_warehouse(
        spark, items=[{"receipt_id": "r", "barcode": "1", "description": "tea"}]
    )
    assert collect_tuples(
        predict_missing(spark, warehouse, "category", str(tmp_path))
    ) == [("1", False, None, None)]


def test_rejection_model_meets_minimum_auc(spark, sample_dir, tmp_path):
    warehouse = Warehouse.from_staging(Staging.in_folder(spark, sample_dir))
    scored_df = predict_rejections(spark, warehouse, CUT_OFF, str(tmp_path))
    rejected_scores, accepted_scores = (
        [score for _, outcome, score in collect_tuples(scored_df) if outcome is label]
        for label in (True, False)
    )
    concordance = [
        (pos > neg) + (pos == neg) / 2
        for pos in rejected_scores
        for neg in accepted_scores
    ]
    auc = sum(concordance) / len(concordance)

    assert auc >= 0.78
    metrics_df = FolderTarget(spark, str(tmp_path)).read("quality")
    assert collect_tuples(metrics_df) == [
        (len(rejected_scores), len(accepted_scores), pytest.approx(auc))
    ]

    score = RejectionModel.load(spark, str(tmp_path)).score().alias("rejection_score")
    holdout_df = build_receipt_features(warehouse).filter(
        col("date_scanned") >= CUT_OFF
    )
    assert_same_rows(holdout_df.select("receipt_id", "was_rejected", score), scored_df)


def test_outcome_columns_do_not_leak_into_rejection_scores(spark, sample_dir, tmp_path):
    outcome_cols = [
        "rewards_receipt_status",
        "finished_date",
        "modify_date",
        "points_awarded_date",
    ]
    outcome_cols += [
        "points_earned",
        "bonus_points_earned",
        "bonus_points_earned_reason",
    ]
    before_cutoff = col("date_scanned") < CUT_OFF
    masked_warehouse = make_warehouse_with_overrides(
        spark,
        sample_dir,
        "stg_receipts",
        **{c: when(before_cutoff, col(c)) for c in outcome_cols},
    )
    score_cols = ["receipt_id", "rejection_score"]
    actual = dict(
        collect_tuples(
            predict_rejections(spark, masked_warehouse, CUT_OFF, str(tmp_path)),
            *score_cols,
        )
    )
    assert actual == pytest.approx(
        dict(
            collect_tuples(
                predictions.predict_receipt_rejection(spark, sample_dir), *score_cols
            )
        )
    )


def test_scores_every_receipt_on_or_after_cutoff(spark, any_dir):
    label_by_status = {"REJECTED": True, "ACCEPTED": False}
    expected_rows = [
        (receipt["receipt_id"], label_by_status.get(receipt["rewards_receipt_status"]))
        for receipt in expected(any_dir, "fct_receipts").to_pylist()
        if receipt["date_scanned"] and receipt["date_scanned"] >= CUT_OFF
    ]
    actual = collect_tuples(predictions.predict_receipt_rejection(spark, any_dir))
    assert sorted(row[:2] for row in actual) == sorted(expected_rows)
    assert all(0 <= score <= 1 for *_, score in actual)


def test_discovery_distinguishes_new_brands_from_products_abbreviations_and_known_brands(
    spark,
):
    descriptions = [
        "ORCHARD GREEN TEA",
        "Orchard™ Jam",
        "*orchard  tea",
        "ORCHRD TEA",
        "tea 1 lb",
        "tea 2 lb",
    ]
    descriptions += [
        f"{brand} {product}"
        for brand in ("ACME", "ACM", "QUAY")
        for product in ("TEA", "JAM")
    ]
    staging = make_staging(
        spark,
        items=[{"receipt_id": "r", "description": text} for text in descriptions * 2],
        brands=[
            {"brand_id": "b", "barcode": "1", "brand_code": "X", "name": "Acme Foods"}
        ],
    )
    rules_df = table(
        spark, "keyword_rules", [{"rule_id": 1, "keyword": "quay", "label": "Quayside"}]
    )
    proposals_df = discover_unlisted_brands(staging.items, staging.brands, rules_df)
    assert [row[:5] for row in collect_tuples(proposals_df)] == [
        ("Orchard", "orchard", "orchrd", 6, 2)
    ]


@pytest.mark.parametrize("own_products", [False, True], ids=["shared", "distinct"])
def test_discovery_proposes_full_names_and_unambiguous_keywords(spark, own_products):
    # All brand names in this test are fictional.
    unlisted = [
        "Old Mill Creek Farms",
        "Blue Harbor",
        "Blue Summit",
        "Acme Organics",
        "La Costera",
    ]
    unlisted += ["Dr Fizz", "7Seas", "V9", "Tea Leaf", "Северный Сад"]
    products = ["Gold Tea", "Cold Brew 12 oz", "Jam", "Salted Crackers"]
    brand_by_description = {
        f"{brand} {f'Kind{n}x{i} ' * own_products}{product}": brand
        for n, brand in enumerate([*unlisted, "Acme Foods"])
        for i, product in enumerate(products)
    }
    items = [
        {"receipt_id": "r", "barcode": str(n), "description": text}
        for n, text in enumerate(brand_by_description)
    ]
    listed_brand = {
        "brand_id": "b",
        "barcode": "x",
        "brand_code": "ACME",
        "name": "Acme Foods",
    }
    staging = make_staging(spark, items=items * 3, brands=[listed_brand])
    empty_rules_df = table(spark, "keyword_rules", [])
    proposals_df = discover_unlisted_brands(
        staging.items, staging.brands, empty_rules_df
    )
    proposals = collect_tuples(
        proposals_df, "proposed_name", "keyword", "line_count", "foreign_lines"
    )
    assert sorted(name for name, *_ in proposals) == sorted(unlisted)
    for name, keyword, line_count, foreign_lines in proposals:
        assert [
            brand
            for text, brand in brand_by_description.items()
            if keyword in text.lower()
        ] == [name] * 4
        assert (line_count, foreign_lines) == (12, 0)


def test_discovery_recovers_brands_removed_from_catalogue(spark, large_sample_dir):
    staging = Staging.in_folder(spark, large_sample_dir)
    empty_rules_df = read_table(spark, large_sample_dir, "keyword_rules").limit(0)
    code = lower(substring_index("brand_code", " ", 1)).alias("code")
    code_counts_df = (
        staging.brands.filter(lower("name").startswith(code)).groupBy(code).count()
    )
    frequent_codes = sorted(
        c for c, count in collect_tuples(code_counts_df) if count >= 20 and len(c) > 6
    )
    held_out = set(frequent_codes[::2])
    pattern = "|".join(held_out)
    catalogue_df = staging.brands.filter(
        ~lower(concat("name", "brand_code")).rlike(pattern)
    )

    proposals_df = discover_unlisted_brands(staging.items, catalogue_df, empty_rules_df)
    proposed_names = dict(collect_tuples(proposals_df, "keyword", "proposed_name"))
    discovered = set(proposed_names)
    true_names = dict(collect_tuples(staging.brands.groupBy(code).agg(mode("name"))))
    assert len(held_out) >= 10 and len(held_out & discovered) >= 0.9 * len(held_out)
    assert sum(
        proposed_names.get(word) == true_names[word] for word in held_out
    ) >= 0.9 * len(held_out)
    assert not discovered & (set(frequent_codes) - held_out)


def test_discovery_on_empty_tables(spark, empty_dir):
    assert predictions.discover_unlisted_brands(spark, empty_dir).isEmpty()
