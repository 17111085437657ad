from assaymill.learning.categories import suggest_categories, suggest_product_category
from tests.support import to_multiset, create_df

SCHEMA = "product_id bigint, product_name string, known_category string"


def test_holdout_accuracy_exceeds_threshold(spark, data_dir):
    sf_dir = str(data_dir / "sf0.01")
    products = suggest_product_category(spark, sf_dir).collect()
    labelled = [row for row in products if row.known_category]
    held_out = [row for row in products if row.held_out]
    train_categories = {row.known_category for row in labelled if not row.held_out}

    assert 0.1 < len(held_out) / len(labelled) < 0.3
    correct = [row for row in held_out if row.suggested_category == row.known_category]
    assert len(correct) > 0.75 * len(held_out)
    assert all(
        row.suggested_category in train_categories and 0 < row.confidence <= 1
        for row in products
    )
    assert to_multiset(products) == to_multiset(suggest_product_category(spark, sf_dir))


def test_ignores_case_and_predicts_majority_class_for_unknown_names(spark):
    train_rows = [
        (1, "tin mug", "kitchen"),
        (2, "***", "kitchen"),
        (3, "tin pan", "kitchen"),
    ]
    train_rows += [(7, "tin spade", "garden"), (8, "Spade", "garden")]
    test_rows = [(4, "SPADE, large", None), (5, "Kite", None), (6, "?!", None)]
    result_df = suggest_categories(
        create_df(spark, test_rows, SCHEMA), create_df(spark, train_rows, SCHEMA)
    )
    assert to_multiset(
        result_df.select("product_id", "suggested_category")
    ) == to_multiset([(4, "garden"), (5, "kitchen"), (6, "kitchen")])


def test_empty_training_set_returns_null_suggestions(spark):
    result_df = suggest_categories(
        create_df(spark, [(1, "Mug", None)], SCHEMA), create_df(spark, [], SCHEMA)
    )
    assert to_multiset(
        result_df.select("suggested_category", "confidence")
    ) == to_multiset([(None, None)])
