"""The label suggester answers from reviewed examples, never from the rules."""

from recordsmith.plans import suggest
from recordsmith.sources import tables as S


def test_similar_text_gets_its_label(spark):
    # Reviewed values made up for the test.
    labels = spark.createDataFrame([("Brand", "Northlight"), ("Brand", "Ostra"), ("PanelType", "IPS")], "field string, label string")
    examples = spark.createDataFrame([("Brand", "north-light gmbh", "Northlight"), ("Brand", "OSTRA displays", "Ostra"),
                                      ("Brand", "unlisted", "Nobody")], "field string, raw string, label string")
    asked = spark.createDataFrame([(1, "Brand", "Northlight GmbH"), (2, "Brand", "ostra display"), (3, "PanelType", "qqq")],
                                  "id int, field string, raw string")
    got = {r["id"]: r for r in suggest.predict(suggest.train(examples, labels), asked, "id").collect()}
    assert {i: r["suggestion"] for i, r in got.items()} == {1: "Northlight", 2: "Ostra"}
    assert all(0 < r["confidence"] <= 1 for r in got.values())


def test_held_out_reviews_are_predicted(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = suggest.train_label_suggester(spark, folder).collect()
    labels = {tuple(r) for r in suggest.catalogue_labels(S.read_display_rules(spark, folder)).collect()}
    assert rows and all(r["review_id"] % suggest.HOLDOUT_MODULUS == 0 for r in rows)
    assert all(r["predicted"] is None or (r["field"], r["predicted"]) in labels for r in rows)
    assert sum(r["predicted"] == r["canonical"] for r in rows) >= 0.8 * len(rows)
