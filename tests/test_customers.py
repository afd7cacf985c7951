"""Product pairs of large baskets and the learned sentiment model, on made-up rows."""

from __future__ import annotations

from itertools import combinations

from retailflow.operators.text_model import fit_sentiment, predict_held_out, predict_sentiment
from retailflow.plans.customers import product_pairs


def test_large_baskets_are_paired_in_slices(spark):
    baskets = {"a": [f"p{i:02}" for i in range(40)], "b": ["p01", "p02"], "c": ["p01"], "d": ["p03", "q"]}
    rows = spark.createDataFrame([(name, product) for name, own in baskets.items() for product in own], "basket string, product string")
    expected: dict = {}
    for own in baskets.values():
        for pair in combinations(sorted(own), 2):
            expected[pair] = expected.get(pair, 0) + 1
    for basket_slice in (1, 7, 1000):
        found = {(r.product_a, r.product_b): r.baskets for r in product_pairs(rows, ["basket"], basket_slice).collect()}
        assert found == expected


def test_model_learns_negation_and_never_sees_its_own_text(spark):
    words = {"gut": "positive", "schlecht": "negative", "da": "neutral"}
    opposite = {"positive": "negative", "negative": "positive", "neutral": "neutral"}
    rows = []
    for thing in ("Produkt", "Paket", "Essen", "Gerät", "Design", "Material", "Angebot", "Zubehör"):
        for word, label in words.items():
            rows += [(f"Das {thing} ist {word}", label), (f"Das {thing} ist nicht {word}", opposite[label])]
    rows = [(i, *row) for i, row in enumerate(rows)]
    odd = [(100, "Zufall", "neutral"), (101, " ZUFALL\n", "neutral"), (102, None, "positive"), (103, "", "positive")]
    examples = spark.createDataFrame(rows + odd, "id long, text string, label string")
    judged = {r.id: (r.label, r.found) for r in predict_held_out(examples, "text", "label", "found").collect()}
    assert len(judged) == len(rows) + len(odd)
    assert sum(label == found for label, found in map(judged.get, range(len(rows)))) >= 0.85 * len(rows)
    assert judged[102][1] == judged[103][1] == "neutral"
    model = fit_sentiment(examples, "text", "label")
    new = spark.createDataFrame([("Das Haus ist nicht gut",), ("das haus ist GUT ",), ("!",)], "text string")
    assert [r.found for r in predict_sentiment(new, "text", model, "found").collect()] == ["negative", "positive", "neutral"]
    assert fit_sentiment(examples.limit(0), "text", "label") is None
    assert predict_sentiment(new, "text", None, "found").where("found = 'neutral'").count() == 3
