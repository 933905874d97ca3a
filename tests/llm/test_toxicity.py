from pyspark.sql import functions as F

from clickwise.llm import queries, toxicity


def test_scores_order_held_out_documents_by_their_label(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    scored = queries.toxicity_scores(spark, root).where("held_out")
    rows = scored.join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").select("score", "predicted", "toxic").collect()
    toxic, clean = [r.score for r in rows if r.toxic == 1], [r.score for r in rows if r.toxic == 0]
    above = sum((t > c) + 0.5 * (t == c) for t in toxic for c in clean)
    assert above >= 0.95 * len(toxic) * len(clean)
    assert sum(r.predicted == r.toxic for r in rows) >= 0.96 * len(rows)


def test_odd_texts_and_one_sided_labels(spark):
    # Short sentences made up for the test.
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "you are a stupid idiot", "x"), (3, "you are a stupid idiot", "x")], "doc_id long, text string, features string")
    labelled = docs.select("text", F.lit(0).alias("label"))
    scored, score = toxicity.train_toxicity(labelled, F.lit(False)).score(docs)
    assert [r[0] for r in scored.select(score).collect()] == [0.0] * 4
    features = docs.select(toxicity.text_features(F.col("text"), ()).alias("m")).collect()
    assert set(features[0].m) == {0.0} and features[2].m.insults == 0.4 and features[2].m.near_you == 0.4


def test_insults_count_as_near_within_four_words(spark):
    # Word orders made up for the test.
    cases = [("x x x x idiot a b c you", True), ("x x x x idiot a b c d you", False), ("you a b c idiot x x x x", True), ("you a b c d idiot x x x", False), ("idiot you", True)]
    docs = spark.createDataFrame(cases, "text string, near boolean")
    rows = docs.select("near", toxicity.text_features(F.col("text"), ()).alias("m")).collect()
    assert [r.m.near_you > 0 for r in rows] == [r.near for r in rows]
