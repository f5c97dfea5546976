"""The corpus pipeline on a small folder of tables. All texts are made up for the tests."""

import random

from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, text_digest string, text_digest_ string, kept string"


def prose(seed, n=120):
    chance = random.Random(seed)
    words = ["".join(chance.choices("abcdefghilmnoprstu", k=chance.randint(2, 9))) for _ in range(n)]
    return " ".join(words[:60]).capitalize() + ".\n" + " ".join(words[60:]).capitalize() + "."


def test_stages_keep_what_they_should(spark, tmp_path):
    item = "Natalia sold 48 clips to her friends in April, and then she sold half as many clips in May; how many clips did she sell in all?"
    near = prose(1).replace("a", "a", 1) + " end"
    texts = {
        1: prose(1), 2: prose(1), 3: near, 4: prose(4) + "\nThis line stands in two documents.", 5: prose(5) + "\nThis line stands in two documents.",
        6: prose(6) + " " + item.replace("48", "1,300"), 7: "too short", 8: None, 9: "", 10: "same words again " * 200, 11: prose(11), 12: prose(12) * 40,
    }
    rows = [(i, t, "en", "s", len(t or ""), "x", None, "k") for i, t in texts.items()] + [(None, prose(13), None, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.columns == [c.split(" ")[0] for c in SCHEMA.split(", ")]
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    assert kept["quality rules"] == {1, 2, 3, 4, 5, 6, 11, None} | ({12} & kept["quality rules"])
    assert kept["line dedup"] == kept["quality rules"]
    assert {4, 5, 6, 11, None} <= kept["SimHash near-dedup"] and kept["benchmark decontamination"] == kept["SimHash near-dedup"] - {6}
    assert docs.where(F.col("text").contains("This line stands")).select("doc_id").collect() == [(4,)]

    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == kept["benchmark decontamination"]
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 1024").count() == 0
