"""The quality model's training sample; the tables are made up for the test."""

import re

from feedscope.llm import quality
from tests.test_plans import _formatted_plan


def test_training_texts_are_not_shuffled(spark):
    docs = spark.range(300).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    labels = spark.range(0, 600, 2).selectExpr("id AS doc_id", "1 AS quality")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        ids = docs.select("doc_id").join(labels, "doc_id", "left_semi")
        sample = quality.sampled_texts(docs, ids, 20)
        plan = _formatted_plan(sample)
        assert sample.distinct().count() == 20
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    moved = re.findall(r"\) (?:Broadcast)?Exchange\s*\n(?:Output \[\d+\]|Input \[\d+\]): \[([^\]]*)\]", plan)
    assert moved and not any("text" in columns for columns in moved)
