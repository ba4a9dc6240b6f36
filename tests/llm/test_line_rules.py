"""Site notices count as whole words only.  The lines are made up for the test."""

from pyspark.sql import functions as F

from tidemark.llm.line_rules import line_is_good


def test_notices_inside_words_are_no_notices(spark):
    good = ["She wrote on the blog in March", "It was the design in question", "Two members resign in protest"]
    bad = ["Sign in", "Please log in to read on", "Read our privacy policy."]
    rows = spark.createDataFrame([(x,) for x in good + bad], "line string").select("line", line_is_good(F.col("line")).alias("good")).collect()
    assert {r.line for r in rows if r.good} == set(good)
