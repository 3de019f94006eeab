"""Laws of the headline fold over generated Unicode text."""

from hypothesis import given, settings, HealthCheck
from hypothesis import strategies as st

from tickerpulse.functions.text import fold_text, normalize_headline

TEXTS = st.lists(st.text(max_size=40), min_size=1, max_size=200)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=TEXTS)
def test_fold_laws(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    once = df.select(normalize_headline("t").alias("n"))
    rows = once.select("n", normalize_headline("n").alias("again")).collect()
    for text, row in zip(texts, rows):
        assert row["n"].isascii()
        assert row["n"] == row["n"].lower()
        assert row["again"] == row["n"]
        assert row["n"] == fold_text(text.replace('"', "")).lower()
