"""Tests that the parser short-circuits on code that cannot start a Java file."""

from pyspark.sql.functions import col, raise_error, when

from vulnlake.functions import java_syntax


def test_skips_bracket_parsing_for_non_java_code(spark, monkeypatch):
    def fail_on_token(state, token, _):
        return when(token.isNull(), state).otherwise(raise_error(token))

    monkeypatch.setattr(java_syntax, "_after_piece", fail_on_token)
    source_df = spark.createDataFrame(
        [("def f(x): return x",), ("const f = g(1);",)], "text string"
    )
    assert source_df.select(
        java_syntax.parse_java_syntax(col("text"))["parsed"]
    ).collect() == [(False,), (False,)]
