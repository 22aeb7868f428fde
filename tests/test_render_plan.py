"""Filling statement templates without interpreted code."""

from relayspark.functions.templates import with_rendered


def test_render_stays_in_generated_code(spark):
    rows = spark.createDataFrame([("a {{0}} {0} }}{{", "x{0}$1{{"), ("{0}}", "db"), ("{{{0}}}", None)], "statement string, db_name string")
    rendered = with_rendered(rows)
    assert [tuple(r) for r in rendered.select("render_valid", "rendered").collect()] == [
        (True, "a {0} x{0}$1{{ }{"), (False, None), (True, "{}")]
    assert "lambda" not in rendered._jdf.queryExecution().executedPlan().toString()
