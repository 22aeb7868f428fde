"""Templates and statement parsing on hand-written edge cases."""

import pytest
from pyspark.sql import functions as F

from relayspark.functions.statements import assignments_map, literal_text, parse_statement_columns
from relayspark.functions.templates import collapse_quotes, strip_backslashes, with_rendered


def _render(spark, statement, db="shop"):
    df = spark.createDataFrame([(statement, db)], "statement string, db_name string")
    row = with_rendered(df).first()
    return row["render_valid"], row["rendered"]


@pytest.mark.parametrize("statement, valid, rendered", [
    ("a {0} {{0}} {{{0}}}", True, "a shop {0} {shop}"),
    ("UPDATE {0}.member SET x = 1", True, "UPDATE shop.member SET x = 1"),
    ("no placeholder", True, "no placeholder"),
    ("", True, ""),
    ("{1}", False, None),
    ("{0,5}", False, None),
    ("lone { brace", False, None),
    ("lone } brace", False, None),
    ('raw {"json": 1}', False, None),
])
def test_render(spark, statement, valid, rendered):
    assert _render(spark, statement) == (valid, rendered)


def test_render_null_database_is_empty(spark):
    assert _render(spark, "DELETE FROM {0}.member WHERE id = 1", None) == (True, "DELETE FROM .member WHERE id = 1")


def _parse(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    p = parse_statement_columns(df, "t", prefix="p_")
    rows = p.select(
        "t", "p_valid", "p_table", "p_op", literal_text(F.col("p_key_literal")).alias("key"),
        assignments_map(F.col("p_columns"), F.col("p_literals")).alias("a"),
    ).collect()
    return {r["t"]: (r["p_valid"], r["p_table"], r["p_op"], r["key"], r["a"]) for r in rows}


ACCEPTED = {
    "INSERT INTO shop.member (id, name, balance) VALUES (7, 'Kim', 10.5)":
        ("member", "I", "7", {"name": "Kim", "balance": "10.5"}),
    "insert into shop.Member(ID,Name)values(8,NULL)": ("member", "I", "8", {"name": None}),
    "  UPDATE  shop . member  SET  note = 'a, b WHERE id = 3' , points=-4  WHERE  id  =  9  ":
        ("member", "U", "9", {"note": "a, b WHERE id = 3", "points": "-4"}),
    "UPDATE shop.member SET name = 'it''s'WHERE id = 10": ("member", "U", "10", {"name": "it's"}),
    "UPDATE shop.member SET name = '한글 이름' WHERE id = '11'": ("member", "U", "11", {"name": "한글 이름"}),
    "DELETE FROM .member WHERE id = 12": ("member", "D", "12", {}),
    "delete from shop.orders where ID = 13": ("orders", "D", "13", {}),
    "UPDATE shop.member SET note = '' WHERE id = 14": ("member", "U", "14", {"note": ""}),
    "DELETE FROM shop.member WHERE id = NULL": ("member", "D", None, {}),
}

REJECTED = [
    "UPDATE shop.member SET points = points + 1 WHERE id = 1",
    "DELETE FROM shop.member WHERE id IN (1, 2)",
    "EXEC shop.refresh_member 1",
    "UPDATE shop.member SET name = 'x' WHERE id = 1 AND grade = 'A'",
    "INSERT INTO shop.member (id, name) VALUES (1)",
    "INSERT INTO shop.member (name) VALUES ('x')",
    "INSERT INTO shop.member (id, id) VALUES (1, 2)",
    "UPDATE shop.member SET name = 'x', name = 'y' WHERE id = 1",
    "UPDATE shop.member SET name = 'unclosed WHERE id = 1",
    "UPDATE shop.member SET points = 5WHERE id = 1",
    "DELETE FROM member WHERE id = 1",
    "INSERT INTO shop.member (id, name) VALUES (NULL, 'x')",
    "SELECT 1",
    "",
]


def test_accepted_forms(spark):
    got = _parse(spark, list(ACCEPTED))
    for text, (table, op, key, assignments) in ACCEPTED.items():
        assert got[text] == (True, table, op, key, assignments), text


def test_leading_white_space_and_assigned_id(spark):
    texts = ["\n\tDELETE FROM shop.member WHERE id = 1", "UPDATE shop.member SET id = 5, name = 'x' WHERE id = 1"]
    got = _parse(spark, texts)
    assert got[texts[0]][:4] == (True, "member", "D", "1")
    assert got[texts[1]] == (True, "member", "U", "1", {"name": "x"})


def test_rejected_forms(spark):
    got = _parse(spark, REJECTED)
    for text in REJECTED:
        assert got[text] == (False, None, None, None, None), text


def test_quote_rewrites(spark):
    df = spark.createDataFrame([("a ''b'' '''' c\\d",)], "t string")
    row = df.select(collapse_quotes(F.col("t")).alias("c"), strip_backslashes(F.col("t")).alias("s")).first()
    assert row["c"] == "a 'b' '' c\\d"
    assert row["s"] == "a ''b'' '''' cd"


def test_long_text_parses(spark):
    note = "x, y = 'z' WHERE id = 1, " * 400 + "'" * 50
    quoted = note.replace("'", "''")
    text = f"UPDATE shop.member SET note = '{quoted}' WHERE id = 5"
    valid, table, op, key, a = _parse(spark, [text])[text]
    assert (valid, op, key) == (True, "U", "5")
    assert a["note"] == note
