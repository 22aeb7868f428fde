"""Column protection: encryption round trips and fingerprints."""

from pyspark.sql import functions as F

from relayspark.functions.protect import decrypt_text, encrypt_text, fingerprint, key_from_hex

KEY = "000102030405060708090a0b0c0d0e0f"
OTHER_KEY = "0f0e0d0c0b0a09080706050403020100"


def test_round_trip_and_nulls(spark):
    values = [("010-1234-5678",), ("김철수@mail.test",), ("",), (None,), ("x" * 5000,)]
    df = spark.createDataFrame(values, "v string")
    key = key_from_hex(KEY)
    enc = df.select("v", encrypt_text(F.col("v"), key).alias("e"))
    rows = enc.select("v", "e", decrypt_text(F.col("e"), key).alias("d"),
                      decrypt_text(F.col("e"), key_from_hex(OTHER_KEY)).alias("wrong")).collect()
    for r in rows:
        assert r["d"] == r["v"]
        assert r["wrong"] is None
        if r["v"] is None:
            assert r["e"] is None
        else:
            assert "\n" not in r["e"] and "\r" not in r["e"]


def test_same_value_encrypts_differently(spark):
    df = spark.createDataFrame([("same",), ("same",)], "v string")
    rows = df.select(encrypt_text(F.col("v"), key_from_hex(KEY)).alias("e")).collect()
    assert rows[0]["e"] != rows[1]["e"]


def test_garbage_decrypts_to_null(spark):
    # Made-up ciphertexts: not base64, base64 of junk, and a truncated value.
    df = spark.createDataFrame([("not base64 !!",), ("aGVsbG8gd29ybGQ=",), ("QUJD",), (None,)], "e string")
    rows = df.select(decrypt_text(F.col("e"), key_from_hex(KEY)).alias("d")).collect()
    assert [r["d"] for r in rows] == [None, None, None, None]


def test_fingerprint_examples(spark):
    df = spark.createDataFrame([("abc",), ("한글",), ("",), (None,)], "v string")
    rows = df.select(fingerprint(F.col("v")).alias("f")).collect()
    assert [r["f"] for r in rows] == [
        "CE1473CF80C6B3FDA8E3DFC006ADC315",
        "EC5208EC915C12986260BCE2E0B35E60",
        "D41D8CD98F00B204E9800998ECF8427E",
        None,
    ]
