"""Column protection: authenticated encryption and fingerprints.

Values are encrypted with AES-GCM (12-byte nonce, ciphertext, 16-byte tag),
the mode Spark's ``aes_encrypt`` produces natively, and kept as base64 text
without line breaks.  Decryption never fails a job: text that is not base64
or does not authenticate under the key gives null.

The key is a binary column or literal supplied by the caller.  Literal keys
appear in query plans; set ``spark.sql.redaction.string.regex`` to hide them
from logs.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_from_hex(hex_text: str) -> Column:
    return F.unhex(F.lit(hex_text))


def encrypt_text(c: Column, key: Column) -> Column:
    """base64 of AES-GCM over the UTF-8 bytes of ``c``; null stays null."""
    sealed = F.aes_encrypt(F.encode(c, "UTF-8"), key, F.lit("GCM"), F.lit("DEFAULT"))
    return F.when(c.isNotNull(), F.regexp_replace(F.base64(sealed), r"[\r\n]", ""))


def decrypt_text(c: Column, key: Column) -> Column:
    """Inverse of :func:`encrypt_text`; null for anything that does not decrypt."""
    raw = F.try_to_binary(c, F.lit("base64"))
    opened = F.try_aes_decrypt(raw, key, F.lit("GCM"), F.lit("DEFAULT"))
    return F.when(opened.isNotNull(), F.decode(opened, "UTF-8"))


def fingerprint(c: Column) -> Column:
    """Upper-case hex MD5 of the UTF-16LE bytes (no byte-order mark)."""
    return F.upper(F.md5(F.encode(c, "UTF-16LE")))
