import hashlib
import hmac
import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from placeyard.functions.text import (
    canon,
    canon_text,
    digits_only,
    normalize_names,
    review_key,
    review_key_text,
    slugify,
)


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("out")).first()["out"]


def test_slugs(spark):
    for raw, slug in [("Café de l'Été", "Cafe_de_l_Ete"), ("L’Œuf", "Luf"), ("(Chez) Léa", "_Chez__Lea")]:
        assert _one(spark, slugify, raw) == slug


def test_name_normalisation(spark):
    assert _one(spark, normalize_names, "  Le Café-Bleu! ") == "le cafébleu"
    assert _one(spark, normalize_names, None) == ""
    # Information separators count as white space and are stripped at the ends.
    assert _one(spark, normalize_names, "\x1fAb c\x1c") == "ab c"


def test_phone_digits(spark):
    assert _one(spark, digits_only, "+33 1 99 00 12 34") == "33199001234"
    assert _one(spark, digits_only, "01 99 00 12 34") == "0199001234"
    assert _one(spark, digits_only, "n/a") == ""
    assert _one(spark, digits_only, None) == ""


def test_canonical_text(spark):
    cases = [("  Élodie\tMARTIN ", "elodie martin"), ("Très  bon\ndîner", "tres bon diner"), ("Œuf ﬁn…", "œuf fin...")]
    for raw, expected in cases:
        assert canon_text(raw) == expected
        assert _one(spark, canon, raw) == expected
    assert canon_text(None) == ""
    # The emoji variation selector has combining class 0 and stays.
    assert canon_text("ok ❤️") == "ok ❤️"


def test_review_key_vectors(spark):
    # Known vectors under a made-up test-only secret; names and texts are invented.
    vectors = [
        ("elodie martin", "tres bon diner", "96e2bb3ffd8e1087e200201e78e9f053eed61a9fea0147cc0daff28b707a5f1b"),
        ("test", "test", "1feb1a5d26a0e58938035b82df6424a77186dc8f30f08faddc1d2051a3f0ba3a"),
    ]
    rows = spark.createDataFrame([(a, t) for a, t, _ in vectors], "a string, t string")
    got = rows.select(review_key(F.col("a"), F.col("t"), "fixture-secret").alias("k")).collect()
    assert [r["k"] for r in got] == [k for _, _, k in vectors]
    # Case, accents, decomposition and spacing do not change the key.
    assert review_key_text("fixture-secret", "  ÉLODIE   Martin", "Très bon dîner") == vectors[0][2]


@settings(max_examples=200, deadline=None)
@given(st.text())
def test_canon_laws(value):
    once = canon_text(value)
    assert canon_text(once) == once
    assert canon_text(unicodedata.normalize("NFD", value)) == canon_text(unicodedata.normalize("NFC", value))


@settings(max_examples=50, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.text()), st.one_of(st.none(), st.text())), min_size=1, max_size=20))
def test_spark_keys_equal_python_hmac(spark, pairs):
    rows = spark.createDataFrame(pairs, "a string, t string")
    got = [r["k"] for r in rows.select(review_key(F.col("a"), F.col("t"), "k3y").alias("k")).collect()]
    expected = [
        hmac.new(b"k3y", f"{canon_text(a)}|{canon_text(t)}".encode(), hashlib.sha256).hexdigest() for a, t in pairs
    ]
    assert got == expected
