import math
import re

import xxhash

from placeyard.operators.embedding import place_vectors


def python_vector(texts, dims):
    counts = [0.0] * dims
    for text in texts:
        for word in re.split(r"[^\w]+|_", (text or "").lower()):
            if word:
                h = xxhash.xxh64(word.encode("utf-8"), seed=42).intdigest()
                h = h - (1 << 64) if h >= (1 << 63) else h
                counts[h % dims] += 1
    norm = math.sqrt(sum(c * c for c in counts))
    return [c / norm for c in counts] if norm else [0.0] * dims


def test_vectors_match_python(spark):
    # Made-up reviews for the test, with an empty text, a null text and a place without words.
    rows = [(1, "Très bon dîner, très bon!"), (1, None), (2, "Bof..."), (2, "Le service: lent 2 fois"), (3, "")]
    reviews = spark.createDataFrame(rows, "id_etab long, original_text string")
    places = spark.createDataFrame([(1,), (2,), (3,), (4,)], "id_etab long")
    got = {r.id_etab: (r.n_reviews, r.embedding) for r in place_vectors(reviews, places, dims=16).collect()}
    assert set(got) == {1, 2, 3, 4}
    for place in [1, 2]:
        expected = python_vector([t for p, t in rows if p == place], 16)
        assert all(abs(a - b) < 1e-12 for a, b in zip(got[place][1], expected))
        assert abs(sum(x * x for x in got[place][1]) - 1.0) < 1e-9
    assert got[3] == (1, [0.0] * 16)
    assert got[4] == (0, [0.0] * 16)
