"""Text normalisation and pseudonymous review keys.

Three normalisers exist and follow different rules on purpose:

* ``normalize_names`` -- for matching a listing to a document: lower case, keep only Unicode
  letters, digits, ``_`` and white space, strip the ends. Runs in the JVM.
* ``slugify`` -- for file keys: letters without accents, digits, ``_`` and ``-``. Python only
  decomposes accented letters, the rest runs in the JVM.
* ``canon`` -- for review keys: NFKD, drop combining marks, lower case, collapse white space.
  Also an Arrow-batched UDF, fused with the HMAC in ``review_key``.

Java regular expressions differ from Python's on what counts as a word or space character, so
the classes below are spelled out to agree with Python's Unicode rules.
"""

from __future__ import annotations

import hashlib
import hmac
import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from placeyard.functions.shipping import ship_by_value

ship_by_value(__name__)

# Python's Unicode \s includes the information separators U+001C..U+001F; Java's (?U)\s does not.
WHITE_SPACE_CLASS = r"\s\x{1c}-\x{1f}"
# Python's Unicode \w: letters, numbers and the underscore.
WORD_CLASS = r"\p{L}\p{N}_"

_PY_WHITE_SPACE_RUN = re.compile(r"\s+")


def strip_white_space(c: Column) -> Column:
    """Remove Unicode white space at both ends (``trim`` only removes ASCII spaces)."""
    return F.regexp_replace(c, rf"(?U)^[{WHITE_SPACE_CLASS}]+|[{WHITE_SPACE_CLASS}]+$", "")


def normalize_names(c: Column) -> Column:
    """Lower-case, delete all but letters, digits, ``_`` and white space, strip. Null gives ''."""
    kept = F.regexp_replace(F.lower(c), rf"(?U)[^{WORD_CLASS}{WHITE_SPACE_CLASS}]", "")
    return F.coalesce(strip_white_space(kept), F.lit(""))


def digits_only(c: Column) -> Column:
    """Keep Unicode decimal digits only. Null gives ''."""
    return F.coalesce(F.regexp_replace(c, r"\P{Nd}", ""), F.lit(""))


# -- Python helpers run inside Arrow batches ----------------------------------------------------


def canon_text(value: str | None) -> str:
    """Canonical form for review keys: NFKD, no combining marks, lower case, single spaces."""
    if value is None:
        value = ""
    decomposed = unicodedata.normalize("NFKD", value)
    kept = "".join(ch for ch in decomposed if unicodedata.combining(ch) == 0)
    return _PY_WHITE_SPACE_RUN.sub(" ", kept.lower()).strip()


def review_key_text(secret: str, author: str | None, text: str | None) -> str:
    """Lower-case hex HMAC-SHA256 of ``canon(author) + '|' + canon(text)`` under ``secret``."""
    message = f"{canon_text(author)}|{canon_text(text)}".encode("utf-8")
    return hmac.new(secret.encode("utf-8"), message, hashlib.sha256).hexdigest()


@pandas_udf(T.StringType())
def _canon_udf(values: pd.Series) -> pd.Series:
    return values.map(lambda v: canon_text(None if v is None or v is pd.NA else v))


@pandas_udf(T.StringType())
def _decomposed(values: pd.Series) -> pd.Series:
    return values.str.normalize("NFD")


def canon(c: Column) -> Column:
    """Canonical text column (null gives '')."""
    return _canon_udf(c)


def slugify(c: Column) -> Column:
    """Name for a file: letters lose their accents, other signs of ASCII become ``_``, the rest goes. Null stays null."""
    ascii_only = F.regexp_replace(_decomposed(c), r"\P{ASCII}", "")
    return F.regexp_replace(ascii_only, r"[^\w-]", "_")


def review_keys_of(reviews: Column, secret: str) -> Column:
    """The keys of a document's reviews in their order, null for a null list."""
    authors = F.transform(reviews, lambda r: r["authorAttribution"]["displayName"])
    texts = F.transform(reviews, lambda r: r["originalText"]["text"])

    @pandas_udf(T.ArrayType(T.StringType()))
    def keys(authors: pd.Series, texts: pd.Series) -> pd.Series:
        return pd.Series([None if a is None else [review_key_text(secret, *pair) for pair in zip(a, t)] for a, t in zip(authors, texts)], dtype=object)

    return keys(authors, texts)


def review_key(author: Column, text: Column, secret: str) -> Column:
    """Pseudonymous review key column: HMAC-SHA256 of the canonical author and text."""
    if not secret:
        raise ValueError("a non-empty secret is required for review keys")

    @pandas_udf(T.StringType())
    def _key(authors: pd.Series, texts: pd.Series) -> pd.Series:
        return pd.Series(
            [
                review_key_text(secret, None if a is None else a, None if t is None else t)
                for a, t in zip(authors.tolist(), texts.tolist())
            ],
            dtype=object,
        )

    return _key(author, text)
