"""Brute-force Python versions of the review rules, computed row by row with pandas."""

from __future__ import annotations

import math
import os
import re
import unicodedata

import pandas as pd

from placeyard.functions.text import review_key_text
from placeyard.operators import html


def read(root: str, table: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(root, f"{table}.parquet"))


def slug(value: str) -> str:
    """ASCII signs of the decomposed text, with ``_`` for all but letters, digits, ``_`` and ``-``."""
    signs = [sign for sign in unicodedata.normalize("NFD", value) if sign.isascii()]
    return "".join(sign if sign.isalnum() or sign in "_-" else "_" for sign in signs)


def page_cards(page: str) -> list[tuple]:
    """(position, nom, adresse, tel, description) of each complete card, cleaned by Python's own string methods."""
    found = []
    for card in html.page_texts(page)[0]:
        if card["nom"] is not None and card["adresse"] is not None:
            phones = [phone.strip() for phone in card["tel"] if phone.strip()]
            description = None if card["description"] is None else card["description"].strip()
            address = card["adresse"].split("Voir le plan")[0].strip()
            found.append((card["position"], card["nom"].strip(), address, phones or None, description))
    return found


def page_count(page: str) -> int:
    counter = html.page_texts(page)[1]
    numbers = re.findall("[0-9]+", (counter or "").strip().split("\n")[-1])
    return int(numbers[-1]) if numbers else 1


def review_elements(root: str, secret: str, named: bool = True) -> list[dict]:
    docs = read(root, "place_docs")
    out = []
    for doc in docs.itertuples(index=False):
        if (named and doc.name is None) or doc.reviews is None:
            continue
        for pos, r in enumerate(doc.reviews):
            if r is None:
                continue
            author = (r.get("authorAttribution") or {}).get("displayName")
            text = (r.get("originalText") or {}).get("text")
            out.append(
                {
                    "google_place_id": doc.name,
                    "crawl_date": doc.crawl_date,
                    "file_id": doc.file_id,
                    "landed_at": doc.landed_at,
                    "pos": pos,
                    "author_name": author,
                    "text": text,
                    "author": review_key_text(secret, author, text),
                    "publishTime": r.get("publishTime"),
                    "lang": (r.get("originalText") or {}).get("languageCode"),
                    "rating": r.get("rating"),
                    "rel": r.get("relativePublishTimeDescription"),
                }
            )
    return out


def stored_reviews(root: str, secret: str) -> dict[tuple, dict]:
    """(place, key, publish time) -> surviving review, tombstoned keys left out."""
    erased = set(read(root, "tombstones")["key"].dropna())
    best: dict[tuple, dict] = {}
    for e in review_elements(root, secret):
        if e["author"] in erased:
            continue
        k = (e["google_place_id"], e["author"], e["publishTime"])
        rank = (e["crawl_date"], e["file_id"], e["landed_at"], -e["pos"])
        if k not in best or rank > best[k]["_rank"]:
            best[k] = dict(e, _rank=rank)
    return best


def same_float(a, b) -> bool:
    if a is None or b is None or (isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b)):
        return (a is None and b is None) or (a is not None and b is not None)
    return abs(a - b) < 1e-9
