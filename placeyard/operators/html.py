"""Texts of listing cards and page counters in saved directory result pages.

Spark has no HTML parser, so Python's own reads each page where it is scanned and returns only
the texts found; picking the latest fetch, cleaning and counting are Spark's work on those.

A card is an ``li`` of class ``bi`` inside the first ``section`` with id ``listResults``. A
field is the text of all descendants of the first element that stands for it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame

from placeyard.functions.shipping import ship_by_value

ship_by_value(__name__)

_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_CARD = "position int, nom string, adresse string, tel array<string>, description string"
PAGE_TEXTS = f"area int, activity string, page int, fetched_at timestamp_ntz, cards array<struct<{_CARD}>>, counter string"


class _Open(NamedTuple):
    """An open element: whether it lies among the results, and the cards around it, each with
    whether the card's phones are around it too. ``collected`` counts the texts open before it."""

    tag: str
    results: bool
    cards: tuple[tuple[dict, bool], ...]
    collected: int


class _PageTexts(HTMLParser):
    """Collects the texts of cards' fields and of the counter while reading; other texts are passed over."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [_Open("", False, (), 0)]
        self.tags = Counter()
        self.texts: list[list[str]] = []
        self.cards: list[dict] = []
        self.counter: list[str] | None = None
        self.listed = False

    def handle_starttag(self, tag: str, attrs: list) -> None:
        named, (_, results, cards, _) = dict(attrs), self.open[-1]
        classes, collected, pieces = set((named.get("class") or "").split()), len(self.texts), None
        if tag == "section" and named.get("id") == "listResults" and not self.listed:
            self.listed = results = True
        elif tag == "span" and named.get("id") == "SEL-compteur" and self.counter is None:
            pieces = self.counter = []
        elif tag == "li" and "bi" in classes and results:
            self.cards.append({"tel": []})
            cards += ((self.cards[-1], False),)
        else:
            pieces = self._field(tag, classes, cards)
        if tag in _VOID:
            return
        if "number-contact" in classes:
            cards = tuple((card, True) for card, _ in cards)
        self.open.append(_Open(tag, results, cards, collected))
        self.tags[tag] += 1
        if pieces is not None:
            self.texts.append(pieces)

    def _field(self, tag: str, classes: set, cards: tuple) -> list[str] | None:
        """The text pieces of a field that begins here, shared by all cards it is the first such field of."""
        pieces, used = [], False
        for card, in_phones in cards:
            if tag == "span" and in_phones:
                card["tel"].append(pieces)
                used = True
            for field, marked in (("nom", tag == "h3"), ("adresse", "bi-address" in classes), ("description", "bi-description" in classes)):
                if marked and field not in card:
                    card[field], used = pieces, True
        return pieces if used else None

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        while self.tags[tag]:
            closed = self.open.pop()
            del self.texts[closed.collected :]
            self.tags[closed.tag] -= 1
            if closed.tag == tag:
                return

    def handle_data(self, data: str) -> None:
        for pieces in self.texts:
            pieces.append(data)


def page_texts(html: str | None) -> tuple[list[dict], str | None]:
    """(cards, counter text) of one page. A page that can't be parsed has no cards and no counter."""
    page = _PageTexts()
    try:
        page.feed(html or "")
        page.close()
    except AssertionError:  # what html.parser raises for malformed declarations
        return [], None
    text = lambda pieces: None if pieces is None else "".join(pieces)
    cards = [
        {"position": i, "tel": [text(phone) for phone in card["tel"]]}
        | {field: text(card.get(field)) for field in ("nom", "adresse", "description")}
        for i, card in enumerate(page.cards, start=1)
    ]
    return cards, text(page.counter)


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Each page (area, activity, page, fetched_at, html) with the texts of its cards and counter instead of its html."""

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [page_texts(html) for html in batch["html"]]
            yield batch.drop(columns="html").assign(cards=[cards for cards, _ in found], counter=[text for _, text in found])

    return pages.select("area", "activity", "page", "fetched_at", "html").mapInPandas(parse, PAGE_TEXTS)
