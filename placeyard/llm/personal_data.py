"""Personal data in plain and in disguised form, located in the text as it was written.

Plain identifiers are found by pattern. Then the text is normalised: look-alike letters become
Latin ones, spelled digits become digits, "at" and "dot" disguises become @ and full stops.
Every normalised character remembers which source characters it stands for, so an identifier
found there maps back to its source span.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

KINDS = ("email", "ip", "card", "phone")

_MAILBOX = r"[A-Za-z0-9._%+-]"
_ADDRESS = re.compile(_MAILBOX + r"++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# Where a run of mailbox characters begins: other starts within it can't do better, and trying them takes quadratic time.
_ADDRESS_START = re.compile(rf"(?<!{_MAILBOX})" + _ADDRESS.pattern)
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_DIGIT_GROUPS = re.compile(r"[0-9]++(?:[ -][0-9]++)*+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Cyrillic and Greek letters that look like Latin ones, and the letters they look like.
LOOKALIKES = dict(zip("АВЕКМНОРСТУХасеорухіјѕԁΑΒΕΖΗΙΚΜΝΟΡΤΥΧο", "ABEKMHOPCTYXaceopyxijsdABEZHIKMNOPTYXo"))
# Words for the digits 0 to 9 in English, French, German and Spanish.
DIGIT_WORDS = (
    "zero one two three four five six seven eight nine",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGIT_OF = {word: str(i) for words in DIGIT_WORDS for i, word in enumerate(words.split())}
_ANY_DIGIT_WORD = "(?:" + "|".join(sorted(_DIGIT_OF, key=len, reverse=True)) + ")"
# Seven spelled digits in a row are no ordinary prose.
_SPELLED = re.compile(rf"(?i)\b(?:plus[ -])?{_ANY_DIGIT_WORD}(?:[ -]{_ANY_DIGIT_WORD}){{6,}}\b")
_SPELLED_DIGIT = re.compile(r"(?i)plus|" + _ANY_DIGIT_WORD)
_LOOKALIKE = re.compile("[" + "".join(LOOKALIKES) + "！-～]")
_DOT = r"(?: ?[\[({] ?(?:dot|\.) ?[\])}] ?| dot )"
_LABEL = r"[A-Za-z0-9-]{1,63}"
_NAME = rf"{_MAILBOX}{{1,64}}"
# name at host dot tld: "at" in brackets, or a disguised dot after a bare "at", or one in the name before a plain address.
_DISGUISED = re.compile(
    rf"(?i)(?<!{_MAILBOX})(?:{_NAME}(?:{_DOT}{_NAME})*(?:"
    rf" ?[\[({{] ?(?:at|@) ?[\])}}] ?{_LABEL}(?:(?:{_DOT}|\.){_LABEL})+"
    rf"|(?: at |@){_LABEL}(?:\.{_LABEL})*(?:{_DOT}{_LABEL}(?:\.{_LABEL})*)+)"
    rf"|{_NAME}(?:{_DOT}{_NAME})+@{_LABEL}(?:\.{_LABEL})+)"
)
# Four groups of digits with a disguised dot among those between them.
_DISGUISED_IP = re.compile(
    rf"(?i)(?<![0-9])(?=[0-9.]+(?: ?[\[({{]| dot ))[0-9]{{1,3}}(?:(?:{_DOT}|\.)[0-9]{{1,3}}){{3}}(?![0-9])"
)
_DISGUISE = re.compile(rf"(?i) ?[\[({{] ?(?:at|@) ?[\])}}] ?| at |{_DOT}")

Span = tuple[int, int, str]


def plain_spans(text: str) -> list[Span]:
    """(start, end, kind) of identifiers written plainly, by start, then kind as in ``KINDS``."""
    found: list[Span] = []
    if "@" in text:
        match = _ADDRESS_START.search(text)
        while match:
            found.append((*match.span(), "email"))
            match = _ADDRESS.match(text, match.end()) or _ADDRESS_START.search(text, match.end())
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            found.append((*match.span(), "ip"))
    for match in _DIGIT_GROUPS.finditer(text):
        if _is_card(re.sub("[ -]", "", match[0])):
            found.append((*match.span(), "card"))
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 9 <= len(re.sub("[^0-9]", "", match[0])) <= 15:
                found.append((*match.span(), "phone"))
    return sorted(found, key=_place)


def _place(span: Span) -> tuple[int, int, int]:
    return span[0], KINDS.index(span[2]), span[1]


def _is_card(digits: str) -> bool:
    """12 to 19 digits that pass the Luhn check."""
    if not 12 <= len(digits) <= 19:
        return False
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(int(d) for d in digits[::-2])) % 10 == 0


def normalised(text: str) -> tuple[str, list[int], list[int]] | None:
    """The text without disguises, and where each of its characters starts and ends in the source.

    None when nothing is disguised. Each step rewrites the text by one pattern.
    """
    result, starts, ends = text, None, None
    for pattern, rewrite in ((_LOOKALIKE, _latin), (_SPELLED, _digits), (_DISGUISED, _undisguised), (_DISGUISED_IP, _undisguised)):
        pieces, at, begin, finish = [], 0, [], []
        for match in pattern.finditer(result):
            if starts is None:
                starts, ends = list(range(len(text))), list(range(1, len(text) + 1))
            pieces.append(result[at : match.start()])
            begin += starts[at : match.start()]
            finish += ends[at : match.start()]
            for written, low, high in rewrite(match):
                pieces.append(written)
                begin += starts[low : low + 1] * len(written) if high - low != len(written) else starts[low:high]
                finish += ends[high - 1 : high] * len(written) if high - low != len(written) else ends[low:high]
            at = match.end()
        if at:
            result = "".join(pieces) + result[at:]
            starts, ends = begin + starts[at:], finish + ends[at:]
    return None if starts is None else (result, starts, ends)


# Each of these yields (new text, start, end of what it stands for) for the parts of a match.


def _latin(match: re.Match) -> Iterator[tuple[str, int, int]]:
    yield LOOKALIKES.get(match[0]) or unicodedata.normalize("NFKC", match[0]), *match.span()


def _digits(match: re.Match) -> Iterator[tuple[str, int, int]]:
    for word in _SPELLED_DIGIT.finditer(match.string, *match.span()):
        yield _DIGIT_OF.get(word[0].lower(), "+"), *word.span()


def _undisguised(match: re.Match) -> Iterator[tuple[str, int, int]]:
    at = match.start()
    for mark in _DISGUISE.finditer(match.string, *match.span()):
        if mark.start() > at:
            yield match.string[at : mark.start()], at, mark.start()
        yield "@" if re.search("at|@", mark[0], re.I) else ".", *mark.span()
        at = mark.end()
    if match.end() > at:
        yield match.string[at : match.end()], at, match.end()


def all_spans(text: str) -> tuple[list[Span], list[Span]]:
    """(plain spans, all spans): those found only without disguises join the plain ones.

    One that overlaps plain spans is left out, unless it is the whole of which a plain span of its kind is a part;
    then both are given.
    """
    plain = plain_spans(text)
    clear = normalised(text)
    if clear is None:
        return plain, plain
    result, starts, ends = clear
    taken = sorted(plain)
    added, at = [], 0
    for start, end, kind in plain_spans(result):
        start, end = starts[start], ends[end - 1]
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if at == len(taken) or taken[at][0] >= end:
            added.append((start, end, kind))
        elif taken[at][2] == kind and start <= taken[at][0] and taken[at][1] <= end and (start, end) != taken[at][:2]:
            if at + 1 == len(taken) or taken[at + 1][0] >= end:
                added.append((start, end, kind))
    return plain, sorted(plain + added, key=_place)


def written(spans: list[Span]) -> str:
    """kind:start:end of each span, joined by commas."""
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def redacted(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in angle brackets; overlapping spans are replaced as one."""
    pieces, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            pieces += [text[at:start], f"<{kind.upper()}>"]
        at = max(at, end)
    return "".join(pieces) + text[at:]


_COUNTS = [f"n_{kind}" for kind in KINDS]
_REPORT = T.StructType(
    [T.StructField(name, T.LongType()) for name in _COUNTS]
    + [T.StructField(name, T.StringType()) for name in ("base_sha256", "spans")]
)


@pandas_udf(_REPORT)
def _report(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        plain, spans = all_spans(text or "")
        kinds = [kind for _, _, kind in plain]
        rows.append((*map(kinds.count, KINDS), hashlib.sha256(written(plain).encode()).hexdigest(), written(spans)))
    return pd.DataFrame(rows, columns=_REPORT.names)


@pandas_udf(T.StringType())
def _redact(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: None if text is None else redacted(text, all_spans(text)[1]))


def personal_data(docs: DataFrame) -> DataFrame:
    """doc_id and what each text holds: counts of plain identifiers, the SHA-256 of their spans, and all spans.

    Spans count characters (code points), end exclusive. A null text counts as empty. Each
    row of ``docs`` gives a row.
    """
    return docs.select("doc_id", _report("text").alias("found")).select("doc_id", "found.*")


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every identifier replaced by its kind; ``n_chars`` follows where there is one. Null stays null."""
    clean = docs.withColumn("text", _redact("text"))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast(docs.schema["n_chars"].dataType))
    return clean.select(docs.columns)
