"""Secret scan: keys, tokens and passwords left in texts, told from their many look-alikes.

Any long run of letters and digits may be a secret, and most are not: checksums, addresses,
order numbers, compound words. A random forest trained on labelled findings sorts them by the
candidate's length, the changes of kind between its characters, how much of it common words
cover, the path it stands in and the words beside it. Everything runs on built-in functions
and Spark's own forest.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A candidate: 12 characters or more with a digit among them, or any 4 that a secret's name stands directly before.
_RUN = r"[A-Za-z0-9+/_-]{12,}={0,2}"
_LONG = rf"(?=[A-Za-z+/_-]{{0,200}}[0-9]){_RUN}"
_NAME = r"(?:passw(?:or)?d|passwd|pwd|secret|token|api[_-]?key|credentials?|private[_-]?key|access[_-]?key)"
# Stands for a name in the words before.
_NAMED = "\x01"
_VALUE = r"[^\s\x01\"'`,;&<>(){}\[\]]{3,}[^\s\x01\"'`,;&<>(){}\[\].:!?]"
CANDIDATE = rf"(?<=(?i:{_NAME})[\"']{{0,2}}[:=][\"']{{0,2}}|\x01[\"']{{0,2}}){_VALUE}|{_LONG}"
_NAME_BEFORE = rf"(?i){_NAME}[\"']{{0,2}} ?[:=]$"
_WORTH_READING = rf"{_LONG}|(?i:{_NAME})[\"']{{0,2}}\s*[:=]"
# Words of everyday text in English, French, German and Spanish whose letters make a candidate less random.
DICTIONARY = (
    "the and for that with this from have are was not you all can has been page file name index image "
    "les des une que pour dans est sur pas der die das und ist nicht mit ein von los las del por con para"
).split()
_WORDS = "(?i)" + "|".join(DICTIONARY)
NAMED_SECRET = r"(?i)passw|pwd|secret|token|api.?key|credential|auth|private"
NAMED_OTHER = r"(?i)commit|revision|sha|md5|checksum|digest|uuid|order|invoice|tracking|version|isbn|build"
ISSUER = r"^(AKIA|ASIA|ghp_|gho_|sk_live_|sk-|xox[bp]-|AIza)"
TREES, DEPTH, SEED = 40, 8, 7


def candidates(texts: DataFrame) -> DataFrame:
    """A row per candidate: the columns of ``texts`` but text, ``at_word`` (from 0), ``value`` and what surrounds it.

    A word, that is a run without spaces, gives all its candidates, each with what stands
    between it and the one before. Null and empty texts give none.
    """
    words = texts.where(F.col("text").rlike(_WORTH_READING)).withColumn("_words", F.split("text", r"[\x20\x09-\x0D]+")).drop("text")
    # explode_outer, as explode makes Spark split the text once more to filter on the number of words.
    found = words.select("*", F.posexplode_outer("_words").alias("at_word", "word"))
    around = [F.get("_words", F.col("at_word") + step) for step in (-2, -1, 1)]
    named = F.coalesce(around[1].rlike("[:=]$") & F.concat_ws(" ", *around[:2]).rlike(_NAME_BEFORE), F.lit(False))
    found = found.withColumn("_read", F.when(named, F.concat(F.lit(_NAMED), "word")).otherwise(F.col("word")))
    found = found.where(F.col("_read").rlike(CANDIDATE)).select(
        "*", F.concat_ws(" ", *around[:2]).alias("_before"), F.coalesce(around[2], F.lit("")).alias("_after"),
        F.regexp_extract_all("_read", F.lit(CANDIDATE), F.lit(0)).alias("_values"), F.split("_read", CANDIDATE).alias("_between"),
    )
    each = found.select("*", F.posexplode_outer("_values").alias("_at", "value"))
    between = F.get("_between", F.col("_at"))
    # A run may end in the name of the value after it.
    own = F.when(between.rlike("[A-Za-z]"), between).otherwise(F.concat(F.get("_values", F.col("_at") - 1), between))
    first, last = F.col("_at") == 0, F.col("_at") == F.size("_values") - 1
    return each.select(
        *(c for c in texts.columns if c != "text"), "at_word", "word", "value",
        F.when(first, F.concat_ws(" ", "_before", F.translate(between, _NAMED, ""))).otherwise(own).alias("before"),
        F.when(last, F.col("_after")).otherwise("").alias("after"),
    )


def _features() -> dict[str, Column]:
    value = F.col("value")
    length = F.length(value)
    share = lambda pattern: F.regexp_count(value, F.lit(pattern)) / length
    return {
        "length": length.cast("double"),
        "digits": share("[0-9]"),
        "digit_changes": share("(?<=[0-9])[A-Za-z]|(?<=[A-Za-z])[0-9]"),
        "case_changes": share("(?<=[a-z])[A-Z]|(?<=[A-Z])[a-z]"),
        "beyond_hex": share("[G-Zg-z]"),
        "distinct": F.size(F.array_distinct(F.split(value, ""))) / length,
        "covered": 1 - F.length(F.regexp_replace(value, _WORDS, "")) / length,
        "path": (F.regexp_count("word", F.lit("/")) + 3 * F.col("word").contains("://").cast("int")).cast("double"),
        "named_secret": F.col("before").rlike(NAMED_SECRET).cast("double"),
        "named_other": F.concat_ws(" ", "before", "after").rlike(NAMED_OTHER).cast("double"),
        "issuer": value.rlike(ISSUER).cast("double"),
    }


def _described(found: DataFrame) -> DataFrame:
    features = _features()
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(found.withColumns(features))


def train(findings: DataFrame) -> RandomForestClassificationModel:
    """A forest from labelled findings: ``text``, a passage with one candidate, and ``is_secret`` (0 or 1)."""
    rows = _described(candidates(findings.select("text", F.col("is_secret").cast("double").alias("label"))))
    return RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SEED).fit(rows.select("features", "label"))


def secrets(docs: DataFrame, forest: RandomForestClassificationModel) -> DataFrame:
    """(doc_id, at_word, n_chars, fingerprint, score) of every candidate that the forest takes for a secret.

    The secret itself is not repeated: ``fingerprint`` is its SHA-256. ``score`` is the
    forest's vote, above 0.5. Repeated rows give repeated findings.
    """
    judged = forest.transform(_described(candidates(docs.select("doc_id", "text")))).where("prediction = 1")
    score = F.get(vector_to_array("probability"), F.lit(1))
    return judged.select(
        "doc_id", "at_word", F.length("value").alias("n_chars"), F.sha2("value", 256).alias("fingerprint"), score.alias("score")
    )
