"""Declared schemas of the raw inputs and of the curated tables.

Schemas are fixed and declared, never inferred. The raw zone may hold more fields than
declared; readers select the declared, all-nullable subset.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The thirteen three-valued amenity flags of a place document, in table column order.
FLAG_COLUMNS = [
    "allowsDogs",
    "delivery",
    "goodForChildren",
    "goodForGroups",
    "goodForWatchingSports",
    "outdoorSeating",
    "reservable",
    "restroom",
    "servesVegetarianFood",
    "servesBrunch",
    "servesBreakfast",
    "servesDinner",
    "servesLunch",
]

# Source names used in the raw zone folder layout.
SOURCE_DOCUMENTS = "API_google"
SOURCE_LISTINGS = "page_jaune"

_TIME_POINT = T.StructType(
    [
        T.StructField("day", T.LongType()),
        T.StructField("hour", T.LongType()),
        T.StructField("minute", T.LongType()),
    ]
)

REVIEW_ELEMENT = T.StructType(
    [
        T.StructField(
            "originalText",
            T.StructType([T.StructField("languageCode", T.StringType()), T.StructField("text", T.StringType())]),
        ),
        T.StructField("publishTime", T.StringType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("relativePublishTimeDescription", T.StringType()),
        T.StructField("authorAttribution", T.StructType([T.StructField("displayName", T.StringType())])),
    ]
)

PERIOD_ELEMENT = T.StructType([T.StructField("open", _TIME_POINT), T.StructField("close", _TIME_POINT)])

_PRICE = T.StructType([T.StructField("units", T.StringType())])

# Declared fields of a places-API document.
DOCUMENT_FIELDS = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("internationalPhoneNumber", T.StringType()),
        T.StructField("formattedAddress", T.StringType()),
        T.StructField("websiteUri", T.StringType()),
        T.StructField(
            "location",
            T.StructType([T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType())]),
        ),
        T.StructField("rating", T.DoubleType()),
        T.StructField("priceLevel", T.StringType()),
        T.StructField(
            "priceRange", T.StructType([T.StructField("startPrice", _PRICE), T.StructField("endPrice", _PRICE)])
        ),
        T.StructField("editorialSummary", T.StructType([T.StructField("text", T.StringType())])),
        T.StructField("displayName", T.StructType([T.StructField("text", T.StringType())])),
        *[T.StructField(flag, T.BooleanType()) for flag in FLAG_COLUMNS],
        T.StructField("reviews", T.ArrayType(REVIEW_ELEMENT)),
        T.StructField("regularOpeningHours", T.StructType([T.StructField("periods", T.ArrayType(PERIOD_ELEMENT))])),
    ]
)

# Declared fields of a directory listing.
LISTING_FIELDS = T.StructType(
    [
        T.StructField("nom", T.StringType()),
        T.StructField("adresse", T.StringType()),
        T.StructField("tel", T.ArrayType(T.StringType())),
        T.StructField("description", T.StringType()),
    ]
)

# Columns every landed row carries: the landed file's key, its day folder and its write time.
LANDING_FIELDS = T.StructType(
    [
        T.StructField("file_id", T.StringType()),
        T.StructField("crawl_date", T.DateType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)

LANDED_DOCUMENT = T.StructType(LANDING_FIELDS.fields + DOCUMENT_FIELDS.fields)
LANDED_LISTING = T.StructType(LANDING_FIELDS.fields + LISTING_FIELDS.fields)

# Curated tables ------------------------------------------------------------------------------

ETAB = T.StructType(
    [
        T.StructField("id_etab", T.LongType()),
        T.StructField("nom", T.StringType()),
        T.StructField("internationalPhoneNumber", T.StringType()),
        T.StructField("adresse", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("websiteUri", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("priceLevel", T.StringType()),
        T.StructField("start_price", T.DoubleType()),
        T.StructField("end_price", T.DoubleType()),
        T.StructField("editorialSummary_text", T.StringType()),
        T.StructField("google_place_id", T.StringType()),
    ]
)

OPTIONS = T.StructType(
    [T.StructField("id_etab", T.LongType())] + [T.StructField(flag, T.BooleanType()) for flag in FLAG_COLUMNS]
)

REVIEWS = T.StructType(
    [
        T.StructField("id_review", T.LongType()),
        T.StructField("id_etab", T.LongType()),
        T.StructField("original_languageCode", T.StringType()),
        T.StructField("original_text", T.StringType()),
        T.StructField("publishTime", T.StringType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("relativePublishTimeDescription", T.StringType()),
        T.StructField("author", T.StringType()),
    ]
)

PERIOD_TIME_COLUMNS = ["open_day", "open_hour", "open_minute", "close_day", "close_hour", "close_minute"]

OPENING_PERIOD = T.StructType(
    [T.StructField("id_period", T.LongType()), T.StructField("id_etab", T.LongType())]
    + [T.StructField(c, T.IntegerType()) for c in PERIOD_TIME_COLUMNS]
)

TOMBSTONE = T.StructType([T.StructField("key", T.StringType()), T.StructField("created_at", T.TimestampType())])
# The same keys as landed, with UTC times that name no zone.
LANDED_TOMBSTONE = T.StructType([T.StructField("key", T.StringType()), T.StructField("created_at", T.TimestampNTZType())])

# The five stored tables, in creation order (parents before children).
STORED_TABLES = {
    "etab": ETAB,
    "options": OPTIONS,
    "reviews": REVIEWS,
    "opening_period": OPENING_PERIOD,
    "tombstone": TOMBSTONE,
}

# Character-length limits of the stored columns.
LENGTH_LIMITS = {
    "etab": {"nom": 255, "google_place_id": 255, "internationalPhoneNumber": 30, "priceLevel": 30},
    "reviews": {
        "original_languageCode": 10,
        "publishTime": 50,
        "relativePublishTimeDescription": 100,
        "author": 255,
    },
}

# Natural keys that detect rows already stored.
REVIEW_KEY_COLUMNS = ["id_etab", "author", "publishTime"]
PERIOD_KEY_COLUMNS = ["id_etab"] + PERIOD_TIME_COLUMNS
