"""Job settings read from the session."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

SECRET_CONF = "spark.placeyard.reviewKeySecret"
SECRET_ENV = "PLACEYARD_REVIEW_KEY_SECRET"
NEXT_SECRET_CONF = "spark.placeyard.nextReviewKeySecret"
NEXT_SECRET_ENV = "PLACEYARD_NEXT_REVIEW_KEY_SECRET"


def review_key_secret(spark: SparkSession, secret: str | None = None) -> str:
    """The HMAC secret for review keys: argument, then session setting, then environment."""
    return _secret(spark, secret, SECRET_CONF, SECRET_ENV)


def next_key_secret(spark: SparkSession, secret: str | None = None) -> str:
    """The secret that review keys move to, found likewise."""
    return _secret(spark, secret, NEXT_SECRET_CONF, NEXT_SECRET_ENV)


def _secret(spark: SparkSession, given: str | None, setting: str, variable: str) -> str:
    value = given or spark.conf.get(setting, None) or os.environ.get(variable)
    if not value:
        raise ValueError(f"review keys need a secret: set {setting} or {variable}")
    return value
