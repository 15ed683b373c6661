"""SparkSession creation for the CLI, and config checks for caller-provided sessions."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from typing import Any

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

DEFAULTS = {
    ALLOW_DUPLICATE_KEYS_CONF: "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording a Python call site for every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, Any] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults, overridden by ``settings``."""
    options = {**DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


def require_setting(spark: SparkSession, conf_key: str) -> None:
    """Ensure that a config required for correct results has its value from ``DEFAULTS``.

    Sessions from :func:`build_session` already have it. On other sessions it is applied only if
    unset. A conflicting value raises ``ValueError`` and is never overridden.
    """
    expected = DEFAULTS[conf_key]
    actual = spark.conf.get(conf_key, None)
    if actual is None:
        log.warning("Setting %s to %s for the rest of the session.", conf_key, expected)
        spark.conf.set(conf_key, expected)
    elif actual.lower() != expected:
        raise ValueError(
            f"This job needs a session with {conf_key}={expected}, not {actual}."
        )
