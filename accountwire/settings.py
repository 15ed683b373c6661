"""Per-environment settings: input source, output topic and Spark configuration."""

from __future__ import annotations

import os
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Any

from accountwire.functions.times import UTC, DateTimePatterns
from accountwire.layout import CONTRACT_ENVELOPE
from accountwire.operators.envelope import Envelope
from accountwire.sinks.topics import Credentials, FolderTopic, KafkaTopic, Topic

API_KEY_ENV_VAR = "KAFKA_API_KEY"
API_SECRET_ENV_VAR = "KAFKA_API_SECRET"

_ALLOWED_SETTINGS = {
    "database",
    "buckets",
    "csv_root",
    "csv_forms",
    "zone",
    "event_type",
    "topic",
    "spark",
}


class SettingsError(ValueError):
    """Raised when an environment's settings are missing or invalid."""


@dataclass(frozen=True)
class Environment:
    """A deployment environment. Input comes from ``database`` if set, otherwise ``csv_root``.

    ``buckets`` is the bucket count for tables that a load creates in the database.
    """

    name: str
    topic: Topic
    database: str = ""
    csv_root: str = ""
    zone: str = UTC
    event_type: str = CONTRACT_ENVELOPE.event_type
    spark: Mapping[str, Any] = field(default_factory=dict)
    csv_forms: DateTimePatterns = DateTimePatterns()
    buckets: int = 8

    def __post_init__(self) -> None:
        if not self.database and not self.csv_root:
            raise SettingsError(
                f"Environment {self.name} names neither a database nor a csv_root."
            )

    @property
    def envelope(self) -> Envelope:
        """The contract event envelope, with this environment's event type and time zone."""
        return replace(CONTRACT_ENVELOPE, event_type=self.event_type, zone=self.zone)

    @classmethod
    def from_settings(
        cls,
        name: str,
        settings: Mapping[str, Any],
        secrets: Mapping[str, str] = os.environ,
    ) -> Environment:
        """Build an environment from a settings mapping. Credentials come from ``secrets``."""
        if unknown_keys := sorted(set(settings) - _ALLOWED_SETTINGS):
            raise SettingsError(
                f"Environment {name} has unknown settings: {', '.join(unknown_keys)}."
            )
        try:
            datetime_patterns = DateTimePatterns(**settings.get("csv_forms", {}))
        except (TypeError, ValueError) as error:
            raise SettingsError(
                f"Environment {name} has unusable csv_forms: {error}"
            ) from None
        topic = _build_topic(settings.get("topic", {}), secrets)
        return cls(name, **{**settings, "topic": topic, "csv_forms": datetime_patterns})


def _build_topic(settings: Mapping[str, Any], secrets: Mapping[str, str]) -> Topic:
    if "folder" in settings:
        return FolderTopic(settings["folder"])
    client_config = settings.get("client", {})
    if not settings.get("name") or not client_config.get("bootstrap.servers"):
        raise SettingsError("A topic needs a folder, or a name and bootstrap.servers.")
    credentials = None
    if client_config.get("security.protocol", "").startswith("SASL"):
        if missing := [
            name
            for name in (API_KEY_ENV_VAR, API_SECRET_ENV_VAR)
            if not secrets.get(name)
        ]:
            raise SettingsError(
                f"Set {' and '.join(missing)} to log in to the brokers."
            )
        credentials = Credentials(secrets[API_KEY_ENV_VAR], secrets[API_SECRET_ENV_VAR])
    return KafkaTopic(settings["name"], client_config, credentials)


def load_environment(
    path: str, name: str, secrets: Mapping[str, str] = os.environ
) -> Environment:
    """Load an environment by case-insensitive name from a TOML file (one table per environment)."""
    with open(path, "rb") as file:
        environments = {key.lower(): value for key, value in tomllib.load(file).items()}
    name = name.lower()
    if name not in environments:
        raise SettingsError(
            f"No environment {name!r} in {path}; it has {', '.join(environments)}."
        )
    return Environment.from_settings(name, environments[name], secrets)
