"""Test that the library never overrides explicitly set SparkSession configuration."""

from __future__ import annotations

import pytest

from accountwire.session import ALLOW_DUPLICATE_KEYS_CONF
from accountwire.sources.events import parse_messages
from tests.support import create_df, session_settings


def test_conflicting_conf_raises_and_is_not_overridden(spark):
    messages_df = create_df(spark, [("{}",)], "msg_value string")
    with session_settings(spark, {ALLOW_DUPLICATE_KEYS_CONF: "false"}):
        with pytest.raises(ValueError, match="allowDuplicateKeys=true"):
            parse_messages(messages_df)
        assert spark.conf.get(ALLOW_DUPLICATE_KEYS_CONF) == "false"


def test_conf_is_set_and_logged_only_when_unset(spark, caplog):
    messages_df = create_df(spark, [("{}",)], "msg_value string")
    parse_messages(messages_df)
    assert ALLOW_DUPLICATE_KEYS_CONF not in caplog.text
    spark.conf.unset(ALLOW_DUPLICATE_KEYS_CONF)
    parse_messages(messages_df)
    assert (
        spark.conf.get(ALLOW_DUPLICATE_KEYS_CONF) == "true"
        and ALLOW_DUPLICATE_KEYS_CONF in caplog.text
    )
