"""Database connection settings come from the session; a missing URL fails clearly."""

from __future__ import annotations

import pytest

from salesmart.sources.jdbc import JdbcTarget


def test_missing_url_is_reported(spark):
    spark.conf.unset("salesmart.jdbc.url")
    with pytest.raises(ValueError, match="salesmart.jdbc.url"):
        JdbcTarget.from_session(spark)


def test_settings_become_driver_properties(spark):
    # Made-up connection details for the test; nothing connects.
    spark.conf.set("salesmart.jdbc.url", "jdbc:postgresql://db.example/sales")
    spark.conf.set("salesmart.jdbc.user", "loader")
    spark.conf.set("salesmart.jdbc.maxConnections", "4")
    try:
        target = JdbcTarget.from_session(spark)
    finally:
        for key in ("url", "user", "maxConnections"):
            spark.conf.unset(f"salesmart.jdbc.{key}")
    assert target.url == "jdbc:postgresql://db.example/sales"
    assert target.properties == {"user": "loader"}
    assert target.max_connections == 4
