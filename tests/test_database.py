"""Tests for SQL database support, using the Derby database embedded in the Spark process."""

from __future__ import annotations

import pytest

from sharesift.operators.frames import SchemaError, nullify_non_finite
from sharesift.schemas import HISTORY, SCREEN_HISTORY, STATEMENTS, UNIVERSE
from sharesift.settings import DatabaseConfig


def test_config_repr_hides_credentials():
    # This is a dummy password.
    assert "opensesame" not in repr(
        DatabaseConfig("jdbc:x", {"password": "opensesame"})
    )
