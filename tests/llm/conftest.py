from __future__ import annotations

import pytest


@pytest.fixture
def settings_for_test(spark):
    """Override Spark settings for one test. Teardown unsets them without restoring prior values."""
    overrides = {}

    def apply_overrides(settings: dict[str, str]) -> None:
        overrides.update(settings)
        for name, value in settings.items():
            spark.conf.set(name, value)

    yield apply_overrides
    for name in overrides:
        spark.conf.unset(name)
