"""Compatibility checks for restarting a job from saved state."""

import json

from pyspark.sql import SparkSession

from tidelog.storage.folders import Folder

_FILE = "settings.json"

# Increment whenever the storage layout changes, so that jobs can't resume from incompatible state.
_LAYOUT_VERSION = 2


def save_or_validate_settings(
    spark: SparkSession, path: str, **settings: str | int | None
) -> None:
    """Save the settings that a job's state depends on, or validate them against the saved ones."""
    settings = {**settings, "layout": _LAYOUT_VERSION}
    folder = Folder(spark, f"{path}/settings")
    if not folder.exists():
        with folder.draft() as staging:
            staging.write_text(_FILE, json.dumps(settings))
    elif (saved := json.loads(folder.read_text(_FILE))) != settings:
        raise ValueError(
            f"{path} was started with {saved} and can't continue with {settings}"
        )
