"""Versioned output storage and completion tracking for the four pipeline stages."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from enum import Enum

from pyspark.sql import SparkSession

from orbitherm.sources.storage import Version, VersionedFolder

_SETTINGS = "_SETTINGS"


class Stage(Enum):
    """Pipeline stages, in execution order."""

    INGESTION = 0
    PREPROCESSING = 1
    TRAINING = 2
    TESTING = 3

    @property
    def previous(self) -> "Stage | None":
        return Stage(self.value - 1) if self.value else None


class StageNotCompleteError(RuntimeError):
    """Raised when a stage's output is requested before the stage is marked complete."""


class Workspace:
    """A folder with one subfolder per stage, where each attempt writes a new version.

    Each version is labelled with the upstream version it read, so rerunning a stage invalidates
    all downstream stages without deleting anything. A version also records its settings, and is
    reused only by a job with matching settings.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def is_complete(self, stage: Stage, **settings) -> bool:
        """Return whether the last attempt completed with the current input and these settings."""
        version = self._current(stage)
        return version is not None and _matches_settings(version, settings)

    def output(self, stage: Stage) -> Version:
        """Return the latest completed version, which stays readable while a new one is written."""
        version = next(self._folder(stage).completed(), None)
        if version is None:
            raise self._not_complete(stage)
        return version

    def unfinished(self, stage: Stage, **settings) -> Version | None:
        """Return the last attempt if it is incomplete and its input and settings still match."""
        attempt = self._last_attempt(stage)
        is_resumable = (
            attempt
            and not attempt.is_complete()
            and _matches_settings(attempt, settings)
        )
        return attempt if is_resumable else None

    def begin(self, stage: Stage, **settings) -> Version:
        """Start a new version of the stage. Raises if the upstream stage is not complete."""
        label = self._label(stage)
        if label is None:
            raise self._not_complete(stage.previous)
        version = self._folder(stage).begin(label)
        version.write_text(_SETTINGS, json.dumps(settings))
        return version

    @contextmanager
    def attempt(self, stage: Stage, **settings) -> Iterator[Version]:
        """Yield a new version, then write its completion marker if the block succeeds."""
        version = self.begin(stage, **settings)
        yield version
        version.mark_complete()

    def _current(self, stage: Stage) -> Version | None:
        attempt = self._last_attempt(stage)
        return attempt if attempt and attempt.is_complete() else None

    def _last_attempt(self, stage: Stage) -> Version | None:
        attempts = self._folder(stage).attempts()
        return (
            attempts[0]
            if attempts and attempts[0].label == self._label(stage)
            else None
        )

    def _label(self, stage: Stage) -> str | None:
        if stage.previous is None:
            return "delivery"
        upstream_version = self._current(stage.previous)
        return upstream_version and f"from-{upstream_version.number}"

    def _folder(self, stage: Stage) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.path}/{stage.name.lower()}")

    def _not_complete(self, stage: Stage) -> StageNotCompleteError:
        return StageNotCompleteError(
            f"{stage.name.capitalize()} is not complete in {self.path}"
        )


def read_settings(version: Version) -> dict:
    """Read the settings recorded when the version was created."""
    return (
        json.loads(version.read_text(_SETTINGS) or "{}")
        if version.has(_SETTINGS)
        else {}
    )


def _matches_settings(version: Version, settings: dict) -> bool:
    saved_settings = read_settings(version)
    return all(
        json.dumps(saved_settings.get(name)) == json.dumps(settings[name])
        for name in settings
    )
