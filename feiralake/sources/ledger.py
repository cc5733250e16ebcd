"""Persistent job progress, used to resume a job after a restart."""

from dataclasses import dataclass
from urllib.parse import quote, unquote

from feiralake.sources.folders import Folder

_STARTED_SUFFIX = ".started.json"
_FINISHED_SUFFIX = ".finished.json"


@dataclass(frozen=True)
class Ledger:
    """Track the steps of a job with start and finish markers.

    Each marker is a small write-once file, so steps can run concurrently.
    """

    folder: Folder

    def start(self, step: str, **metadata: object) -> dict:
        """Mark `step` as started and return the metadata recorded by its first attempt."""
        return self._note_once(step, _STARTED_SUFFIX, metadata)

    def finish(self, step: str, **metadata: object) -> None:
        self._note_once(step, _FINISHED_SUFFIX, metadata)

    def is_finished(self, step: str) -> bool:
        return self.folder.holds(_marker_file_name(step, _FINISHED_SUFFIX))

    def outcome(self, step: str) -> dict:
        """Return the metadata recorded when `step` finished."""
        return self.folder.read_note(_marker_file_name(step, _FINISHED_SUFFIX))

    def finished(self) -> list[str]:
        return sorted(self._steps(_FINISHED_SUFFIX))

    def unfinished(self) -> list[str]:
        """Return the steps that are running or were interrupted."""
        return sorted(self._steps(_STARTED_SUFFIX) - self._steps(_FINISHED_SUFFIX))

    def _steps(self, suffix: str) -> set[str]:
        marker_names = (name for name in self.folder.names() if name.endswith(suffix))
        return {unquote(name.removesuffix(suffix)) for name in marker_names}

    def _note_once(self, step: str, suffix: str, metadata: dict) -> dict:
        marker_name = _marker_file_name(step, suffix)
        if self.folder.holds(marker_name):
            return self.folder.read_note(marker_name)
        self.folder.write_note(marker_name, metadata)
        return metadata


def _marker_file_name(step: str, suffix: str) -> str:
    return quote(step, safe="") + suffix
