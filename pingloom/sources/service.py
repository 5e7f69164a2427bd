"""Download measurement service URLs to shared storage. Runs inside Spark tasks."""

import http.client
import json
import sys
import time
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import BinaryIO, NamedTuple

from pyspark import cloudpickle

from pingloom.task_files import resolve_uri, whole_file

DOWNLOADED = "downloaded"
PRESENT = "present"
FAILED = "failed"

# Serialize this module with the task closure so it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class DownloadResult(NamedTuple):
    """Outcome of a single download."""

    status: str
    attempts: int
    size_bytes: int | None
    error: str | None


class _RetryableResponseError(Exception):
    """A service failure, as opposed to a storage failure, that a retry may resolve."""


@dataclass(frozen=True)
class Downloader:
    """Fetches URLs with ``open_url``, which callers can override to add authentication.

    Responses are JSON Lines or, if ``one_document`` is set, a single small JSON value that may span multiple lines.
    """

    open_url: Callable[[str], BinaryIO] = partial(urllib.request.urlopen, timeout=300)
    attempts: int = 3
    pause_s: float = 2.0
    one_document: bool = False

    def download(self, url: str, destination: str | None) -> DownloadResult:
        """Download ``url`` to the ``destination`` URI, skipping it if the file already exists.

        The write is atomic: the response is streamed to a hidden temporary file and renamed on completion,
        so a killed or retried task never leaves a partial file at the destination.
        """
        if destination is None:
            return DownloadResult(FAILED, 0, None, "No usable destination")
        filesystem, path = resolve_uri(destination)
        file_info = filesystem.get_file_info(path)
        if file_info.is_file:
            return DownloadResult(PRESENT, 0, file_info.size, None)
        last_error = None
        for attempt in range(1, self.attempts + 1):
            time.sleep(self.pause_s * (attempt - 1))
            try:
                with whole_file(filesystem, path) as sink:
                    self._copy(url, sink)
            except _RetryableResponseError as error:
                last_error = str(error)
            else:
                return DownloadResult(
                    DOWNLOADED, attempt, filesystem.get_file_info(path).size, None
                )
        return DownloadResult(FAILED, self.attempts, None, last_error)

    def _copy(self, url: str, sink: BinaryIO) -> None:
        """Copy the response to ``sink``, validating that it is not truncated and ends with complete JSON."""
        last_chunk = b"" if self.one_document else b"{}"
        try:
            with self.open_url(url) as response:
                for chunk in [response.read()] if self.one_document else response:
                    sink.write(chunk)
                    last_chunk = chunk if chunk.strip() else last_chunk
                content_length = getattr(response, "headers", {}).get("Content-Length")
            if content_length is not None and int(content_length) != sink.tell():
                raise _RetryableResponseError(
                    f"Got {sink.tell()} of {content_length} bytes"
                )
            json.loads(last_chunk)
        except (OSError, http.client.HTTPException, ValueError) as error:
            raise _RetryableResponseError(f"{type(error).__name__}: {error}") from error
