"""Clients for external search services, and the partition function that sends them batches.

This module runs on executors and imports nothing from the rest of the library, so it can be
pickled by value and shipped with the job instead of being installed there.
"""

import hashlib
import json
import time
import urllib.error
import urllib.parse
import urllib.request
import uuid
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from typing import Protocol

import pyarrow as pa
import pyarrow.fs

# HTTP status codes that indicate a transient failure.
_RETRYABLE_STATUS_CODES = {429, 502, 503, 504}


class DeliveryError(RuntimeError):
    """Raised when a service rejects documents or is still unavailable after all retries."""


class SearchService(Protocol):
    """A sink for bulk requests: NDJSON actions, each followed by its document if it has one."""

    def deliver(self, batch_id: str, payload: bytes) -> None:
        """Send one batch and block until it is durable. Implementations must be idempotent."""


@dataclass(frozen=True)
class BulkHttpService:
    """A client for a server with ``_bulk`` and ``_flush`` endpoints under ``<url>/<index>``."""

    url: str
    index: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    attempts: int = 6
    first_pause_seconds: float = 1.0
    timeout_seconds: float = 120.0

    def deliver(self, batch_id: str, payload: bytes) -> None:
        """Send and flush one batch, retrying transient failures with exponential backoff."""
        last_error = None
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.first_pause_seconds * 2 ** (attempt - 1))
            try:
                items = self._post("_bulk", payload)["items"]
                results = {
                    (op, result["status"])
                    for item in items
                    for op, result in item.items()
                }
                error_codes = {status for _, status in results - {("delete", 404)}} - {
                    200,
                    201,
                }
                if not error_codes:
                    self._post("_flush", b"")
                    return
            except urllib.error.HTTPError as error:
                error_codes = {error.code}
            except OSError as error:
                last_error = error
                continue
            last_error = f"status {sorted(error_codes)}"
            if not error_codes <= _RETRYABLE_STATUS_CODES:
                break
        raise DeliveryError(f"batch {batch_id} was not delivered: {last_error}")

    def _post(self, endpoint: str, body: bytes) -> dict:
        url = f"{self.url.rstrip('/')}/{urllib.parse.quote(self.index, safe='')}/{endpoint}"
        headers = {"Content-Type": "application/x-ndjson", **self.headers}
        request = urllib.request.Request(url, body, headers, method="POST")
        with urllib.request.urlopen(request, timeout=self.timeout_seconds) as response:
            return json.load(response)


@dataclass(frozen=True)
class DropFolderService:
    """A client for a service that ingests bulk requests as files from a shared ``folder``."""

    folder: str

    def deliver(self, batch_id: str, payload: bytes) -> None:
        """Write one batch to a hidden temporary file, then rename it to its final path."""
        fs, folder = pyarrow.fs.FileSystem.from_uri(
            urllib.parse.quote(self.folder, safe=":/@")
        )
        final_path = f"{folder}/{batch_id}.ndjson"
        if fs.get_file_info(final_path).is_file:
            return
        fs.create_dir(folder)
        temp_path = f"{folder}/.{uuid.uuid4().hex}.partial"
        with fs.open_output_stream(temp_path) as stream:
            stream.write(payload)
        fs.move(temp_path, final_path)


def deliver_partition(
    requests: Iterable[pa.RecordBatch],
    service: SearchService,
    max_documents: int,
    max_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Send ``(kind, row_key, request)`` rows in bounded batches and yield a receipt per row."""

    def send_batch(rows: list[tuple[str, str, bytes]]) -> pa.RecordBatch:
        kinds, row_keys, lines = zip(*rows)
        payload = b"".join(lines)
        batch_id = hashlib.sha256(payload).hexdigest()[:32]
        service.deliver(batch_id, payload)
        batch_ids = [batch_id] * len(rows)
        return pa.record_batch(
            {"kind": kinds, "row_key": row_keys, "batch_id": batch_ids}
        )

    buffer, n_bytes = [], 0
    for record_batch in requests:
        for row in zip(*(column.to_pylist() for column in record_batch.columns)):
            if buffer and (
                len(buffer) == max_documents or n_bytes + len(row[2]) > max_bytes
            ):
                yield send_batch(buffer)
                buffer, n_bytes = [], 0
            buffer.append(row)
            n_bytes += len(row[2])
    if buffer:
        yield send_batch(buffer)
