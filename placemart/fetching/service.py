"""Scraping service interface used by the fetch jobs, and a JSON-over-HTTP client that implements it."""

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import quote, urlencode
from urllib.request import Request, urlopen

# Terminal snapshot states reported by the service.
READY_STATES = ("ready", "done", "completed", "success")
FAILED_STATES = ("failed", "error", "cancelled")

MAX_WAIT_SECONDS = 90 * 60


class ScrapeService(Protocol):
    """Scraping client interface. Implementations run on executors, so must be picklable and importable there.

    Spark may run a task more than once. ``request_key`` is stable across attempts, so services that
    support idempotency keys can avoid duplicate charges.
    """

    def start_snapshot(
        self, request_key: str, dataset_kind: str, items_json: str
    ) -> str:
        """Start a snapshot for a JSON array of items and return its id."""

    def snapshot_state(self, snapshot_id: str) -> str:
        """Return the snapshot's current state in lowercase."""

    def download_snapshot(self, snapshot_id: str) -> str:
        """Download a completed snapshot as JSON text."""

    def search(self, request_key: str, zone: str, url: str) -> str:
        """Run a search and return the response as JSON text."""


@dataclass(frozen=True)
class HttpScrapeService:
    """HTTP ``ScrapeService`` client for ``base_url``. ``dataset_ids`` maps dataset kinds to the service's ids."""

    base_url: str
    token: str = field(repr=False)
    dataset_ids: Mapping[str, str] = field(default_factory=dict)
    timeout_seconds: float = 120
    open_url: Callable = urlopen

    def __post_init__(self):
        if not self.token:
            raise ValueError("the scraping service needs a token")

    def start_snapshot(
        self, request_key: str, dataset_kind: str, items_json: str
    ) -> str:
        query = urlencode(
            {"dataset_id": self.dataset_ids[dataset_kind], "format": "json"}
        )
        response = json.loads(
            self._send(f"datasets/v3/trigger?{query}", items_json, request_key)
        )
        if not response.get("snapshot_id"):
            raise ValueError(f"the service started no snapshot: {response}")
        return str(response["snapshot_id"])

    def snapshot_state(self, snapshot_id: str) -> str:
        return str(
            json.loads(
                self._send(f"datasets/v3/progress/{quote(snapshot_id, safe='')}")
            ).get("status")
        ).lower()

    def download_snapshot(self, snapshot_id: str) -> str:
        return self._send(
            f"datasets/v3/snapshot/{quote(snapshot_id, safe='')}?format=json"
        )

    def search(self, request_key: str, zone: str, url: str) -> str:
        return self._send(
            "request",
            json.dumps({"zone": zone, "url": url, "format": "json"}),
            request_key,
        )

    def _send(
        self, path: str, body: str | None = None, request_key: str | None = None
    ) -> str:
        request = Request(f"{self.base_url.rstrip('/')}/{path}", body and body.encode())
        request.add_header("Content-Type", "application/json")
        request.add_unredirected_header("Authorization", f"Bearer {self.token}")
        if request_key:
            request.add_header("Idempotency-Key", request_key)
        with self.open_url(request, timeout=self.timeout_seconds) as response:
            return response.read().decode()
