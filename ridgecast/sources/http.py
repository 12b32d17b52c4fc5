"""HTTP client that sends one request per DataFrame row."""

from __future__ import annotations

import os
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import datetime, timezone
from http.client import HTTPConnection, HTTPSConnection
from urllib.error import HTTPError
from urllib.request import Request, getproxies, urlopen

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

Transport = Callable[[str, Mapping[str, str], float], tuple[int, bytes]]

_OUTCOME_SCHEMA = pa.schema(
    {
        "sent_at": pa.timestamp("us"),
        "seconds": pa.float64(),
        "status": pa.int32(),
        "body": pa.binary(),
        "error": pa.string(),
    }
)
OUTCOME_COLUMNS = _OUTCOME_SCHEMA.names
_CONNECTION_CLASSES = {"http": HTTPConnection, "https": HTTPSConnection}


def http_get(url: str, headers: Mapping[str, str], timeout: float) -> tuple[int, bytes]:
    """Send a GET request and return the status and body. Headers are not forwarded on redirects."""
    request = Request(url)
    for name, value in headers.items():
        request.add_unredirected_header(name, value)
    try:
        with urlopen(request, timeout=timeout) as response:
            return response.status, response.read()
    except HTTPError as exc:
        return exc.code, exc.read()


class KeepAliveTransport:
    """Transport that reuses one connection per host and falls back to ``http_get`` for redirects and proxies."""

    def __init__(self) -> None:
        self._open: dict[tuple[str, str], HTTPConnection] = {}

    def __call__(
        self, url: str, headers: Mapping[str, str], timeout: float
    ) -> tuple[int, bytes]:
        request = Request(url)
        if request.type not in _CONNECTION_CLASSES or request.type in getproxies():
            return http_get(url, headers, timeout)
        cached_connection = self._open.pop((request.type, request.host), None)
        connection = cached_connection or _CONNECTION_CLASSES[request.type](
            request.host, timeout=timeout
        )
        try:
            connection.request(
                "GET", request.selector, headers={"User-Agent": "ridgecast", **headers}
            )
            response = connection.getresponse()
            body = response.read()
        except ConnectionError:
            if cached_connection is None:
                raise
            # The server may close an idle connection at any time, so retry on a new one instead of failing.
            return self(url, headers, timeout)
        self._open[request.type, request.host] = connection
        return (
            http_get(url, headers, timeout)
            if 300 <= response.status < 400
            else (response.status, body)
        )


@dataclass(frozen=True)
class HttpClient:
    """HTTP client with a configurable concurrency limit, timeout and transport.

    ``token_variable`` names an executor environment variable that holds a bearer token. The token is
    read inside the task, so it never appears in query plans, logs or tables.
    """

    max_calls: int = 5
    timeout_seconds: float = 30.0
    token_variable: str | None = None
    transport: Transport = field(default_factory=KeepAliveTransport)

    def get(self, rows: DataFrame, url: Column) -> DataFrame:
        """Send a GET per row and add ``sent_at``, ``seconds``, ``status``, ``body`` and ``error`` (set if no response).

        Each task sends requests sequentially, so the partition count limits the load on the service.
        Materialise the result before using it, or every action will resend the requests.
        """
        requests_df = rows.repartition(self.max_calls, *rows.columns).withColumn(
            "url", url
        )
        outcome_schema = from_arrow_schema(_OUTCOME_SCHEMA, prefer_timestamp_ntz=True)
        return requests_df.mapInArrow(
            self._call_all, StructType([*requests_df.schema, *outcome_schema])
        ).drop("url")

    def _call_all(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        headers = self._headers()
        for batch in batches:
            outcomes = [self._call(url, headers) for url in batch["url"].to_pylist()]
            outcome_batch = pa.RecordBatch.from_pylist(outcomes, _OUTCOME_SCHEMA)
            yield pa.record_batch(
                batch.columns + outcome_batch.columns,
                names=batch.schema.names + OUTCOME_COLUMNS,
            )

    def _headers(self) -> dict[str, str]:
        if self.token_variable is None:
            return {}
        token = os.environ.get(self.token_variable, "").strip()
        if not (token and token.isascii() and token.isprintable()):
            raise RuntimeError(
                f"set {self.token_variable} to the access token in the executors' environment"
            )
        return {"Authorization": f"Bearer {token}"}

    def _call(self, url: str, headers: Mapping[str, str]) -> dict:
        outcome = {"sent_at": datetime.now(timezone.utc).replace(tzinfo=None)}
        start_time = time.monotonic()
        try:
            outcome["status"], outcome["body"] = self.transport(
                url, headers, self.timeout_seconds
            )
        except Exception as exc:
            # A bad response can trigger any exception type, such as a ValueError from a malformed redirect.
            outcome["error"] = f"{type(exc).__name__}: {exc}"
        return outcome | {"seconds": time.monotonic() - start_time}
