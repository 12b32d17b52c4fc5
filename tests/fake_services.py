"""Fake services that respond in-process within the calling task and log calls to a file."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path
from urllib.parse import parse_qsl, urlsplit

_EXTENT = "2025-03-09T00:00:00Z/2025-03-10T00:00:00Z/PT12H"
_CAPABILITIES_XML = "".join(
    f'<Layer><Name>{name}</Name><Dimension name="time">{_EXTENT}</Dimension></Layer>'
    for name in ("temp", "rain", "wind", "odds")
)


@dataclass(frozen=True)
class FakeMapServer:
    """Fake map service that returns latitude plus hour as each point's value.

    The first attempt of each noon request returns HTTP 503. Noon rain requests north of 55° always time out.
    """

    log: Path

    def __call__(
        self, url: str, headers: Mapping[str, str], timeout: float
    ) -> tuple[int, bytes]:
        query = dict(parse_qsl(urlsplit(url).query))
        if query["REQUEST"] == "GetCapabilities":
            return 200, f"<Root>{_CAPABILITIES_XML}</Root>".encode()
        latitude = float(query["BBOX"].split(",")[0]) + 0.25
        hour = int(query["TIME"][11:13])
        request_key = f"{latitude:g} {query['LAYERS']} {query['TIME'][8:13]}"
        with self.log.open("a") as log_file:
            log_file.write(request_key + "\n")
        if hour == 12 and latitude > 55 and query["LAYERS"] == "rain":
            raise TimeoutError(f"no reply in {timeout:g} s")
        if hour == 12 and self.calls()[request_key] == 1:
            return 503, b"busy"
        return 200, f"value_0 = '{latitude + hour}'".encode()

    def calls(self) -> Counter:
        """Return the request count for each "latitude layer dayThour" key."""
        return Counter(self.log.read_text().splitlines())


def fake_telemetry_server(
    url: str, headers: Mapping[str, str], timeout: float
) -> tuple[int, bytes]:
    """Return one record that echoes the request. Logger "locked" gets HTTP 401; "mute" and "lost" raise errors."""
    parsed_url = urlsplit(url)
    query = dict(parse_qsl(parsed_url.query))
    if query["stationIds[]"] == "mute":
        raise ConnectionResetError("made-up failure")
    if query["stationIds[]"] == "lost":
        raise ValueError("made-up malformed redirect")
    if query["stationIds[]"] == "locked":
        return 401, b'{"error": "Unauthorized"}'
    record = {
        "time": query["startDate"],
        "sensor": f"{parsed_url.path} until {query['endDate']}",
        "value": 1,
    }
    return 200, json.dumps([record]).encode()
