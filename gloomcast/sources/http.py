"""A small HTTP client that tasks can carry, with a transport that tests can replace."""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from http import HTTPStatus
from http.client import HTTPException

UNREACHABLE = 0


@dataclass(frozen=True)
class Request:
    url: str
    method: str = "GET"
    headers: Mapping[str, str] = field(default_factory=dict)
    body: str | None = None


@dataclass(frozen=True)
class Response:
    status: int
    text: str | None = None

    @property
    def ok(self) -> bool:
        return 200 <= self.status < 300

    @property
    def worth_retrying(self) -> bool:
        return (
            self.status in (UNREACHABLE, HTTPStatus.TOO_MANY_REQUESTS)
            or self.status >= 500
        )


Transport = Callable[[Request], Response]


def send_over_network(request: Request, timeout: float = 60.0) -> Response:
    """Send one request. Every outcome is a ``Response``, so one bad call cannot fail a task."""
    body = None if request.body is None else request.body.encode()
    call = urllib.request.Request(request.url, body, method=request.method)
    for name, value in request.headers.items():
        # Credentials must not follow a redirect to another host.
        call.add_unredirected_header(name, value)
    try:
        try:
            answer = urllib.request.urlopen(call, timeout=timeout)
        except urllib.error.HTTPError as refusal:
            answer = refusal
        with answer:
            return Response(answer.status, answer.read().decode(errors="replace"))
    except (OSError, HTTPException):
        return Response(UNREACHABLE)


@dataclass(frozen=True)
class HttpClient:
    """How to talk to a service: through what, from how many tasks at once, and how patiently."""

    transport: Transport = send_over_network
    connections: int = 8
    attempts: int = 3
    first_pause_seconds: float = 1.0

    def send(self, request: Request) -> Response:
        """The first answer that is not worth retrying, or else the last. Pauses double."""
        response = self.transport(request)
        for retry in range(self.attempts - 1):
            if not response.worth_retrying:
                break
            time.sleep(self.first_pause_seconds * 2**retry)
            response = self.transport(request)
        return response
