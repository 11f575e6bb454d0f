"""Rate limiting and retries with exponential backoff for individual requests."""

import random
import time
from collections import deque
from collections.abc import Mapping
from typing import Any, NamedTuple

from rollcall.sources.service import HTTP_OK, ProfileService, Reply

ANSWERED = "answered"
EXHAUSTED = "exhausted"
UNANSWERED = "unanswered"

# The service's rate limit per credential.
CALLS_PER_SECOND = 3

# Maximum jitter as a fraction of the nominal backoff, to avoid synchronized retries across slots.
BACKOFF_JITTER = 0.2


class FetchOutcome(NamedTuple):
    """The outcome of a request and the ``Reply`` fields of its last attempt.

    ``waited_s`` is the total backoff time, excluding jitter.
    """

    outcome: str
    tries: int
    waited_s: int
    status: int | None
    body: str | None
    response_id: int | None


class SlotClient:
    """Sends requests sequentially using a single credential.

    ``clock`` is any object that provides ``monotonic`` and ``sleep`` like the ``time`` module.
    """

    def __init__(self, service: ProfileService, number: int, clock: Any = time):
        self._service = service
        self._credential = service.credential(number)
        self._clock = clock
        # A previous task may have just used this credential, so the rate-limit window starts full.
        self._recent_calls = deque(
            [clock.monotonic()] * CALLS_PER_SECOND, CALLS_PER_SECOND
        )

    def fetch(self, request: Mapping[str, Any]) -> FetchOutcome:
        """Call the service until it returns HTTP 200, retries are exhausted or replies run out."""
        max_retries = request["max_retries"]
        waited_s = backoff_s = 0
        multiplier, last_reply = 1, Reply(None)
        for attempt in range(max_retries + 1):
            self._wait(backoff_s)
            reply = self._service.call(self._credential, request, attempt)
            if reply is None:
                return FetchOutcome(UNANSWERED, attempt, waited_s, *last_reply)
            waited_s, last_reply = waited_s + backoff_s, reply
            if reply.status == HTTP_OK:
                return FetchOutcome(ANSWERED, attempt + 1, waited_s, *last_reply)
            backoff_s = request["backoff_s"] * multiplier
            multiplier = min(2 * multiplier, max_retries)
        return FetchOutcome(EXHAUSTED, max_retries + 1, waited_s, *last_reply)

    def _wait(self, backoff_s: int) -> None:
        if not self._service.waits:
            return
        throttle_s = self._recent_calls[0] + 1 - self._clock.monotonic()
        self._clock.sleep(
            max(throttle_s, backoff_s * random.uniform(1, 1 + BACKOFF_JITTER))
        )
        self._recent_calls.append(self._clock.monotonic())
