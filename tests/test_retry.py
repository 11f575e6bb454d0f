"""Tests for rate limiting, retries and the HTTP client, without Spark or network access.

The credentials and the URL are dummy values.
"""

import io
from http.client import IncompleteRead
from urllib.error import HTTPError, URLError

import pytest

from rollcall.ingest.retry import ANSWERED, EXHAUSTED, UNANSWERED, SlotClient
from rollcall.sources.service import HttpService, ProfileService, Reply

URL = "https://service.invalid/profiles?ids={ids}"


class FakeClock:
    def __init__(self):
        self.now = 100.0

    def monotonic(self):
        return self.now

    def sleep(self, seconds):
        assert seconds >= 0
        self.now += seconds


class ScriptedService(ProfileService):
    """Stub service that returns the given statuses in order and records call times."""

    def __init__(self, statuses, waits=True):
        self.statuses, self.waits = statuses, waits
        self.clock, self.times = FakeClock(), []

    def credential(self, slot):
        return f"key-{slot}"

    def call(self, credential, request, attempt):
        self.times.append(self.clock.now)
        self.clock.now += 0.01
        return (
            Reply(self.statuses[attempt], "body")
            if attempt < len(self.statuses)
            else None
        )


def fetch(service, backoff_s=5, max_retries=10):
    request = {"ids": [1], "backoff_s": backoff_s, "max_retries": max_retries}
    return SlotClient(service, 0, service.clock).fetch(request)


@pytest.mark.parametrize(
    "statuses, max_retries, expected",
    [
        ([200, 500], 10, (ANSWERED, 1, 0)),
        ([500, None, 200], 10, (ANSWERED, 3, 5 + 10)),
        ([500] * 10 + [200], 10, (ANSWERED, 11, 5 + 10 + 20 + 40 + 6 * 50)),
        ([500] * 11 + [200], 10, (EXHAUSTED, 11, 5 + 10 + 20 + 40 + 6 * 50)),
        ([429, 200], 0, (EXHAUSTED, 1, 0)),
        ([429, 429], 1, (EXHAUSTED, 2, 5)),
        ([429, 429], 2, (UNANSWERED, 2, 5)),
        ([], 10, (UNANSWERED, 0, 0)),
    ],
)
def test_retry_outcomes(statuses, max_retries, expected):
    assert fetch(ScriptedService(statuses), max_retries=max_retries)[:3] == expected


def test_backoff_is_exponential_with_jitter_and_cap():
    service = ScriptedService([500] * 7)
    fetch(service, backoff_s=2, max_retries=6)
    delays = [
        later - earlier - 0.01
        for earlier, later in zip(service.times, service.times[1:])
    ]
    nominal_delays = [2, 4, 8, 12, 12, 12]
    ratios = [
        delay / nominal for delay, nominal in zip(delays, nominal_delays, strict=True)
    ]
    assert all(0.999 < ratio < 1.201 for ratio in ratios)
    assert len({round(ratio, 6) for ratio in ratios}) > 1


def test_rate_limit_is_three_calls_per_second_including_retries():
    service = ScriptedService([500, 200])
    client = SlotClient(service, 0, service.clock)
    for _ in range(30):
        client.fetch({"ids": [1], "backoff_s": 0, "max_retries": 3})
    times = service.times
    assert times[0] >= 101
    assert all(fourth - first > 0.999999 for first, fourth in zip(times, times[3:]))
    assert times[-1] - times[0] < 20


def test_waits_can_be_disabled():
    service = ScriptedService([500] * 5 + [200], waits=False)
    assert fetch(service).waited_s == 125
    assert service.clock.now < 101


class FakeResponse(io.BytesIO):
    status = 200


def test_http_call_sends_ids_and_slot_credential():
    sent = []

    def send(request, timeout):
        sent.append(
            (request.full_url, request.unredirected_hdrs, request.headers, timeout)
        )
        return FakeResponse("é".encode())

    service = HttpService(
        URL, ["Bearer made-up-0", "Bearer made-up-1"], timeout_s=7, send=send
    )
    assert service.call(service.credential(1), {"ids": [3, -4]}, 0) == Reply(200, "é")
    url = "https://service.invalid/profiles?ids=3,-4"
    assert sent == [(url, {"Authorization": "Bearer made-up-1"}, {}, 7)]


@pytest.mark.parametrize(
    "failure, status, text",
    [
        (HTTPError(URL, 429, "", None, io.BytesIO(b"slow down")), 429, "slow down"),
        (
            HTTPError(URL, 401, "", None, io.BytesIO(b"old: made-up")),
            401,
            "old: <credential>",
        ),
        (URLError("no route"), None, "URLError('no route')"),
        (TimeoutError(), None, "TimeoutError()"),
        (IncompleteRead(b""), None, "IncompleteRead(0 bytes read)"),
    ],
)
def test_http_failures_return_replies_with_error_details(failure, status, text):
    def send(request, timeout):
        raise failure

    service = HttpService(URL, ["Bearer made-up"], send=send)
    assert service.call(service.credential(0), {"ids": [1]}, 0) == Reply(status, text)


def test_http_service_rejects_invalid_configuration():
    with pytest.raises(ValueError, match="ids"):
        HttpService("https://service.invalid/", ["a"])
    with pytest.raises(ValueError, match="rate limit"):
        HttpService(URL, ["a", "a"])
    with pytest.raises(ValueError, match="credentials"):
        HttpService(URL, ["a"]).credential(1)
