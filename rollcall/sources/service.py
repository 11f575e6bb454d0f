"""The profile service interface used by the fetch stage, and its HTTP client."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from http.client import HTTPException
from pathlib import Path
from typing import Any, NamedTuple
from urllib.error import HTTPError
from urllib.request import Request, urlopen

from pyspark.sql import DataFrame, SparkSession

from rollcall.errors import RunConfigError

HTTP_OK = 200

# Spark config keys for the live service and the crawl output folder.
URL_SETTING = "spark.rollcall.service.url"
CREDENTIALS_SETTING = "spark.rollcall.service.credentialsFile"
OUTPUT_SETTING = "spark.rollcall.crawl.output"


class Reply(NamedTuple):
    """The response to a single call. ``status`` is None on a connection failure, and ``body``
    holds the error message if the call failed."""

    status: int | None
    body: str | None = None
    response_id: int | None = None


class ProfileService(ABC):
    """A source of response bodies. Instances are sent to executors and must be picklable."""

    #: Whether to apply rate limiting and retry backoff.
    waits = True

    @abstractmethod
    def credential(self, slot: int) -> str:
        """Return the slot's unique credential, or raise RunConfigError if it has none."""

    @abstractmethod
    def call(
        self, credential: str, request: Mapping[str, Any], attempt: int
    ) -> Reply | None:
        """Make a single call for ``request["ids"]``; ``attempt`` is zero-based.

        Returns None if the source has no more responses for this request.
        """

    def before_fetch(self, requests: DataFrame, max_attempts: int) -> DataFrame:
        """Add any columns that ``call`` needs in its ``request`` argument.

        Each request is attempted at most ``max_attempts`` times.
        """
        return requests

    def after_fetch(self, outcomes: DataFrame) -> DataFrame:
        """Populate the bodies for which ``call`` returned only a ``response_id``."""
        return outcomes


class HttpService(ProfileService):
    """Sends GET requests to ``url``, replacing ``{ids}`` with the comma-separated ids.

    A slot's credential is sent in the ``Authorization`` header and is never persisted.
    """

    def __init__(
        self,
        url: str,
        credentials: Sequence[str],
        timeout_s: float = 60,
        send: Callable[..., Any] | None = None,
    ):
        if "{ids}" not in url:
            raise RunConfigError("the service URL must contain {ids}")
        if len(set(credentials)) < len(credentials):
            raise RunConfigError(
                "two slots with one credential would break its rate limit"
            )
        self._url = url
        self._credentials = tuple(credentials)
        self._timeout_s = timeout_s
        self._send = send or urlopen

    def credential(self, slot: int) -> str:
        if slot >= len(self._credentials):
            raise RunConfigError(
                f"{slot + 1} slots, but only {len(self._credentials)} credentials"
            )
        return self._credentials[slot]

    def call(self, credential: str, request: Mapping[str, Any], attempt: int) -> Reply:
        http_request = Request(
            self._url.replace("{ids}", ",".join(map(str, request["ids"])))
        )
        http_request.add_unredirected_header("Authorization", credential)
        try:
            with self._open(http_request) as response:
                status, body = response.status, response.read().decode(
                    "utf-8", "replace"
                )
        except (OSError, HTTPException) as exc:
            status, body = None, repr(exc)
        # Redact the credential: error bodies are persisted, and the service may echo it back.
        secret = credential.rpartition(" ")[2]
        return Reply(
            status, body if status == HTTP_OK else body.replace(secret, "<credential>")
        )

    def _open(self, http_request: Request) -> Any:
        try:
            return self._send(http_request, timeout=self._timeout_s)
        except HTTPError as error_response:
            return error_response


def read_credentials(path: str | None) -> list[str]:
    """Read one slot credential per line from a local file, or none if ``path`` is not set."""
    lines = Path(path).read_text().splitlines() if path else []
    return [line.strip() for line in lines if line.strip()]


def get_configured_service(spark: SparkSession) -> HttpService | None:
    """Build the live service client from the session config, or return None if no URL is set."""
    url = spark.conf.get(URL_SETTING, None)
    if not url:
        return None
    return HttpService(url, read_credentials(spark.conf.get(CREDENTIALS_SETTING, None)))
