"""Command-line interface: ``python -m rollcall <job>``."""

import logging
import sys
from collections.abc import Sequence

from rollcall.cli.arguments import build_parser
from rollcall.errors import OutputExistsError, RunConfigError
from rollcall.session import build_session


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. Return exit code 1 if its configuration is invalid or its output exists."""
    settings = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("rollcall").setLevel(logging.INFO)
    try:
        settings.command(build_session(dict(settings.conf)), settings)
    except (RunConfigError, OutputExistsError) as error:
        print(f"refused: {error}", file=sys.stderr)
        return 1
    return 0
