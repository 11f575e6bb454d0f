import os

import pytest
from hypothesis import HealthCheck, settings

# Keep Hypothesis examples deterministic, regardless of machine load.
settings.register_profile(
    "steady",
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("steady")


@pytest.fixture(scope="session")
def corpus_dir():
    """Return the path to a corpus of 1,000 documents."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_corpus_dir():
    """Return the path to a corpus of 10,000 documents, with enough labels to measure accuracy."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
