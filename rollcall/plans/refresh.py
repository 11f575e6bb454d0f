"""Selection of stale accounts for an incremental refresh instead of a full crawl."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rollcall.functions.times import DAY_S
from rollcall.operators.id_sets import pack_ids
from rollcall.operators.joins import lookup
from rollcall.operators.latest import get_latest_per_account


def find_stale_ids(
    users: DataFrame, runs: DataFrame, now: int, max_age_days: int = 30
) -> DataFrame:
    """Return a bitmap of the live accounts whose latest row is older than ``max_age_days``.

    A stored last-seen time only ages, so without a refresh every active account appears inactive.
    A row is dated by the start of the run that saved it; rows from unknown runs count as stale.
    """
    latest = get_latest_per_account(
        users, "run_id", col("deactivated").isNull().alias("live")
    )
    joined = lookup(
        latest.where("live"), runs.select("run_id", "started_ms"), ["run_id"], "id"
    )
    started_ms = col("started_ms")
    cutoff_ms = (now - max_age_days * DAY_S) * 1000
    return pack_ids(joined.where(started_ms.isNull() | (started_ms < cutoff_ms)))
