"""Build and upsert the current accounts table, which has one row per id."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from rollcall.ingest.replies import flatten, parse_ok_responses
from rollcall.operators.latest import RECENCY_ORDER, keep_latest, get_latest_per_account
from rollcall.operators.ordering import needs_slices
from rollcall.sources.account_table import AccountTable, id_block
from rollcall.sources.storage import materialize

# Sort keys that order an account's fetched entries by recency, most significant first.
FETCH_ORDER = ("sent_at", "response_id", "entry_no")


def get_latest_rows(users: DataFrame) -> DataFrame:
    """Return the latest full row for each account, ranked by run and then by last-seen time.

    Rows are partitioned by ``id_block``, so an ``AccountTable`` can write them without a second
    shuffle. The few skewed ids with too many rows for one task are deduplicated beforehand.
    """
    value_cols = [name for name in users.columns if name != "id"]
    skewed_ids = broadcast(
        users.groupBy("id").count().where(needs_slices(col("count")))
    )
    skewed_latest = get_latest_per_account(
        users.join(skewed_ids, "id", "left_semi"), *value_cols
    )
    rows = users.join(skewed_ids, "id", "left_anti").unionByName(skewed_latest)
    partitioned = rows.repartition(id_block()).withColumn("_block", id_block())
    return keep_latest(partitioned, ["id", "_block"], RECENCY_ORDER, *value_cols).drop(
        "_block"
    )


def get_last_fetched_profiles(responses: DataFrame) -> DataFrame:
    """Return each account's most recently fetched profile, with the ``FETCH_ORDER`` columns."""
    entries = flatten(parse_ok_responses(responses), "sent_at", "response_id")
    return keep_latest(
        entries, ["id"], FETCH_ORDER, *(c for c in entries.columns if c != "id")
    )


def upsert_profiles(table: AccountTable, updates: DataFrame) -> DataFrame:
    """Upsert profiles (one per id) and return the resulting table with a ``change`` column.

    ``change`` is 'inserted', 'updated', 'unchanged', or 'kept' for an id that was not fetched.
    """
    merged = materialize(table.compare(updates, with_kept=True), "changes")
    table.apply(merged)
    return merged
