"""Scrub previously crawled personal data for accounts that have since been deleted."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, when

from rollcall.functions.accounts import is_banned
from rollcall.functions.bitmaps import bit_mask, word_index
from rollcall.operators.id_sets import pack_ids
from rollcall.operators.joins import fits_broadcast
from rollcall.operators.latest import get_latest_per_account
from rollcall.schemas import PERSONAL_COLUMNS
from rollcall.sources.storage import materialize


def find_deleted_ids(users: DataFrame) -> DataFrame:
    """Return an id bitmap of accounts whose latest row marks them as deleted by their owner."""
    latest = get_latest_per_account(
        users, (~is_banned(col("deactivated"))).alias("deleted")
    )
    return pack_ids(latest.where("deleted"))


def scrub_personal_data(users: DataFrame, id_bitmap: DataFrame) -> DataFrame:
    """Set ``PERSONAL_COLUMNS`` to null in every row of the accounts in ``id_bitmap``.

    The rows are retained; otherwise the accounts would appear in the gap list and be refetched.
    """
    # Materializing makes this a plain join, whose skewed keys adaptive query execution can split.
    id_bitmap = materialize(id_bitmap, "scrubbed-ids")
    if fits_broadcast(id_bitmap):
        id_bitmap = broadcast(id_bitmap)
    joined = users.withColumn("word", word_index(col("id"))).join(
        id_bitmap, "word", "left"
    )
    in_bitmap = col("bits").bitwiseAND(bit_mask(col("id"))) != 0
    scrubbed = {
        name: when(in_bitmap, None).otherwise(col(name)) for name in PERSONAL_COLUMNS
    }
    return joined.withColumns(scrubbed).select(*users.columns)
