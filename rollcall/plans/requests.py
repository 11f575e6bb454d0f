"""Request plans that assign ids to API requests and requests to credential slots.

Every plan has one row per request, with a zero-based ``request_no``, ``slot`` and ``ids``. Plans
for runs have all columns of ``RUN_REQUEST``, which the fetch and save stages need.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    struct,
)
from pyspark.sql.types import ArrayType, StructType

from rollcall.functions.integers import div
from rollcall.operators.id_sets import rank_ids
from rollcall.operators.ordering import OrderedGroups
from rollcall.operators.ranges import explode_range
from rollcall.plans.lists import list_sizes, with_ids
from rollcall.plans.settings import IDS_PER_REQUEST, LIST, RANGE, get_runnable_runs
from rollcall.schemas import INT, LONG, TEXT, build_struct

_RUN_FIELDS = build_struct(run_id=LONG, out_folder=TEXT, backoff_s=INT, max_retries=INT)
RUN_REQUEST = StructType(
    [
        *_RUN_FIELDS,
        *build_struct(request_no=LONG, batch_no=LONG, slot=INT, ids=ArrayType(LONG)),
    ]
)

# Number of credential slots for a plan that is not tied to a run.
REFETCH_SLOTS = 4


def user_ids() -> Column:
    """Format a request's ids as the comma-separated decimal string that the API expects."""
    return array_join("ids", ",").alias("user_ids")


def last_request_no() -> Column:
    """Return the last request number of a range run."""
    return div(col("id_count"), IDS_PER_REQUEST)


def _assign_slot(position: Column, num_requests: Column, num_slots: Column) -> Column:
    """Assign request positions to slots in contiguous ranges of nearly equal size."""
    return div((position + 1) * num_slots - 1, num_requests).cast("int").alias("slot")


def _first_id(request_no: Column) -> Column:
    return col("start_id") + request_no * IDS_PER_REQUEST


def _last_id(request_no: Column) -> Column:
    first = _first_id(request_no)
    return first + least(col("finish_id") - first, lit(IDS_PER_REQUEST - 1))


def _requests_per_batch() -> Column:
    """Return the request count of a full batch. Only list runs allow a size below one request."""
    return greatest(div(col("batch_size"), IDS_PER_REQUEST), lit(1))


def _batch_of(request_no: Column) -> Column:
    return div(request_no, _requests_per_batch())


def _batch_bounds(batch_no: Column) -> tuple[Column, Column]:
    """Return the first and last request number of a batch; a run's last batch may be partial."""
    first = batch_no * _requests_per_batch()
    return first, least(first + _requests_per_batch() - 1, last_request_no())


def _expand_range_requests(df: DataFrame, first: Column, last: Column) -> DataFrame:
    request_no = col("request_no")
    batch_first, batch_last = _batch_bounds(_batch_of(request_no))
    return explode_range(df, "request_no", first, last).select(
        *_RUN_FIELDS.names,
        request_no,
        _batch_of(request_no).alias("batch_no"),
        _assign_slot(
            request_no - batch_first, batch_last - batch_first + 1, col("slots")
        ),
        sequence(_first_id(request_no), _last_id(request_no)).alias("ids"),
    )


def plan_ranges(runs: DataFrame) -> DataFrame:
    """Plan the requests of all runnable range runs, each with its ``batch_no``.

    Everything is computed from the request number, so individual ids are never shuffled.
    """
    return _expand_range_requests(
        get_runnable_runs(runs, RANGE), lit(0), last_request_no()
    )


def plan_batches(runs: DataFrame) -> DataFrame:
    """Return one row per batch of the runnable range runs, with the run settings, ``batch_no``,
    ``first_id``, ``last_id`` and the number of ``requests``."""
    batches = explode_range(
        get_runnable_runs(runs, RANGE), "batch_no", lit(0), _batch_of(last_request_no())
    )
    first, last = _batch_bounds(col("batch_no"))
    return batches.withColumns(
        {
            "first_id": _first_id(first),
            "last_id": _last_id(last),
            "requests": last - first + 1,
        }
    )


def expand_batch_requests(batches: DataFrame) -> DataFrame:
    """Expand rows from ``plan_batches`` into one row per request."""
    return _expand_range_requests(batches, *_batch_bounds(col("batch_no")))


def _group_by_rank(ranked: DataFrame, *keys: str) -> DataFrame:
    """Group ids into requests by their zero-based ``rank``, preserving order."""
    ranked_ids = sort_array(collect_list(struct("rank", "id")))
    request_no = div(col("rank"), IDS_PER_REQUEST).alias("request_no")
    return ranked.groupBy(*keys, request_no).agg(ranked_ids["id"].alias("ids"))


def plan_lists(runs: DataFrame, id_lines: DataFrame) -> DataFrame:
    """Plan the requests of all runnable list runs with an accepted list, with ids in line order.

    Each slot gets one contiguous range of the list. Requests are assigned to batches round-robin,
    so that every batch keeps all slots busy.
    """
    lines = with_ids(id_lines).drop("line")
    ranked = OrderedGroups.of(lines, ["run_id"], ["line_no"]).with_position("rank").rows
    ids_by_request = _group_by_rank(
        ranked.withColumn("rank", col("rank") - 1), "run_id"
    )

    # Expand the settings to one row per request, so that a long list does not skew the join.
    list_runs = get_runnable_runs(runs, LIST).join(
        list_sizes(id_lines).where("accepted"), "run_id"
    )
    request_no = col("request_no")
    last = div(col("line_count") - 1, IDS_PER_REQUEST)
    requests = explode_range(list_runs, "request_no", lit(0), last).select(
        *_RUN_FIELDS.names,
        request_no,
        (request_no % (_batch_of(last) + 1)).alias("batch_no"),
        _assign_slot(request_no, last + 1, col("slots")),
    )
    return requests.hint("merge").join(ids_by_request, ["run_id", "request_no"])


def plan_runs(runs: DataFrame, id_lines: DataFrame) -> DataFrame:
    """Return the union of the request plans for range and list runs."""
    return plan_ranges(runs).unionByName(plan_lists(runs, id_lines))


def plan_id_set(bitmap: DataFrame, num_slots: int = REFETCH_SLOTS) -> DataFrame:
    """Build one request plan for the ids in a bitmap, in ascending order."""
    ranked, num_ids = rank_ids(bitmap)
    num_requests = lit(max(1, -(-num_ids // IDS_PER_REQUEST)))
    return _group_by_rank(ranked).select(
        "request_no",
        _assign_slot(col("request_no"), num_requests, lit(num_slots)),
        "ids",
    )
