"""Test gap list, coverage and repair cases that the reference SQL does not cover."""

from rollcall.gaps.coverage import coverage, find_range_overlaps
from rollcall.schemas import CRAWL_RUN, RESPONSE, STORED_PROFILE
from tests.support import (
    LONG_MAX,
    body,
    call,
    column,
    list_data_files,
    make_df,
    run,
    user,
)


def read_output_text(output_dir):
    return "".join(path.read_text() for path in list_data_files(output_dir))


def test_coverage_and_overlaps_do_not_expand_huge_ranges(spark):
    runs_df = make_df(
        spark, [run(1, 1, LONG_MAX - 1), run(2, -(2**61), 2**62)], CRAWL_RUN
    )
    users_df = make_df(
        spark, [user(0), user(1), user(2**61, run_id=2), user(LONG_MAX)], STORED_PROFILE
    )
    assert sorted(coverage(runs_df, users_df).collect()) == [
        (1, LONG_MAX, 3, 2, LONG_MAX - 3),
        (2, 2**62 + 1, 3, 1, 2**62 - 2),
    ]
    assert find_range_overlaps(runs_df).collect() == [(1, 2, 1, 2**61, 2**61)]
