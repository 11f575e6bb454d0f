import pytest

from rollcall.functions.accounts import ACTIVE, BANNED, BOT, DELETED, NON_ACTIVE
from rollcall.schemas import STORED_PROFILE
from rollcall.store.classify import classify, write_classified
from tests.support import INT_MAX, list_data_files, make_df, seen, user

NOW = 20_000_000
INACTIVITY_CUTOFF = NOW - 180 * 86400
LATE = [10_000 * n for n in range(1, 10)]

CASES = {
    "nothing known": ({}, ACTIVE),
    "no time in the last visit": ({"last_seen": seen(None, 1)}, ACTIVE),
    "seen exactly 180 days ago": ({"last_seen": seen(INACTIVITY_CUTOFF)}, ACTIVE),
    "seen a second earlier": ({"last_seen": seen(INACTIVITY_CUTOFF - 1)}, NON_ACTIVE),
    "7 of 10 in the hour": ({"photos": [0] * 7 + LATE[:3]}, ACTIVE),
    "21 of 30 in the hour": ({"photos": LATE + [0] * 21}, ACTIVE),
    "8 of 10 in the hour": ({"photos": LATE[:2] + [0] * 8}, BOT),
    "three photos": ({"photos": [5, 5, 5]}, ACTIVE),
    "three photos and nulls": ({"photos": [5, None, 5, 5, None]}, ACTIVE),
    "four photos and nulls": ({"photos": [None, None, 5, 5, None, 5, 5]}, BOT),
    "only nulls": ({"photos": [None] * 5}, ACTIVE),
    "last second of the hour": ({"photos": [3600, 0, 1, 3600]}, BOT),
    "one second later": ({"photos": [3601, 0, 1, 3601]}, ACTIVE),
    "greatest time": ({"photos": [INT_MAX] * 4}, BOT),
    "idle bot": ({"photos": [1] * 4, "last_seen": seen(0)}, BOT),
    "deleted bot": ({"photos": [1] * 4, "deactivated": "deleted"}, DELETED),
    "deleted in another case": ({"deactivated": "Deleted"}, BANNED),
    "empty deactivation": ({"deactivated": "", "last_seen": seen(0)}, BANNED),
}


@pytest.fixture
def users(spark):
    rows = (
        user(account_id, **fields)
        for account_id, (fields, _) in enumerate(CASES.values())
    )
    return make_df(spark, rows, STORED_PROFILE)


def test_classification_rules(users):
    type_by_id = dict(classify(users, NOW).select("id", "user_type").collect())
    assert {case: type_by_id[n] for n, case in enumerate(CASES)} == {
        case: expected for case, (_, expected) in CASES.items()
    }


def test_write_respects_max_files_and_does_not_overwrite(users, tmp_path):
    output_path = str(tmp_path / "classified")
    assert write_classified(
        users.repartition(6), output_path, NOW, max_files=2
    ).count() == len(CASES)
    assert len(list_data_files(output_path)) == 2
    with pytest.raises(FileExistsError):
        write_classified(users, output_path, NOW)
