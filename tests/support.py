"""Helpers for building test tables and comparing results."""

import io
import json
import sys
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path
from urllib.error import HTTPError
from urllib.response import addinfourl

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollcall import schemas
from rollcall.sources.service import ProfileService, Reply

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1
INT_MAX = 2**31 - 1

SCHEMAS = {
    "users": schemas.STORED_PROFILE,
    "responses": schemas.RESPONSE,
    "crawl_runs": schemas.CRAWL_RUN,
    "id_lines": schemas.ID_LINE,
    "name_searches": schemas.NAME_SEARCH,
    "cities": schemas.CITY,
    "countries": schemas.COUNTRY,
}


def arrow(rows, schema):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark, rows, schema):
    """Create a DataFrame from dicts or tuples. Missing fields are null."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = (
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    )
    return spark.createDataFrame(arrow(records, schema), schema)


def make_ids_df(spark, ids):
    return make_df(spark, ((value,) for value in ids), "id long")


def write_tables(data_dir, **tables):
    """Write all crawl tables as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow(tables.get(name, ()), schema), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def user(account_id, run_id=1, **fields):
    return {"id": account_id, "run_id": run_id, **fields}


def seen(time, platform=None):
    return {"time": time, "platform": platform}


def run(run_id, start_id=0, id_count=0, **fields):
    defaults = {
        "kind": "range",
        "state": "pending",
        "started_ms": 1000 + run_id,
        "slots": 2,
    }
    return {
        "run_id": run_id,
        "start_id": start_id,
        "id_count": id_count,
        **defaults,
        **fields,
    }


def make_id_lines(run_id, lines):
    return [
        {"run_id": run_id, "line_no": n, "line": str(line)}
        for n, line in enumerate(lines, 1)
    ]


def body(users, photos_dates=(), errors=(), **extra_fields):
    """Build a JSON response body. Each user may be a dict or just an id."""
    entries = [{"id": entry} if isinstance(entry, int) else entry for entry in users]
    response = {"users": entries, "photos_dates": list(photos_dates)}
    return json.dumps(
        {"response": response, "execute_errors": list(errors), **extra_fields}
    )


def call(
    response_id, text=None, run_id=1, request_no=0, status=200, at_us=None, key="key-a"
):
    """Build a row for a recorded API call. Credential labels are synthetic."""
    since_epoch = timedelta(microseconds=response_id * 1000 if at_us is None else at_us)
    return {
        "response_id": response_id,
        "run_id": run_id,
        "request_no": request_no,
        "credential": key,
        "sent_at": datetime(1970, 1, 1, tzinfo=UTC) + since_epoch,
        "status": status,
        "body": text,
    }


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple(map(_to_hashable, value.values()))
    if isinstance(value, list):
        return ("list", *map(_to_hashable, value))
    return round(value, 12) if isinstance(value, float) else value


def to_multiset(result):
    """Return the rows of a DataFrame or Arrow table as a multiset of tuples."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return Counter(map(_to_hashable, table.to_pylist()))


def column(result, name):
    return result.select(name).toArrow()[0].to_pylist()


def run_sql(data_dir, statement):
    """Run DuckDB SQL over the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(result, data_dir, statement):
    actual = result.toArrow()
    expected = run_sql(data_dir, statement)
    assert actual.column_names == expected.column_names
    assert to_multiset(actual) == to_multiset(expected)


def physical_plan(result):
    return result._jdf.queryExecution().executedPlan().toString()


def list_data_files(directory):
    return sorted(path for path in Path(directory).rglob("part-*") if path.is_file())


class FakeService(ProfileService):
    """Fake profile service that returns id-only users by default and logs its calls to a file.

    Requests are keyed by their first id. ``replies`` maps that id to a list with one reply per
    attempt; further attempts reuse the last reply. The credentials are synthetic.
    """

    def __init__(self, log_path, replies=None, waits=False, slots=8):
        self.log = Path(log_path)
        self.replies = replies or {}
        self.waits = waits
        self.slots = slots

    def credential(self, slot):
        if slot >= self.slots:
            raise ValueError("too few credentials")
        return f"key-{slot}"

    def call(self, credential, request, attempt):
        first_id = request["ids"][0]
        with self.log.open("a") as log_file:
            log_file.write(
                json.dumps([credential, first_id, datetime.now(UTC).timestamp()]) + "\n"
            )
        replies = self.replies.get(first_id, [Reply(200, body(request["ids"]))])
        reply = replies[min(attempt, len(replies) - 1)]
        if isinstance(reply, Exception):
            raise reply
        return reply

    def transport(self, request, timeout):
        """Stub ``urlopen`` for URLs that end in ``=`` followed by comma-separated ids."""
        ids = [int(raw_id) for raw_id in request.full_url.rpartition("=")[2].split(",")]
        reply = self.call(request.get_header("Authorization"), {"ids": ids}, 0)
        content = io.BytesIO(reply.body.encode())
        if reply.status != 200:
            raise HTTPError(request.full_url, reply.status, "", None, content)
        return addinfourl(content, None, request.full_url, reply.status)

    def calls(self):
        """Return the credential, first id and timestamp of each logged call."""
        lines = self.log.read_text().splitlines() if self.log.exists() else []
        return [tuple(json.loads(line)) for line in lines]

    def asked(self):
        return sorted(first_id for _, first_id, _ in self.calls())
