"""Helpers for building input tables and comparing results."""

from __future__ import annotations

import datetime as dt
import io
import math
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout, suppress
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tollbook.plain_sql import load_sql
from tollbook.sources.tables import SCHEMAS

MONDAY = 1_707_091_200

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}
_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def utc_datetime(epoch_seconds: float) -> dt.datetime:
    return dt.datetime.fromtimestamp(epoch_seconds, dt.timezone.utc)


def make_entry(ts: float, client_ip: str = "10.0.0.1", **overrides) -> dict:
    """Build a typed log record from default values and any ``overrides``."""
    return {
        "ts": float(ts),
        "header_size": 1,
        "client_ip": client_ip,
        "response_code": "TCP_MISS/200",
        "response_size": 100,
        "http_method": "GET",
        "url": "http://a.test/",
        "user_name": "-",
        "destination_ip": "DIRECT/192.0.2.1",
        "response_type": "text/html",
        **overrides,
    }


def line(ts: float, client_ip: str = "10.0.0.1", **overrides) -> str:
    """Format a ``make_entry`` record as a raw proxy log line."""
    return " ".join(
        "-" if value is None else str(value)
        for value in make_entry(ts, client_ip, **overrides).values()
    )


def arrow_table(table_name: str, rows: Sequence[dict]) -> pa.Table:
    columns = (column.split(" ") for column in SCHEMAS[table_name].split(", "))
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns]),
    )


def add_rows(data_dir: Path | str, **tables: Sequence[dict]) -> str:
    """Append one Parquet file to each given table, and create any other missing tables as empty."""
    for table_name in SCHEMAS:
        table_dir = Path(data_dir, f"{table_name}.parquet")
        if table_name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            part_file = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
            pq.write_table(
                arrow_table(table_name, tables.get(table_name, [])), part_file
            )
    return str(data_dir)


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(
    data_dir: str, query_name: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a reference SQL query in DuckDB and return its schema, with Spark type names, and its rows."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}', can_have_nan = true)"
            )
        result = conn.sql(load_sql(query_name))
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def sql_rows(data_dir: str, query_name: str) -> list[dict]:
    columns, rows = run_sql(data_dir, query_name)
    return [dict(zip(dict(columns), row)) for row in rows]


def assert_matches_sql(result_df: DataFrame, data_dir: str, query_name: str) -> None:
    columns, rows = run_sql(data_dir, query_name)
    assert result_df.dtypes == columns
    assert_rows_equal(result_df, rows)


def assert_rows_equal(result_df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, including duplicates, with a small tolerance for floats."""

    def sort_key(row: Sequence) -> list:
        return [
            (
                value is None,
                str(value) if value != value else "",
                value if value == value else 0,
            )
            for value in row
        ]

    actual = sorted(map(tuple, result_df.collect()), key=sort_key)
    expected = sorted(map(tuple, expected), key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-14) or (math.isnan(a) and math.isnan(b))
    return a == b


def explain_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def write_files(base_dir: Path, contents: dict[str, bytes]) -> list[Path]:
    for name, data in contents.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes(data)
    return [base_dir / name for name in contents]


class Interrupted(Exception):
    """Raised to simulate a process crash at a chosen step."""


_INTERRUPT_MESSAGE = "Interrupted on purpose"


@contextmanager
def _interrupt_after(owner: object, step: str, calls: int) -> Iterator[None]:
    original = getattr(owner, step)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        result = original(*args, **kwargs)
        if next(call_counter) == calls:
            raise Interrupted(_INTERRUPT_MESSAGE)
        return result

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, step, wrapper)
        yield


@contextmanager
def interrupted_after(owner: object, step: str, calls: int = 1) -> Iterator[None]:
    """Inject a failure after the given number of calls to ``owner.step`` and assert that the block raises it."""
    with _interrupt_after(owner, step, calls), pytest.raises(
        Exception, match=_INTERRUPT_MESSAGE
    ):
        yield


def interrupt_after_each_write(run: Callable[[], object]) -> int:
    """Interrupt ``run`` after its first write, then its second, and so on until it succeeds; return the retry count."""
    for retries in count():
        try:
            with _interrupt_after(DataFrameWriter, "parquet", retries + 1):
                run()
            return retries
        except Exception as error:
            if _INTERRUPT_MESSAGE not in str(error):
                raise


def interrupt_at_every_step(
    run: Callable[[], object], *steps: tuple[object, str]
) -> int:
    """Interrupt and retry ``run`` after each call to one of ``steps`` with a new argument; return the retry count."""
    seen = set()

    def inject_failure(original: Callable) -> Callable:
        def wrapper(owner, argument, **kwargs):
            original(owner, argument, **kwargs)
            if (
                key := re.sub(r"[0-9a-f]{32}|\d:\d\d:[\d.]+", "", argument)
            ) not in seen:
                seen.add(key)
                raise Interrupted(_INTERRUPT_MESSAGE)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for owner, step in steps:
            patch.setattr(owner, step, inject_failure(getattr(owner, step)))
        while True:
            with suppress(Interrupted):
                run()
                return len(seen)
