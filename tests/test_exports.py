"""Test daily log consolidation and the pseudonymised export. Keys, users and malformed lines are synthetic."""

import gzip
import hmac
import json
import re
from collections import Counter, defaultdict

import pytest

from tests import brute_force
from tests.support import (
    add_rows,
    assert_rows_equal,
    utc_datetime,
    interrupted_after,
    line,
    read_table_rows,
)
from tollbook import analyze_paths
from tollbook.plans.upkeep import consolidation
from tollbook.plans.upkeep.consolidation import consolidate_log_files
from tollbook.plans.upkeep.pseudonyms import pseudonymise, pseudonymised_log_export
from tollbook.sources.storage import StoragePath


def read_exported_logs(state_dir):
    return {
        path: brute_force.split_lines(path.name, path.read_bytes())
        for path in state_dir.glob("export/logs/**/*.gz")
    }


def parse_line_date(text):
    ts = brute_force.parse(text).ts
    return utc_datetime(ts).date() if 0 <= ts < 253_402_300_800 else None


def test_consolidated_daily_logs_match_brute_force(spark, data_dir, tmp_path):
    line_counts_by_dir = defaultdict(Counter)
    sources_by_day = defaultdict(list)
    rejected = []
    for path, lines in brute_force.read_lines_by_file(data_dir).items():
        line_counts_by_dir[path.rpartition("/")[0]] |= Counter(
            filter(brute_force.parse, lines)
        )
        for text in lines:
            (
                sources_by_day[parse_line_date(text)]
                if brute_force.parse(text)
                else rejected
            ).append((path, text))
    deduplicated_by_day = defaultdict(list)
    for text in sum(line_counts_by_dir.values(), Counter()).elements():
        deduplicated_by_day[parse_line_date(text)].append(text)
    expected = [
        (
            day,
            len(dict(source_lines)),
            len(source_lines),
            len(deduplicated_by_day[day]),
            sum(brute_force.parse(text).size for text in deduplicated_by_day[day]),
        )
        for day, source_lines in sources_by_day.items()
    ]
    assert_rows_equal(consolidate_log_files(spark, data_dir, tmp_path), expected)

    logs = read_exported_logs(tmp_path)
    exported_counts = Counter(
        (path.parent.name, text) for path, lines in logs.items() for text in lines
    )
    assert exported_counts == Counter(
        (f"day={day or 'undated'}", text)
        for day, lines in deduplicated_by_day.items()
        for text in lines
    )
    assert all(
        lines == sorted(lines, key=lambda text: brute_force.parse(text).ts)
        for lines in logs.values()
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/export/quarantine").dropna().drop("reason"),
        rejected,
    )


def test_consolidation_is_idempotent_on_retry_and_rejects_changed_input(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(consolidation, "_COPIES_PER_ROW", 2)
    lines_by_path = {
        "a/1.log": [line(1)] * 5,
        "a/2.log.gz": [line(1), line(2)],
        "b/1.log": [line(1)],
    }
    bytes_by_path = {
        path: (gzip.compress if path.endswith("gz") else bytes)(
            "\n".join(lines).encode()
        )
        for path, lines in lines_by_path.items()
    }
    files = [
        {"file_path": path, "delivered_at": utc_datetime(0), "file_bytes": data}
        for path, data in bytes_by_path.items()
    ]
    data_dir = add_rows(tmp_path / "data", log_files=files)
    state_dir = tmp_path / "state"
    with interrupted_after(StoragePath, "write_text"):
        consolidate_log_files(spark, data_dir, state_dir)
    for _ in range(2):
        assert_rows_equal(
            consolidate_log_files(spark, data_dir, state_dir),
            [(utc_datetime(0).date(), 3, 8, 7, 707)],
        )
    assert_rows_equal(
        analyze_paths(spark, state_dir / "export" / "logs"),
        [brute_force.compute_report_metrics([line(1)] * 6 + [line(2)])],
    )
    with pytest.raises(FileExistsError, match="other input"):
        consolidate_log_files(
            spark,
            add_rows(data_dir, log_files=[{**files[0], "file_path": "c/1.log"}]),
            state_dir,
        )


def test_pseudonymised_export_preserves_metrics(spark, data_dir, tmp_path):
    lines = [row["line"] for row in read_table_rows(data_dir, "log_lines")]
    records = brute_force.parse_records(lines)
    for _ in range(2):
        result_df = pseudonymised_log_export(
            spark, data_dir, tmp_path, key="made-up key"
        )
    exported_lines = sum(read_exported_logs(tmp_path).values(), [])
    assert all(len(re.findall(r"\S+", text, re.ASCII)) == 10 for text in exported_lines)
    assert_rows_equal(
        result_df.selectExpr("ts", "client_ip", "header_size + response_size"),
        brute_force.parse_records(exported_lines),
    )

    before = brute_force.compute_report_metrics(lines)
    after = analyze_paths(spark, tmp_path / "export" / "logs").first()
    assert (after[1], *after[3:]) == (before[1], *before[3:])
    client_counts, pseudonym_counts = (
        Counter(record.client_ip for record in dataset)
        for dataset in (records, brute_force.parse_records(exported_lines))
    )
    assert sorted(client_counts.values()) == sorted(
        pseudonym_counts.values()
    ) and client_counts.keys() & pseudonym_counts.keys() <= {"-"}
    summary = (tmp_path / "export" / "summary.json").read_text()
    assert (
        json.loads(summary)["lines_left_out"] == len(lines) - len(records)
        and "made-up key" not in summary
    )


@pytest.mark.parametrize("key", ["one key", "another" * 20])
def test_pseudonymise_hashes_or_redacts_sensitive_fields(spark, key):
    def make_pseudonym(column, value):
        column_key = hmac.digest(key.encode(), column.encode(), "sha256")
        return f"{column[0]}-{hmac.new(column_key, value.encode(), 'sha256').hexdigest()[:32]}"

    cases = {
        line(1.5, "é", user_name="é", url="https://ann:pw@A.test:8/private?q"): line(
            1.5,
            make_pseudonym("client_ip", "é"),
            user_name=make_pseudonym("user_name", "é"),
            url="a.test",
        ),
        line(2, "-", user_name="ann", url="/two words"): line(
            2,
            "-",
            user_name=make_pseudonym("user_name", "words"),
            url="-",
            destination_ip="-",
            response_type="-",
        ),
        "cut off": None,
    }
    lines_df = spark.createDataFrame(
        list(enumerate(cases)), "line_id bigint, line string"
    )
    assert_rows_equal(pseudonymise(lines_df, key), enumerate(cases.values()))


def test_export_requires_secret_key_and_rejects_key_change(spark, awkward, tmp_path):
    with pytest.raises(ValueError, match="secret key"):
        pseudonymised_log_export(spark, awkward, tmp_path)
    pseudonymised_log_export(spark, awkward, tmp_path, key="first")
    with pytest.raises(FileExistsError):
        pseudonymised_log_export(spark, awkward, tmp_path, key="second")
