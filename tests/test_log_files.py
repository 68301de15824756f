"""Test reading log files by path and from archives. Corrupt data is synthetic."""

import gzip
import random
import re
import uuid
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.brute_force import split_lines
from tests.support import assert_rows_equal, explain_plan, read_table_rows, write_files
from tollbook import file_lines, list_files, read_lines
from tollbook.sources import file_access, log_files
from tollbook.sources.listing import absolute_path
from tollbook.sources.tables import read_table

VALID_UTF8_FRAGMENTS = [
    b"\n",
    b"\r",
    b"\r\n",
    b"a",
    b"b c",
    b"\x00",
    b"\xef\xbb\xbf",
    "é€😀\u2028\x85".encode(),
]
INVALID_UTF8_FRAGMENTS = [
    b"\xff",
    b"\xe2\x82",
    b"\xf0\x9f",
    b"\xc0\x80",
    b"\xed\xa0\x80",
    b"\x80",
]


def expected_lines(files):
    return [
        (str(path), text)
        for path in files
        for text in split_lines(path.name, path.read_bytes())
    ]


@pytest.fixture
def remote(spark, tmp_path):
    """Mount ``tmp_path`` on ViewFs and return a URI that only Hadoop can resolve."""
    mount_table = f"t{uuid.uuid4().hex}"
    spark.sparkContext._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./logs", tmp_path.as_uri()
    )
    return f"viewfs://{mount_table}/logs"


def test_all_readers_return_same_lines_regardless_of_file_names(
    spark, data_dir, tmp_path
):
    archive = {
        row["file_path"]: row["file_bytes"]
        for row in read_table_rows(data_dir, "log_files")
    }
    files = write_files(tmp_path, archive)
    expected = expected_lines(files)
    assert_rows_equal(read_lines(spark, tmp_path), expected)
    assert_rows_equal(read_lines(spark, files), expected)
    assert_rows_equal(file_lines(list_files(spark, tmp_path)), expected)
    expected_relative = [
        (str(Path(path).relative_to(tmp_path)), text) for path, text in expected
    ]
    assert_rows_equal(
        file_lines(read_table(spark, data_dir, "log_files")), expected_relative
    )


def test_invalid_utf8_and_mixed_line_endings_read_consistently_across_file_systems(
    spark, tmp_path, remote
):
    data = b"".join(
        random.Random(3).choices(VALID_UTF8_FRAGMENTS + INVALID_UTF8_FRAGMENTS, k=4000)
    )
    expected = expected_lines(write_files(tmp_path, {"a.log": data}))
    assert_rows_equal(
        read_lines(spark, [tmp_path, remote]),
        expected + [(f"{remote}/a.log", text) for _, text in expected],
    )


@pytest.mark.parametrize(
    "name",
    [
        *["at-10:00.log", "_day=1/a.log", "day=1/a.log", "a.log._COPYING_"],
        *["_metadata", "a.bz2", "{a,b}*?\\.log", "ü%41.log"],
    ],
)
def test_files_with_special_names_are_read_exactly_once(spark, tmp_path, name):
    files = write_files(tmp_path, {name: b"one\n", "other.log": b"two\n"})
    assert_rows_equal(read_lines(spark, tmp_path), expected_lines(files))
    assert_rows_equal(read_lines(spark, files), expected_lines(files))


def test_repeated_input_paths_are_not_deduplicated(spark, tmp_path):
    visible_file, hidden_file, other_file = write_files(
        tmp_path, {"a/x.log": b"1\n", "a/.y.log": b"2\n", "a-b/z.log": b"3\n"}
    )
    paths = [
        visible_file,
        hidden_file,
        f"file://{visible_file}",
        tmp_path / "a",
        f"{tmp_path}/",
        hidden_file,
    ]
    assert_rows_equal(
        read_lines(spark, paths),
        expected_lines([visible_file, hidden_file] * 4 + [other_file]),
    )


def test_globs_match_hidden_files_and_literal_paths_take_precedence(spark, tmp_path):
    contents = {
        "a/x1.log": b"1\n",
        "a/x[1].log": b"2\n",
        "b/_y.log": b"3\n",
        "b/z.txt": b"4\n",
    }
    files = write_files(tmp_path, contents)
    assert_rows_equal(
        read_lines(spark, f"{tmp_path}/*/*.log"), expected_lines(files[:3])
    )
    assert_rows_equal(
        read_lines(spark, f"{tmp_path}/a/x[1].log"), expected_lines(files[1:2])
    )


@pytest.mark.parametrize(
    "missing", ["b.log", "_b.log", "*.gz", "nowhere/*.log", "a.log/*"]
)
def test_missing_path_raises_before_reading(spark, tmp_path, missing):
    files = write_files(tmp_path, {"a.log": b"1\n"})
    with pytest.raises(FileNotFoundError, match="No such log file"):
        read_lines(spark, [*files, tmp_path / missing])


@pytest.mark.parametrize("name", ["a.log.gz", "_a.log.gz"])
@pytest.mark.parametrize(
    "data",
    [b"not packed at all\n", gzip.compress(b"line\n" * 99, mtime=0)[:-12]],
    ids=len,
)
def test_corrupt_gzip_raises_on_read(spark, tmp_path, name, data):
    with pytest.raises(Exception, match=r"a\.log\.gz"):
        read_lines(spark, write_files(tmp_path, {name: data})).collect()


def test_lists_and_reads_files_on_remote_file_system(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "a/x [1].log": b"1\n",
            "a/deep/y.log.gz": gzip.compress(b"2\n"),
            "b/z.log": b"3\n",
        },
    )
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.fleet.link./logs", tmp_path.as_uri()
    )
    logs_uri = "viewfs://fleet/logs"
    x = (f"{logs_uri}/a/x [1].log", "1")
    y = (f"{logs_uri}/a/deep/y.log.gz", "2")
    z = (f"{logs_uri}/b/z.log", "3")
    assert_rows_equal(
        read_lines(spark, [f"{logs_uri}/a", f"{logs_uri}/*/*.log"]), [x, y, x, z]
    )
    assert_rows_equal(list_files(spark, f"{logs_uri}/b"), [(z[0], 2)])
    with pytest.raises(FileNotFoundError):
        read_lines(spark, f"{logs_uri}/b/z.log/*")


@pytest.mark.parametrize("name", ["_a.log", "deep/.a.log", "_deep/a.log", "a.log.bz2"])
def test_remote_read_rejects_file_names_spark_would_skip_or_misread(
    spark, tmp_path, remote, name
):
    write_files(tmp_path, {"b.log": b"1\n", "_SUCCESS": b""})
    assert read_lines(spark, remote).count() == 1
    write_files(tmp_path, {name: b"2\n"})
    with pytest.raises(OSError, match=name.split("/")[0]):
        read_lines(spark, remote)


def test_jvm_call_count_does_not_grow_with_file_count(
    spark, tmp_path, remote, monkeypatch
):
    client = spark.sparkContext._gateway._gateway_client
    command_types = []
    original_send = client.send_command
    monkeypatch.setattr(
        client,
        "send_command",
        lambda cmd, **kwargs: command_types.append(cmd[0])
        or original_send(cmd, **kwargs),
    )

    def count_jvm_calls(num_files):
        write_files(tmp_path, {f"{n % 3}/{n}.log": b"1\n" for n in range(num_files)})
        command_types.clear()
        assert list_files(spark, [tmp_path, remote]).count() == 2 * num_files
        return command_types.count("c")

    assert 0 < count_jvm_calls(3) >= count_jvm_calls(300)


@pytest.mark.parametrize("neighbours", [0, 40])
def test_reads_padded_gzip_regardless_of_file_name_and_file_count(
    spark, tmp_path, neighbours
):
    padded_gzip = gzip.compress(b"1\n") + bytes(512)
    files = write_files(
        tmp_path,
        {
            "a.log.gz": padded_gzip,
            "_b.log.GZ": padded_gzip,
            **{f"{n}.log": b"" for n in range(neighbours)},
        },
    )
    assert_rows_equal(read_lines(spark, tmp_path), expected_lines(files))


def test_directory_of_small_files_reads_same_as_explicit_paths(spark, tmp_path):
    files = write_files(
        tmp_path, {f"{n % 3}/{n}.log": b"line %d\r\n" % n for n in range(50)}
    )
    assert_rows_equal(read_lines(spark, [tmp_path, *files]), expected_lines(files * 2))


def test_reports_and_skips_checksum_files_but_reads_logs_with_crc_suffix(
    spark, tmp_path, caplog
):
    write_files(tmp_path, {"a.log": b"3\n", ".a.log.crc": b"4\n"})
    spark.range(3).selectExpr("string(id)").write.text(str(tmp_path / "written"))
    assert_rows_equal(read_lines(spark, tmp_path).select("line"), "01234")
    assert "Hadoop checksum files" in caplog.text


def test_large_files_are_split_across_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(log_files, "RANGE_BYTES", 100)
    monkeypatch.setattr(log_files, "SMALLEST_SHARE", 100)
    data = b"".join(random.Random(4).choices(VALID_UTF8_FRAGMENTS, k=1500))
    files = write_files(
        tmp_path, {"_large.log": data, "large.log.gz": gzip.compress(data)}
    )
    assert_rows_equal(read_lines(spark, tmp_path), expected_lines(files))
    assert_rows_equal(file_lines(list_files(spark, tmp_path)), expected_lines(files))


def test_gzip_input_is_shuffled_only_when_file_sizes_are_skewed(
    spark, tmp_path, monkeypatch
):
    def has_text_shuffle(lines_df):
        return re.search(r"Exchange\nInput .*\b(text|line)#", explain_plan(lines_df))

    monkeypatch.setattr(log_files, "SMALLEST_SHARE", 1)
    compressed = gzip.compress(b"line\n")
    files = write_files(
        tmp_path,
        {
            f"{n}.log.gz": compressed
            for n in range(spark.sparkContext.defaultParallelism)
        },
    )
    assert not has_text_shuffle(read_lines(spark, files))
    files += write_files(tmp_path, {"heavy.log.gz": compressed * 1000})
    assert has_text_shuffle(read_lines(spark, files))
    assert_rows_equal(read_lines(spark, files), expected_lines(files))


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.sampled_from(VALID_UTF8_FRAGMENTS + INVALID_UTF8_FRAGMENTS), max_size=25
    ),
    st.integers(1, 9),
    st.integers(1, 4),
)
def test_byte_ranges_yield_each_line_exactly_once(
    tmp_path_factory, fragments, range_size, buffer_size
):
    path = tmp_path_factory.getbasetemp() / "ranges.log"
    path.write_bytes(data := b"".join(fragments))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(file_access, "_PROBE_BYTES", buffer_size)
        patch.setattr(file_access, "BLOCK_CHARS", buffer_size)
        offsets = range(0, len(data), range_size)
        blocks = [
            block
            for offset in offsets
            for block in file_access.range_blocks(
                str(path), offset, offset + range_size
            )
        ]
    assert [text for block in blocks for text in block.split("\n")] == split_lines(
        path.name, data
    )


@pytest.mark.parametrize(
    ("path", "working_dir", "absolute"),
    [
        ("logs/../a.log", "file:/home/ann", "/home/ann/a.log"),
        ("file:/var/a.log", "hdfs://cluster/user/ann", "/var/a.log"),
        ("a.log", "hdfs://cluster/user/ann", "hdfs://cluster/user/ann/a.log"),
        ("/logs/", "hdfs://cluster/user/ann", "hdfs://cluster/logs"),
    ],
)
def test_paths_resolve_against_the_default_file_system(path, working_dir, absolute):
    assert absolute_path(path, working_dir) == absolute
