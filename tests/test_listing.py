"""Test distributed, recursive file listing."""

from unittest import mock

import pytest
from py4j.clientserver import ClientServerConnection

from blotter.sources.files import Location
from blotter.sources.listing import list_files
from tests.support import rows_of

EDGE_CASE_PATHS = [
    "top",
    "_a/.b/10:30 %20+é",
    "empty/none",
    *[f"deep/{a}/{b}/file" for a in range(4) for b in range(3)],
]


def make_file_tree(spark, root_dir, paths):
    for path in paths:
        (root_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (root_dir / path).write_bytes(b"" if "empty" in path else b"abc")
    return Location(spark, str(root_dir))


@pytest.mark.parametrize("folders_per_task", [0, 3, 256])
def test_lists_each_file_once_regardless_of_folders_per_task(
    spark, tmp_path, folders_per_task
):
    root = make_file_tree(
        spark, tmp_path / "in 100%", [*EDGE_CASE_PATHS, "deep/.file.crc"]
    )
    expected = sorted((path, 0 if "empty" in path else 3) for path in EDGE_CASE_PATHS)
    assert rows_of(list_files(spark, root, folders_per_task)) == expected


def test_listing_falls_back_when_executors_cannot_access_filesystem(
    spark, tmp_path, monkeypatch
):
    root = make_file_tree(spark, tmp_path, EDGE_CASE_PATHS)
    distributed_listing = rows_of(list_files(spark, root))
    monkeypatch.setattr(
        "blotter.sources.listing.arrow_uri", lambda _: "unheard-of://store"
    )
    assert rows_of(list_files(spark, root)) == distributed_listing


def test_driver_avoids_per_file_py4j_calls(spark, tmp_path):
    root = make_file_tree(spark, tmp_path, [f"{i % 50}/{i}" for i in range(10_000)])
    original_send = ClientServerConnection.send_command
    with mock.patch.object(
        ClientServerConnection, "send_command", autospec=True, side_effect=original_send
    ) as send_spy:
        assert list_files(spark, root).count() == 10_000
    assert 0 < send_spy.call_count < 2000


def test_missing_directory_raises_and_empty_directory_returns_no_rows(spark, tmp_path):
    assert list_files(spark, Location(spark, str(tmp_path))).isEmpty()
    with pytest.raises(FileNotFoundError):
        list_files(spark, Location(spark, str(tmp_path / "missing")))
