"""File listing helpers of the folder sources."""

import datetime as dt

import pytest
from pyarrow import fs as pafs

from warcweave.sources import listing
from warcweave.sources.listing import Listed, is_hidden, list_files, open_input, pack_by_size, shared_out


def test_hidden_names():
    assert is_hidden("_SUCCESS") and is_hidden("a/_b.txt")
    assert not is_hidden("a/b.txt") and not is_hidden("a b/ö.pdf") and not is_hidden("a/.tmp/x")


def test_pack_by_size_keeps_order_and_bounds_groups():
    now = dt.datetime(2015, 2, 14, tzinfo=dt.timezone.utc)
    files = [Listed(f"/r/{i}", str(i), size, now) for i, size in enumerate([5, 5, 20, 1, 1, 1])]
    groups = pack_by_size(files, 10)
    assert [[f.relative for f in g] for g in groups] == [["0", "1"], ["2"], ["3", "4", "5"]]
    assert [f for g in groups for f in g] == files


def test_list_files_recursive_sorted_and_hidden(tmp_path):
    (tmp_path / "b").mkdir()
    (tmp_path / "b" / "z.txt").write_bytes(b"z")
    (tmp_path / "a.txt").write_bytes(b"")
    (tmp_path / ".hidden").write_bytes(b"h")
    assert [f.relative for f in list_files(str(tmp_path))] == ["a.txt", "b/z.txt"]
    assert [f.relative for f in list_files(str(tmp_path), include_hidden=True)] == [".hidden", "a.txt", "b/z.txt"]
    assert [f.relative for f in list_files("file:" + str(tmp_path))] == ["a.txt", "b/z.txt"]


def test_patterns_and_lists(tmp_path):
    for name in ("a1/x.warc", "a2/x.warc", "b/y.warc", "b/c/Z.warc", "q?/z"):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(b"z")

    def found(*items: str) -> list[str]:
        return [x.relative for x in list_files(",".join(f"{tmp_path}/{x}" for x in items))]

    assert found("a?") == ["a1/x.warc", "a2/x.warc"]
    assert found("a[^1]/*", "b") == ["a2/x.warc", "b/c/Z.warc", "b/y.warc"]
    assert found("{a1,b}/*.warc") == ["a1/x.warc", "b/y.warc"]
    assert found("a1", "a*", "a1/x.warc") == found("a*")
    assert found("a1") == ["x.warc"]
    assert found("*", "?*") == [x.relative for x in list_files(str(tmp_path))]
    with pytest.raises(FileNotFoundError):
        found("a1", "nothing*")


def test_paths_keep_their_scheme(monkeypatch):
    """A file system without local paths stands in for a cluster's."""
    memory = pafs._MockFileSystem()
    memory.create_dir("bucket/crawl")
    with memory.open_output_stream("bucket/crawl/a.warc") as out:
        out.write(b"WARC")
    monkeypatch.setattr(listing, "open_fs", lambda uri: (memory, uri.split("://")[1]))
    assert [(x.path, x.relative) for x in list_files("store://bucket/crawl")] == [("store://bucket/crawl/a.warc", "a.warc")]
    assert open_input("store://bucket/crawl/a.warc").read() == b"WARC"


def test_small_files_share_tasks():
    day = dt.datetime(2020, 1, 1, tzinfo=dt.UTC)
    files = [Listed(f"/a/{i}", f"{i}", size, day) for i, size in enumerate([1000] * 2000 + [10**9, 5, 10**9])]
    groups = shared_out(files)
    assert [f for group in groups for f in group] == files
    assert len(groups) < 20 and all(len(group) == 1 or sum(f.size for f in group) <= 128 << 20 for group in groups)
    assert shared_out([]) == [] and len(shared_out(files[:128])) == 128
