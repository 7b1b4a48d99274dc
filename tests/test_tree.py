import os

import pytest

from quayside import jobs
from quayside.sources.folders import list_tree, read_corpora
from tests.support import tuples


def add_files(root, *paths):
    for path in paths:
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_text(path)


def make_unlistable(directory):
    """Create a file with a non-UTF-8 name so that traversing this directory fails."""
    directory.mkdir(parents=True, exist_ok=True)
    os.close(os.open(os.fsencode(directory) + b"/\xff", os.O_CREAT))


def test_filter_pushdown_prunes_directories(spark, tmp_path):
    add_files(tmp_path, "one/src/a.py", "one/b.py", "other/src/c.py", "loose.py")
    make_unlistable(tmp_path / "two/docs")

    def list_paths(condition):
        return tuples(list_tree(spark, str(tmp_path)).filter(condition), "path")

    assert list_paths("corpus IN ('one', 'none', '..', 'two/docs')") == [
        ("b.py",),
        ("src/a.py",),
    ]
    assert list_paths("corpus LIKE 'ot%'") == [("src/c.py",)]
    assert list_paths("path LIKE 'src/%'") == [("src/a.py",), ("src/c.py",)]
    with pytest.raises(Exception, match="UnicodeDecodeError"):
        list_paths("corpus <> 'one'")


def test_listing_is_reusable_across_filtered_and_unfiltered_queries(spark, tmp_path):
    add_files(tmp_path, "one/a.py", "two/b.py")
    entries_df = list_tree(spark, str(tmp_path))
    assert tuples(entries_df.filter("corpus = 'one'"), "path") == [("a.py",)]
    assert tuples(entries_df, "path") == [("a.py",), ("b.py",)]


def test_scan_skips_ignored_directories_and_unselected_corpora(spark, data, tmp_path):
    add_files(tmp_path, "task/a.py", "task/.github/b.yml")
    for directory in ("task/.git", "task/lib/venv/site", "unasked"):
        make_unlistable(tmp_path / directory)
    scanned_df = jobs.scan_corpus(spark, data, tree=str(tmp_path), corpora=["task"])
    assert tuples(scanned_df, "path") == [(".github/b.yml",), ("a.py",)]


def test_large_corpus_listing_is_split_across_tasks(spark, tmp_path):
    paths = [f"{a}/{b}/{c}.txt" for a in range(5) for b in range(5) for c in range(2)]
    add_files(tmp_path / "large", *paths)
    unlisted_dirs = tuples(list_tree(spark, str(tmp_path), budget=3), "path", "kind")
    assert unlisted_dirs == [(f"{a}/", "unlisted") for a in range(5)]
    files_df = read_corpora(spark, str(tmp_path), budget=3)
    assert tuples(files_df, "path", "content") == [
        (path, path.encode()) for path in paths
    ]
