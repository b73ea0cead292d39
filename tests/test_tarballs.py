"""Reading messages from tar archives and folders made up for the test."""

import io
import tarfile

from pyspark.sql import functions as F
from epistle.sources.files import scan_message_files


def test_folders_are_listed_and_read_by_tasks(spark, tmp_path):
    """The rows are those of Spark's text reader, without a file listing or a task for every few files."""
    # Made-up files: names and bytes that are awkward on purpose.
    files = {
        "a/1.txt": b"From: x\r\n\r\nhi", "a/b c/d+%41/\u00e9.txt": b"Subject: \xff\n\n", "top.txt": b"\xef\xbb\xbfhello\n",
        "a/empty.txt": b"", "a/2.TXT": b"no", "a/3.cat": b"no", "_kept/4.txt": b"no", ".hidden.txt": b"no",
        "_k=v/5.txt": b"yes", "folder.txt/6.txt": b"yes",
    }
    for name, content in files.items():
        (tmp_path / "mail" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "mail" / name).write_bytes(content)
    (tmp_path / "mail" / "gone.txt").symlink_to(tmp_path / "nowhere")
    found = scan_message_files(spark, str(tmp_path / "mail"))
    by_reader = scan_message_files(spark, str(tmp_path / "mai[l]"))
    binary = F.col("content").cast("binary").alias("content")
    rows = {(r.filename, bytes(r.content)) for r in found.select("filename", binary).collect()}
    assert len(rows) == 5
    assert rows == {(r.filename, bytes(r.content)) for r in by_reader.select("filename", binary).collect()}
    assert "Scan text" not in found._jdf.queryExecution().executedPlan().toString()


def test_a_mounted_folder_of_no_message_files_gives_no_rows(spark, tmp_path):
    (tmp_path / "mail").mkdir()
    assert scan_message_files(spark, [str(tmp_path / "mail")]).collect() == []
