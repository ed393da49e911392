"""Task-side file output with a staged commit.

Tasks write whole files into a staging folder created for this run, each
under an attempt-specific temporary name that is renamed when complete, so a
retried or speculative task never leaves a partial file behind.  After the
job succeeds the driver moves the committed files into the target folder and
removes the staging folder it created.  Paths may be local or any filesystem
URI PyArrow understands (HDFS, S3, GCS), since executors write directly to
the shared output location.
"""

import datetime
import os
import re
import uuid
from contextlib import contextmanager

from pyarrow import fs as pafs


def filesystem(path: str):
    """(filesystem, path inside it) for a local path or URI.

    Hadoop's names of S3 (s3a, s3n) are understood; an unsupported scheme raises an error.
    """
    if "://" in path and not path.startswith("file://"):
        return pafs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", path))
    return pafs.LocalFileSystem(), os.path.abspath(re.sub("^file:(//)?", "", path))


def new_staging_dir(out_dir: str) -> str:
    """A fresh staging folder beside the output folder, made by this run.

    It keeps the scheme of out_dir, so that tasks write to the same filesystem.
    """
    place = out_dir if "://" in out_dir else filesystem(out_dir)[1]
    staging = place.rstrip("/") + f".staging-{uuid.uuid4().hex[:12]}"
    fs, path = filesystem(staging)
    fs.create_dir(path, recursive=True)
    return staging


class AtomicFile:
    """Writable stream that appears under `final` only when closed cleanly."""

    def __init__(self, fs, final: str, attempt: str):
        self.fs = fs
        self.final = final
        self.tmp = f"{final}.{attempt}.inprogress"
        self.stream = fs.open_output_stream(self.tmp, compression=None, buffer_size=1 << 20)

    def commit(self):
        self.stream.close()
        self.fs.move(self.tmp, self.final)

    def abort(self):
        try:
            self.stream.close()
        finally:
            self.fs.delete_file(self.tmp)


def task_attempt_tag() -> str:
    from pyspark import TaskContext

    ctx = TaskContext.get()
    if ctx is None:
        return uuid.uuid4().hex[:12]
    return f"t{ctx.taskAttemptId()}"


def commit_staged(out_dir: str, staging: str, names) -> None:
    """Move committed files from the run's staging folder into `out_dir`."""
    fs, base = filesystem(out_dir)
    fs.create_dir(base, recursive=True)
    staged = filesystem(staging)[1]
    for name in names:
        fs.move(f"{staged}/{name}", f"{base}/{name}")
    fs.delete_dir(staged)


RUN_NAME = re.compile(r"run-[0-9]{20}-[0-9a-f]{8}")
FINISHED = "_SUCCESS"


@contextmanager
def export_run(folder: str):
    """`with export_run(folder) as run:` write files to `run`, a new folder that readers see once all are written."""
    run = new_run(folder)
    yield run
    finish_run(run)


def new_run(folder: str) -> str:
    """A new folder for the files of one run; latest_run() doesn't give it before finish_run().

    Files of different runs never lie together, so a run that wrote fewer files, or stopped halfway, leaves
    nothing behind that a reader could take for current.
    """
    now = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    run = f"{folder.rstrip('/')}/run-{now}-{uuid.uuid4().hex[:8]}"
    fs, path = filesystem(run)
    fs.create_dir(path, recursive=True)
    return run


def finish_run(run: str) -> None:
    """Make the run current, by an empty file as Spark writes it."""
    fs, path = filesystem(run)
    fs.open_output_stream(f"{path}/{FINISHED}", compression=None).close()


def latest_run(folder: str) -> str | None:
    """Folder of the newest finished run, or None.  Older ones may be deleted once nobody reads them."""
    fs, path = filesystem(folder)
    found = fs.get_file_info(pafs.FileSelector(path, allow_not_found=True))
    for name in sorted((f.base_name for f in found if RUN_NAME.fullmatch(f.base_name)), reverse=True):
        if fs.get_file_info(f"{path}/{name}/{FINISHED}").type == pafs.FileType.File:
            return f"{folder.rstrip('/')}/{name}"
    return None
