"""Commit markers for exactly-once micro-batch outputs on shared storage.

Every micro-batch writes its outputs and state into fresh folders named
``<epoch>-<attempt>`` and then creates the marker ``_commits/<epoch>``
holding the attempt id (and, optionally, a short note such as the
watermark).  A replayed micro-batch (Spark re-runs the last uncommitted one
after a restart) finds its marker and does nothing; an attempt that died
before its marker is never read.  Nothing is deleted or overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class CommitLog:
    def __init__(self, spark: SparkSession, job_dir: str):
        self.spark = spark
        self.job_dir = job_dir.rstrip("/")
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._root = self._Path(f"{self.job_dir}/_commits")
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    @staticmethod
    def new_attempt() -> str:
        return uuid.uuid4().hex[:12]

    def _read(self, epoch: str) -> str | None:
        path = self._Path(self._root, epoch)
        if not self._fs.exists(path):
            return None
        stream = self._fs.open(path)
        try:
            reader = self.spark._jvm.java.io.BufferedReader(self.spark._jvm.java.io.InputStreamReader(stream))
            return reader.readLine()
        finally:
            stream.close()

    def attempt_of(self, epoch: str) -> str | None:
        text = self._read(epoch)
        return None if text is None else text.split(",", 1)[0]

    def note_of(self, epoch: str) -> str | None:
        text = self._read(epoch)
        return None if text is None or "," not in text else text.split(",", 1)[1]

    def commit(self, epoch: str, attempt: str, note: str | None = None) -> None:
        text = attempt if note is None else f"{attempt},{note}"
        out = self._fs.create(self._Path(self._root, epoch), False)
        try:
            out.write(bytearray(text.encode("ascii")))
        finally:
            out.close()

    def epochs(self) -> list[str]:
        """Names of the committed micro-batches, in order (one directory listing)."""
        if not self._fs.exists(self._root):
            return []
        return sorted(st.getPath().getName() for st in self._fs.listStatus(self._root))

    def committed(self) -> list[tuple[str, str]]:
        """(epoch, attempt) of every committed micro-batch, in epoch order."""
        if not self._fs.exists(self._root):
            return []
        names = sorted(st.getPath().getName() for st in self._fs.listStatus(self._root))
        return [(name, self.attempt_of(name)) for name in names]

    def folder(self, kind: str, epoch: str, attempt: str) -> str:
        return f"{self.job_dir}/{kind}/{epoch}-{attempt}"

    def version_folder(self, kind: str, epoch: str, attempt: str) -> str:
        """Partition-style folder, so all versions of ``kind`` read as one table."""
        return f"{self.job_dir}/{kind}/version={epoch}-{attempt}"

    def committed_folders(self, kind: str) -> list[str]:
        paths = []
        for epoch, attempt in self.committed():
            folder = self.folder(kind, epoch, attempt)
            if self._fs.exists(self._Path(folder)):
                paths.append(folder)
        return paths
