"""Sending records to an external target, each until it is accepted once.

A target can't be rolled back, so what it accepted must be known even if the job
stops amid sending. :class:`SendWriter` is a Spark data source whose tasks write
down each answer before they send the next record. A job that is started again
leaves out what these files show as saved, and so does a task that runs again
because its executor was lost.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

KEY = ["source_key", "record_offset"]

ANSWERS = ("source_key string, record_offset bigint, saved boolean, target_id bigint, "
           "message string, cause string, answered_at timestamp")


def _open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """A shared folder as pyarrow sees it; Hadoop writes local paths as ``file:/...``."""
    return fs.FileSystem.from_uri(uri.removeprefix("file:") if "://" not in uri else uri)


class SendWriter(DataSourceArrowWriter):
    """Sends ``batch_rows`` records a call and writes down the answers as they come.

    Each attempt of a task has a file of its own, one JSON object a line. The
    folder must show what was written at once, as shared file systems do; an
    object store shows a file only when its task is done.
    """

    def __init__(self, send: Callable[[pd.DataFrame], pd.DataFrame], folder: str, job: str,
                 batch_rows: int):
        self._send, self._folder, self._job, self._rows = send, folder, job, batch_rows

    def _saved_before(self, files: fs.FileSystem, path: str, task: str) -> set[tuple]:
        """What earlier attempts of this task got saved; a line that was cut off doesn't count."""
        saved = set()
        for info in files.get_file_info(fs.FileSelector(path)):
            if info.base_name.startswith(task):
                with files.open_input_stream(info.path) as lines:
                    for line in lines.read().decode().split("\n")[:-1]:
                        answer = json.loads(line)
                        if answer["saved"]:
                            saved.add((answer["source_key"], answer["record_offset"]))
        return saved

    def _answers(self, part: pd.DataFrame) -> list[dict]:
        try:
            got = self._send(part)[[*KEY, "saved", "target_id", "message", "cause"]]
            rows = got.astype(object).where(got.notna(), None).to_dict("records")
        except Exception as error:  # a failed request fails its records only
            rows = [{"source_key": s, "record_offset": o, "saved": False, "target_id": None,
                     "message": "Target request failed", "cause": str(error)}
                    for s, o in zip(part["source_key"], part["record_offset"])]
        now = datetime.now(timezone.utc).isoformat()
        for row in rows:
            row["record_offset"] = int(row["record_offset"])
            row["target_id"] = None if row["target_id"] is None else int(row["target_id"])
            row["saved"] = bool(row["saved"])
            row["answered_at"] = now
        return rows

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        files, path = _open_folder(self._folder)
        task = f"{self._job}-{TaskContext.get().partitionId()}-"
        saved = self._saved_before(files, path, task)
        with files.open_output_stream(f"{path}/{task}{uuid.uuid4().hex}.json") as log:
            for batch in iterator:
                records = batch.to_pandas()
                if saved:
                    keys = pd.MultiIndex.from_frame(records[KEY])
                    records = records[~keys.isin(saved)]
                for at in range(0, len(records), self._rows):
                    part = records.iloc[at:at + self._rows].reset_index(drop=True)
                    for row in self._answers(part):
                        log.write(json.dumps(row).encode() + b"\n")
                    log.flush()
        return WriterCommitMessage()


def read_answers(spark: SparkSession, folder: str) -> DataFrame:
    """All answers written down in ``folder``; none if nothing was sent yet."""
    try:
        return (spark.read.schema(ANSWERS).option("mode", "DROPMALFORMED").json(folder)
                .where("source_key is not null and record_offset is not null"))
    except AnalysisException:
        return spark.createDataFrame([], ANSWERS)


def send_records(records: DataFrame, send: Callable[[pd.DataFrame], pd.DataFrame], folder: str,
                 batch_rows: int = 1) -> DataFrame:
    """Send the records that ``folder`` doesn't show as saved; returns all its answers.

    ``send`` gets ``batch_rows`` records at a time and returns ``source_key``,
    ``record_offset``, ``saved``, ``target_id``, ``message`` and ``cause`` for each.
    With more than one row a call, records accepted before it raises are sent again.
    """
    spark, job = records.sparkSession, uuid.uuid4().hex
    files, path = _open_folder(folder)
    files.create_dir(path, recursive=True)
    saved = read_answers(spark, folder).where("saved").select(*KEY)

    class Target(DataSource):
        """The target of this one job."""

        @classmethod
        def name(cls) -> str:
            return f"target_{job}"

        def writer(self, schema, overwrite: bool) -> SendWriter:
            return SendWriter(send, folder, job, batch_rows)

    spark.dataSource.register(Target)
    records.join(saved, KEY, "left_anti").write.format(Target.name()).mode("append").save()
    return read_answers(spark, folder)
