"""The positions store: Parquet files by UTC event day, which an ingest can append to while old rows go.

Layout under the store root::

    fixes/part=appends/event_day=20089/part-....parquet
    fixes/part=20088-5e6f7a8b/event_day=20088/...
    states/00000001.json

Fixes from the year 10000 on are mostly milliseconds sent as seconds. Each is on
a day of its own, so that their folders soon outnumber all others, and every
listing of the store pays for them. A store that an ingest fills should keep
them in one folder (``far_days_together``).

Appends only add files, which readers see at once. A purge or compaction writes
what replaces some files as a part of its own, and then commits a new state: a
small file that names the parts to read, the files they replace, and the time
before which nothing is read. So readers see all of it or nothing, rows
appended meanwhile stay, and an interrupted run leaves the store as it was. Of
two runs that commit the same state number, the later one starts again.

The store never deletes a file: :meth:`PositionStore.superseded` lists what is
not read any more, for whoever owns the storage to remove.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.keys import event_day
from ..schema import POSITIONS_COLUMNS, POSITIONS_SCHEMA
from ..session import configure
from .files import path_exists

# Writes up to this many rows hash whole days over the cores instead of
# letting adaptive execution rebalance them.
SMALL_WRITE_ROWS = 2_000_000
APPENDS = "appends"
# The first day of the year 10000, whose folder can also hold all later days.
FAR_DAY = 253402300800 // 86400
NOTHING_REPLACED = {"keep_from": None, "parts": [APPENDS], "replaced": []}

FILE = "_metadata.file_path"


def _day_of(path: str) -> int:
    """The event day in the path of a file or the name of a replacing part."""
    return int(re.search(r"(?:event_day=|^)(-?\d+)", path)[1])


def _folder_day(day: int) -> int:
    """The day whose folder holds the fixes of ``day`` if far days are together."""
    return min(day, FAR_DAY)


def _within_store(path: str) -> str:
    """A data file's part, day and name."""
    return "/".join(path.split("/")[-3:])


def with_event_day(df: DataFrame) -> DataFrame:
    """The ten position columns plus ``event_day = floor(ts_unix / 86400)``."""
    return df.select(*POSITIONS_COLUMNS, event_day("ts_unix").alias("event_day"))


class PositionStore:
    """Date-partitioned positions table with append, purge and compaction.

    With ``far_days_together`` appends put all days from the year 10000 on into one
    folder, which counts as one day in maintenance. Stores are read alike, however they were written.
    """

    def __init__(self, spark: SparkSession, root: str, far_days_together: bool = False):
        self.spark = configure(spark)
        self.far_days_together = far_days_together
        self.root = root.rstrip("/")
        self.fixes = f"{self.root}/fixes"
        self._state_number = 0

    # The state: which files count.

    def _hadoop(self, path: str):
        hadoop_path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path

    def _state_path(self, number: int) -> str:
        return f"{self.root}/states/{number:08d}.json"

    def _state(self) -> dict:
        """The newest committed state. Numbers only grow, so the search starts from the last one seen."""
        folder = f"{self.root}/states"
        if not self._state_number and path_exists(self.spark, folder):
            fs, path = self._hadoop(folder)
            names = [s.getPath().getName() for s in fs.listStatus(path)]
            self._state_number = max((int(n[:8]) for n in names if re.fullmatch(r"\d{8}\.json", n)), default=0)
        while path_exists(self.spark, self._state_path(self._state_number + 1)):
            self._state_number += 1
        if not self._state_number:
            return NOTHING_REPLACED
        lines = self.spark.read.text(self._state_path(self._state_number), wholetext=True).collect()
        return json.loads(lines[0][0])

    def _commit(self, after: int, state: dict) -> bool:
        """Make ``state`` the one that follows number ``after``; false if another run was faster."""
        fs, target = self._hadoop(self._state_path(after + 1))
        _, draft = self._hadoop(f"{self.root}/drafts/{uuid.uuid4().hex}.json")
        stream = fs.create(draft, False)
        stream.write(bytearray(json.dumps(state).encode()))
        stream.close()
        fs.mkdirs(target.getParent())
        # A rename shows the file whole, and by default does not replace another one.
        files = self.spark.sparkContext._jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), fs.getConf())
        options = self.spark.sparkContext._gateway.new_array(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Options.Rename, 0)
        try:
            files.rename(fs.makeQualified(draft), fs.makeQualified(target), options)
        except Exception as error:
            if "FileAlreadyExists" in str(error):
                return False
            raise
        return True

    # Reads and writes.

    def exists(self) -> bool:
        return path_exists(self.spark, f"{self.fixes}/part={APPENDS}")

    def _read(self, state: dict, folders: list[str]) -> DataFrame:
        schema = T.StructType(POSITIONS_SCHEMA.fields + [T.StructField("event_day", T.LongType())])
        if not folders:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).option("basePath", self.fixes).parquet(*folders)
        if state["replaced"]:
            rows = rows.filter(~F.col(FILE).isin(state["replaced"]))
        if state["keep_from"] is not None:
            rows = rows.filter((F.col("event_day") >= _folder_day(state["keep_from"] // 86400)) & (F.col("ts_unix") >= state["keep_from"]))
        return rows

    def _read_all(self, state: dict) -> DataFrame:
        if not self.exists():
            raise FileNotFoundError(f"no positions under {self.root}")
        return self._read(state, [f"{self.fixes}/part={p}" for p in state["parts"]])

    def read(self, with_day: bool = False) -> DataFrame:
        """The stored rows (ten columns, plus ``event_day`` if asked)."""
        rows = self._read_all(self._state())
        return with_event_day(rows) if with_day else rows.select(*POSITIONS_COLUMNS)

    def read_days(self, days) -> DataFrame:
        """Rows of the given event days only (ten columns plus ``event_day``),
        listing nothing but those day folders."""
        if not self.exists():
            raise FileNotFoundError(f"no positions under {self.root}")
        state, days = self._state(), {_folder_day(d) for d in days}
        wanted = [folder for day, folder in self._day_folders(state) if _folder_day(day) in days]
        return with_event_day(self._read(state, wanted))

    def read_with_versions(self) -> tuple[DataFrame, dict[int, str]]:
        """The stored rows with the ``event_day`` of their folder, and for each of these days a digest that changes with its files.

        Both come from one listing, so that rows appended later are in neither.
        """
        state = self._state()
        rows = self._read_all(state)
        oldest = -(1 << 62) if state["keep_from"] is None else _folder_day(state["keep_from"] // 86400)
        files = {_within_store(f) for f in rows.inputFiles()} - {_within_store(f) for f in state["replaced"]}
        digests = {}
        for file in sorted(files):
            if _day_of(file) >= oldest:
                digests.setdefault(_day_of(file), hashlib.sha256()).update(f"{file}\n".encode())
        return rows.select(*POSITIONS_COLUMNS, "event_day"), {day: d.hexdigest() for day, d in digests.items()}

    def _day_folders(self, state: dict) -> list[tuple[int, str]]:
        """The event days of all parts that are read, with their folders."""
        out = []
        for part in state["parts"]:
            fs, path = self._hadoop(f"{self.fixes}/part={part}")
            names = [s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()]
            out += [(_day_of(name), f"{self.fixes}/part={part}/{name}") for name in names if name.startswith("event_day=")]
        return sorted(out)

    def read_newest(self, rows: int = 1) -> DataFrame:
        """The newest event days that together hold at least ``rows`` rows; older days are not read.

        The newest fixes of the whole table are among them:
        ``latest_position(store.read_newest())``.
        """
        days = sorted({day for day, _ in self._day_folders(self._state())}, reverse=True)
        taken = 1
        while taken < len(days) and self.read_days(days[:taken]).count() < rows:
            taken *= 2
        return self.read_days(days[:taken]).select(*POSITIONS_COLUMNS)

    def stream_appends(self) -> DataFrame:
        """A stream of every appended row, each once; purges and compactions do not show in it."""
        fs, path = self._hadoop(f"{self.fixes}/part={APPENDS}")
        fs.mkdirs(path)
        return self.spark.readStream.schema(POSITIONS_SCHEMA).parquet(f"{self.fixes}/part={APPENDS}").select(*POSITIONS_COLUMNS)

    def _by_day(self, rows: DataFrame, row_count: int | None) -> DataFrame:
        """Rows arranged for a day-partitioned write.

        A write known to be small hashes whole days over all cores (one file
        per day, written in parallel). Otherwise adaptive rebalancing splits a
        large day over several writers and merges small days, so no task
        writes a whole busy day.
        """
        rows = with_event_day(rows)
        if self.far_days_together:
            rows = rows.withColumn("event_day", F.least("event_day", F.lit(FAR_DAY)))
        if row_count is not None and row_count <= SMALL_WRITE_ROWS:
            return rows.repartition(self.spark.sparkContext.defaultParallelism, "event_day")
        return rows.hint("rebalance", "event_day")

    def append(self, rows: DataFrame, row_count: int | None = None, max_records_per_file: int = 1_000_000) -> None:
        """Add rows, creating the store if it is new.

        The caller is responsible for key uniqueness (see ``new_positions``),
        and for one append at a time. ``row_count``, when the caller knows it,
        lets small writes skip the adaptive rebalance.
        """
        writer = self._by_day(rows, row_count).write.mode("append").option("maxRecordsPerFile", max_records_per_file)
        writer.partitionBy("event_day").parquet(f"{self.fixes}/part={APPENDS}")

    # Maintenance, beside a running ingest.

    def _replace(self, number: int, state: dict, files: list[str], rows: DataFrame, keep_from: int | None) -> bool:
        """Commit ``rows``, which hold ``event_day``, in place of ``files``; false if another run was faster.

        What lies wholly before ``keep_from`` is not read, and leaves the state.
        """
        written = f"{max(map(_day_of, files))}-{uuid.uuid4().hex[:8]}" if files else None
        if files:
            rows.write.partitionBy("event_day").parquet(f"{self.fixes}/part={written}")
        oldest = -(1 << 62) if keep_from is None else _folder_day(keep_from // 86400)
        parts = [p for p in state["parts"][1:] + [written] * bool(files) if _day_of(p) >= oldest]
        replaced = [f for f in state["replaced"] + files if _day_of(f) >= oldest]
        return self._commit(number, {"keep_from": keep_from, "parts": [APPENDS, *parts], "replaced": replaced})

    def purge(self, as_of: int, keep_s: int = 86400) -> dict:
        """Drop rows with ``ts_unix < as_of - keep_s``. Returns ``deleted_rows`` and ``remaining_rows``.

        Whole expired days are left as they are and not read any more. Of the
        cutoff's own day, only the files that hold expired rows are written
        anew without them. Fixes from before the cutoff that arrive later are
        never read. Re-running with the same ``as_of`` deletes nothing more.
        """
        cutoff = int(as_of) - int(keep_s)
        while True:
            state, number = self._state(), self._state_number
            rows = self._read_all(state)
            expired = F.col("ts_unix") < cutoff
            total, deleted = rows.agg(F.count(F.lit(1)), F.count_if(expired)).first()
            if state["keep_from"] is not None and state["keep_from"] >= cutoff:
                return {"deleted_rows": 0, "remaining_rows": total}
            day = rows.filter(F.col("event_day") == _folder_day(cutoff // 86400))
            files = [r[0] for r in day.filter(expired).select(FILE).distinct().collect()]
            survivors = day.filter(F.col(FILE).isin(files) & ~expired)
            if self._replace(number, state, files, survivors.select(*POSITIONS_COLUMNS, "event_day"), cutoff):
                return {"deleted_rows": deleted, "remaining_rows": total - deleted}

    def files_by_day(self) -> DataFrame:
        """Per event day its rows, data files and their bytes."""
        return self._files_by_day(self._state())

    def _files_by_day(self, state: dict) -> DataFrame:
        files = self._read_all(state).groupBy("event_day", F.col(FILE).alias("file"), F.col("_metadata.file_size").alias("size")).agg(F.count(F.lit(1)).alias("n"))
        return files.groupBy("event_day").agg(F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("files"), F.sum("size").alias("bytes"),
                                              F.collect_list("file").alias("paths"))

    def compact(self, target_bytes: int = 128 << 20) -> DataFrame:
        """Merge the files of each day that has more than ``1 + floor(bytes / target_bytes)`` of them.

        Other days are not touched, and no row changes. Returns ``event_day``,
        ``row_count``, ``files_before`` and ``files_after`` for every day, as
        measured before the run. Large days are written by several tasks.
        """
        while True:
            state, number = self._state(), self._state_number
            days = self._files_by_day(state).withColumn("most", 1 + F.floor(F.col("bytes") / int(target_bytes)))
            days = days.withColumn("merged", F.col("files") > F.col("most"))
            merged = days.filter("merged").select("event_day", "most", "paths").collect()
            files = [path for day in merged for path in day["paths"]]
            most = self.spark.createDataFrame([(d["event_day"], d["most"]) for d in merged], "event_day long, most long")
            rows = self._read_all(state).filter(F.col("event_day").isin([d["event_day"] for d in merged]) & F.col(FILE).isin(files))
            rows = rows.select(*POSITIONS_COLUMNS, "event_day").join(F.broadcast(most), "event_day")
            writer = F.pmod(F.xxhash64("record_id"), F.col("most"))
            rows = rows.repartition("event_day", writer).sortWithinPartitions("event_day", "id", "ts_unix").select(*POSITIONS_COLUMNS, "event_day")
            before = self.spark.createDataFrame(days.select("event_day", "row_count", "files").collect(), "event_day long, row_count long, files_before long")
            if not files or self._replace(number, state, files, rows, state["keep_from"]):
                after = self.files_by_day().select("event_day", F.col("files").alias("files_after"))
                return before.join(after, "event_day")

    def superseded(self) -> list[str]:
        """Files and day folders that are not read any more."""
        state = self._state()
        out = list(state["replaced"])
        fs, path = self._hadoop(self.fixes)
        for part in fs.listStatus(path) if fs.exists(path) else []:
            for day in fs.listStatus(part.getPath()):
                name = day.getPath().getName()
                if name.startswith("event_day=") and state["keep_from"] is not None and _day_of(name) < _folder_day(state["keep_from"] // 86400):
                    out.append(day.getPath().toString())
        return out
