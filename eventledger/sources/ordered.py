"""A sequence-addressed streaming source over an ordered log table.

Offsets are positions in an integer order column (``arrival`` for the broker log).  Each micro-batch covers a range of
positions that holds about ``rowsPerBatch`` rows, by the statistics of the log's row groups: positions that no row has
cost nothing, however many there are.  Tasks share the row groups of a batch (``partitionsPerBatch`` tasks), so that a batch reads each group about once, even if the files are not in the order of the positions.
Progress is the offset Spark checkpoints, so a restarted query resumes where it stopped.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition


LEAST_ROWS = 5_000  # of a task, unless fewer are left: starting it costs more than reading them


class ParquetLogClient:
    """Finds and reads ranges of ``column`` in a Parquet log (file or folder) with pyarrow."""

    def __init__(self, path: str, column: str, columns: list[str]):
        self.path, self.column, self.columns = path, column, columns
        self._known: dict[tuple, list[tuple]] = {}

    def groups(self) -> list[tuple]:
        """Every row group with its number of rows and its smallest and largest position, from the files' footers."""
        import pyarrow.dataset as ds

        log = ds.dataset(self.path, format=ds.ParquetFileFormat(coerce_int96_timestamp_unit="us"))
        self.schema = log.schema
        files = {f.path: (f.path, f.size, f.mtime_ns) for f in log.filesystem.get_file_info(log.files)}
        # a footer is read once; files that changed are read again
        self._known = {files[f.path]: self._known.get(files[f.path]) or self._groups_of(f) for f in log.get_fragments()}
        return [g for groups in self._known.values() for g in groups]

    def _groups_of(self, fragment) -> list[tuple]:
        import pyarrow.compute as pc

        found, footer = [], fragment.metadata
        at = [footer.schema.column(i).path for i in range(footer.num_columns)].index(self.column)
        for i in range(footer.num_row_groups):
            part, rows, known = fragment.subset(row_group_ids=[i]), footer.row_group(i).num_rows, footer.row_group(i).column(at).statistics
            if known is not None and known.has_min_max:
                found.append((part, rows, int(known.min), int(known.max)))
            elif rows:  # a file without statistics: read this one column of the row group
                held = pc.min_max(part.to_table(columns=[self.column])[self.column]).as_py()
                if held["min"] is not None:
                    found.append((part, rows, int(held["min"]), int(held["max"])))
        return found

    def first(self) -> int:
        return min((low for _, _, low, _ in self.groups()), default=0)

    def end(self) -> int:
        return max((high for _, _, _, high in self.groups()), default=-1) + 1

    def after(self, start: int, rows: int) -> int:
        """The end of the range from ``start`` that holds about ``rows`` rows, or all that are left."""
        changes: dict[int, float] = defaultdict(float)  # of the rows per position
        for _, n, low, high in self.groups():
            if high >= start:
                changes[max(low, start)] += n / (high - low + 1)
                changes[high + 1] -= n / (high - low + 1)
        at, density, left = start, 0.0, float(rows)
        for position in sorted(changes):
            if density * (position - at) >= left:
                return min(position, at + max(1, round(left / density)))
            left -= density * (position - at)
            at, density = position, density + changes[position]
        return at

    def split(self, lo: int, hi: int, parts: int) -> list[list[tuple]]:
        """The row groups that reach into ``[lo, hi)``, each with its range there, in at most about ``parts`` lists of equally many rows."""
        pieces = []
        for group, n, low, high in self.groups():
            a, b = max(lo, low), min(hi, high + 1)
            if a < b:
                pieces.append((a, b, n * (b - a) / (high - low + 1), group))
        share = max(float(LEAST_ROWS), sum(n for _, _, n, _ in pieces) / parts)
        out, room = [], 0.0
        for a, b, n, group in sorted(pieces, key=lambda p: p[:2]):
            while a < b:
                if room < 0.5:
                    out.append([])
                    room = share
                end = b if n < room + 0.5 else min(b, a + max(1, round((b - a) * room / n)))
                out[-1].append((group, a, end))
                taken = n * (end - a) / (b - a)
                a, n, room = end, n - taken, room - taken
        return out

    def fetch(self, pieces: list[tuple], schema):
        """The rows of one list from ``split``, in order."""
        import pyarrow as pa
        import pyarrow.dataset as ds

        at = ds.field(self.column)
        tables = [group.to_table(schema=schema, columns=self.columns, filter=(at >= lo) & (at < hi)) for group, lo, hi in pieces]
        return pa.concat_tables(tables).sort_by(self.column).to_batches()


class _Pieces(InputPartition):
    def __init__(self, pieces: list[tuple], schema):
        self.pieces, self.schema = pieces, schema


class _Reader(DataSourceStreamReader):
    def __init__(self, options: dict, schema):
        self.path = options["path"]
        self.column = options.get("orderColumn", "arrival")
        self.per_batch = int(options.get("rowsPerBatch", "0")) or None
        self.parts = max(1, int(options.get("partitionsPerBatch", "4")))
        self.columns = [f.name for f in schema.fields]
        self.client = ParquetLogClient(self.path, self.column, self.columns)
        self._start = None
        self.progress_path = options.get("progressPath")
        self._last = self._load_progress()

    def _load_progress(self):
        """The end offset of the last committed batch, kept by ``commit`` (None before the first).

        Progress is a folder of empty files named by committed end offsets; files are only created.
        """
        if not self.progress_path:
            return None
        from pyarrow import fs

        store, path = fs.FileSystem.from_uri(self.progress_path)
        files = store.get_file_info(fs.FileSelector(path, allow_not_found=True))
        return max((int(f.base_name) for f in files if f.base_name.isdigit()), default=None)

    def initialOffset(self) -> dict:
        self._start = self.client.first()
        return {"next": self._start}

    def latestOffset(self) -> dict:
        if self.per_batch is None:
            return {"next": self.client.end()}
        if self._last is None and self._start is None:
            if not self.progress_path:
                # no recorded progress to resume from: the committed start is unknown, take all available
                return {"next": self.client.end()}
            # progress is recorded but nothing was committed yet: start from the beginning of the log
            self._start = self.client.first()
        base = self._last if self._last is not None else self._start
        self._last = self.client.after(base, self.per_batch)
        return {"next": self._last}

    def partitions(self, start: dict, end: dict):
        lo, hi = int(start["next"]), int(end["next"])
        if self._last is None or self._last < hi:
            self._last = hi
        if hi <= lo:
            return []
        split = self.client.split(lo, hi, self.parts)
        return [_Pieces(pieces, self.client.schema) for pieces in split]

    def read(self, partition):
        yield from ParquetLogClient(self.path, self.column, self.columns).fetch(partition.pieces, partition.schema)

    def commit(self, end: dict) -> None:
        self._last = max(self._last or 0, int(end["next"]))
        if self.progress_path:
            from pyarrow import fs

            store, path = fs.FileSystem.from_uri(self.progress_path)
            store.create_dir(path)
            store.open_output_stream(f"{path}/{int(end['next']):020d}").close()


class OrderedLogSource(DataSource):
    """``spark.readStream.format("eventledger_log").schema(s).option("path", p).load()``."""

    @classmethod
    def name(cls) -> str:
        return "eventledger_log"

    def schema(self):
        raise ValueError("give the log's schema with .schema(...)")

    def streamReader(self, schema):
        return _Reader(self.options, schema)


_REGISTERED: set[int] = set()


def register(spark) -> None:
    """Register the source with ``spark``; its classes are shipped by value, so the planner process that
    runs them on the Spark driver does not need the package installed."""
    key = id(spark)
    if key not in _REGISTERED:
        import sys

        from pyspark import cloudpickle

        cloudpickle.register_pickle_by_value(sys.modules[__name__])
        spark.dataSource.register(OrderedLogSource)
        _REGISTERED.add(key)


def read_log_stream(spark, path: str, schema, order_column: str = "arrival", rows_per_batch: int | None = None,
                    partitions_per_batch: int = 4, progress_path: str | None = None):
    """Stream an ordered log table in ordered micro-batches of about ``rows_per_batch`` rows.

    ``progress_path`` (a folder the driver can write, next to the query's checkpoint) keeps the committed
    end offsets so that a restarted query continues with bounded batches.
    """
    register(spark)
    reader = (
        spark.readStream.format("eventledger_log").schema(schema)
        .option("path", path).option("orderColumn", order_column).option("partitionsPerBatch", str(partitions_per_batch))
    )
    if progress_path:
        reader = reader.option("progressPath", progress_path)
    if rows_per_batch:
        reader = reader.option("rowsPerBatch", str(rows_per_batch))
    return reader.load()
