"""Sorted 64-bit keys with values in shared storage, written by Spark tasks and memory-mapped by workers.

Tasks send their keys as packed, sorted arrays, one for each range of keys; the range's task merges
them into one file. Workers then look keys up by binary search wherever they read the documents, so
texts need not be shuffled to meet what is known about their parts. Files lie in a folder of the
run's own under the session's checkpoint folder, which all executors see.
"""

from __future__ import annotations

import math
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from billsift.plans.storage import checkpoint, ensure_checkpoint_dir

PACKED_SCHEMA = "range int, keys binary, values binary, size long"
_PACKED = pa.schema([("range", pa.int32()), ("keys", pa.binary()), ("values", pa.binary()), ("size", pa.int64())])
#: Keys that a task gathers before it sorts and sends them.
GATHERED_KEYS = 2_000_000


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder named as Spark names it, and the path in it."""
    if re.match(r"(file:)?/", uri):
        return fs.LocalFileSystem(), "/" + re.sub(r"^(file:)?/+", "", uri)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


class Workspace:
    """A new folder in the shared checkpoint folder for one run's tables and arrays, removed by ``finish``."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = f"{ensure_checkpoint_dir(spark).rstrip('/')}/work-{uuid.uuid4().hex}"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` written as Parquet in the workspace and read again."""
        df.write.option("compression", "zstd").parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def finish(self, result: DataFrame) -> DataFrame:
        """The result, held by a reliable checkpoint of its own, after which the workspace goes."""
        kept = checkpoint(result)
        self.remove()
        return kept

    def remove(self) -> None:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.root)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def pack(values: np.ndarray) -> bytes:
    """An array as compressed bytes; sorted keys take little more than their differences do."""
    if not len(values):
        return b""
    steps = values.copy()
    if values.dtype == np.uint64:
        steps[1:] -= values[:-1]
    planes = np.ascontiguousarray(steps.view(np.uint8).reshape(len(steps), -1).T)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpack(packed: bytes, size: int, kind: type) -> np.ndarray:
    if not size:
        return np.zeros(0, kind)
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(packed, size * width, codec="zstd", asbytes=True), np.uint8)
    steps = np.ascontiguousarray(planes.reshape(width, size).T).view(kind).ravel()
    return np.cumsum(steps, dtype=np.uint64) if kind == np.uint64 else steps


def range_bits(df: DataFrame) -> int:
    """Ranges of keys, as a power of two, in proportion to the input's partitions."""
    return max(5, math.ceil(math.log2(max(1, df.rdd.getNumPartitions()))) + 1)


def packed_rows(keys: np.ndarray, values: np.ndarray | None, bits: int) -> pa.RecordBatch:
    """A row for each range of the sorted keys."""
    cuts = np.searchsorted(keys, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits))
    cuts = np.r_[0, cuts, len(keys)]
    full = np.flatnonzero(np.diff(cuts))
    parts = [slice(cuts[i], cuts[i + 1]) for i in full]
    return pa.record_batch(
        [
            pa.array(full.astype(np.int32)),
            pa.array([pack(keys[p]) for p in parts], pa.binary()),
            pa.array([pack(values[p]) if values is not None else b"" for p in parts], pa.binary()),
            pa.array(np.diff(cuts)[full].astype(np.int64)),
        ],
        schema=_PACKED,
    )


def combined(keys: np.ndarray, values: np.ndarray | None, how: np.ufunc) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, their values combined; without values, how often each key is there."""
    order = np.argsort(keys) if values is not None else None
    keys = keys[order] if values is not None else np.sort(keys)
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    if values is None:
        return keys[first], np.diff(np.r_[first, len(keys)])
    return keys[first], how.reduceat(values[order], first) if len(first) else values


def save_arrays(folder: str, number: int, arrays: tuple[np.ndarray, ...]) -> None:
    """Writes a range's arrays, each to its own file, which appears only when it is whole."""
    system, path = file_system(folder)
    system.create_dir(path, recursive=True)
    for k, array in enumerate(arrays):
        draft = f"{path}/_{uuid.uuid4().hex}"
        with system.open_output_stream(draft) as out:
            out.write(np.ascontiguousarray(array).tobytes())
        system.move(draft, f"{path}/{number}.{k}")


def unpacked(table: pa.Table, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All keys of a range's packed rows, joined, and the values beside them."""
    sizes = table["size"].to_pylist()
    keys = [unpack(k.as_py(), n, np.uint64) for k, n in zip(table["keys"], sizes, strict=True)]
    values = [unpack(v.as_py(), n, kind) for v, n in zip(table["values"], sizes, strict=True) if v.as_py()]
    return np.concatenate(keys), np.concatenate(values) if values else np.zeros(0, kind)


def merge_ranges(
    rows: DataFrame, folder: str, kind: type, merge: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, ...]]
) -> list[tuple[int, float]]:
    """Merges each range's packed arrays and writes what ``merge`` returns: keys, then arrays of values.

    Returns the ranges that have keys, each with the sum of its first array of values. A task that
    runs again writes the same files anew.
    """

    def write(_key: tuple, table: pa.Table) -> pa.Table:
        number = table["range"][0].as_py()
        arrays = merge(*unpacked(table, kind))
        save_arrays(folder, number, arrays)
        total = float(arrays[1].sum()) if len(arrays) > 1 else 0.0
        return pa.table({"range": pa.array([number], pa.int32()), "n": [len(arrays[0])], "total": [total]})

    found = rows.groupBy("range").applyInArrow(write, "range int, n long, total double").collect()
    return sorted((r["range"], r["total"]) for r in found if r["n"])


class KeyStore:
    """Sorted keys, and arrays of values beside them, that workers map into memory range by range."""

    def __init__(self, folder: str, bits: int, ranges: list[int], kinds: tuple[type, ...] = ()):
        self.folder, self.bits, self.ranges, self.kinds = folder, bits, ranges, kinds
        self._open: dict[tuple[int, int], np.ndarray] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_open": {}}

    def array(self, number: int, column: int, kind: type | None = None) -> np.ndarray:
        """A range's array: its keys (column 0), or values; ``kind`` for arrays that no key has a value in."""
        if (number, column) not in self._open:
            system, path = file_system(f"{self.folder}/{number}.{column}")
            kind = kind or (np.uint64, *self.kinds)[column]
            if isinstance(system, fs.LocalFileSystem):
                array = np.memmap(path, kind, "r")
            else:
                with tempfile.TemporaryFile() as copy, system.open_input_stream(path) as source:
                    while block := source.read(1 << 24):
                        copy.write(block)
                    copy.flush()
                    array = np.memmap(copy, kind, "r")
            self._open[number, column] = array
        return self._open[number, column]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Which of the sorted keys are stored, and their values (0 where they are not)."""
        found = np.zeros(len(keys), bool)
        values = [np.zeros(len(keys), kind) for kind in self.kinds]
        if not self.ranges or not len(keys):
            return found, values
        numbers = np.array(self.ranges, np.uint64)
        shift = np.uint64(64 - self.bits)
        starts = np.searchsorted(keys, numbers << shift)
        last = (numbers << shift) | np.uint64((1 << (64 - self.bits)) - 1)
        for number, a, b in zip(self.ranges, starts, np.searchsorted(keys, last, "right"), strict=True):
            if a < b:
                stored = self.array(number, 0)
                at = np.minimum(np.searchsorted(stored, keys[a:b]), len(stored) - 1)
                found[a:b] = hit = stored[at] == keys[a:b]
                for k, out in enumerate(values, 1):
                    out[a:b][hit] = self.array(number, k)[at[hit]]
        return found, values

    def find_any(self, keys: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """As ``find``, for keys in any order."""
        order = np.argsort(keys)
        found, values = self.find(keys[order])
        back = np.empty(len(keys), bool)
        back[order] = found
        out = []
        for value in values:
            own = np.empty_like(value)
            own[order] = value
            out.append(own)
        return back, out


def gathered(parts: Iterable[np.ndarray], most: int = GATHERED_KEYS) -> Iterator[np.ndarray]:
    """Arrays joined until ``most`` elements are there, again and again."""
    held: list[np.ndarray] = []
    for part in parts:
        held.append(part)
        if sum(map(len, held)) >= most:
            yield np.concatenate(held)
            held = []
    if held:
        yield np.concatenate(held)


def repeated_keys(
    df: DataFrame, keys_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]], folder: str
) -> KeyStore:
    """The keys that ``keys_of`` gives more than once over all rows of ``df``."""
    bits = range_bits(df)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys in gathered(part for batch in batches for part in keys_of(batch)):
            distinct, counts = combined(keys, None, np.add)
            yield packed_rows(np.repeat(distinct, np.minimum(counts, 2)), None, bits)

    def merge(keys: np.ndarray, _values: np.ndarray) -> tuple[np.ndarray, ...]:
        distinct, counts = combined(keys, None, np.add)
        return (distinct[counts > 1],)

    ranges = merge_ranges(df.mapInArrow(send, PACKED_SCHEMA), folder, np.uint8, merge)
    return KeyStore(folder, bits, [number for number, _ in ranges])
