"""Compressed token files that answer questions without being unpacked.

Every file holds the ids of a run of whole documents as a wavelet matrix: one
plane of bits per binary digit of an id, highest digit first, where each plane
sorts the ids of the next by its bit.  With the number of ones up to every
block of a plane, a token can be read, counted or located by one step per
plane.  Files are Parquet files of one row, compressed and written by Spark, so
they lie in any store that Spark reaches.

Documents are stored in ascending order of their id; those without an id come
first.  A null text counts as empty.  Repeated documents are all stored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlab.llm.tokens import encoder, read_tokenizer
from creditlab.llm.words import chunks
from creditlab.tables import table_path
from creditlab.workspace import new_location

END_OF_DOCUMENT = 2
FILE_TOKENS = 4 << 20
#: Text encoded at once.
CHUNK_BYTES = 8 << 20
BLOCK = 512
FILE_SCHEMA = "file long, n_tokens long, doc_ids array<long>, lengths array<long>, digits int, planes binary"


class WaveletMatrix:
    """Ids below ``2 ** digits`` as planes of bits."""

    def __init__(self, size: int, planes: np.ndarray):
        self.size, self.planes = size, planes
        padded = np.zeros((len(planes), -(-size // BLOCK) * BLOCK // 8), np.uint8)
        padded[:, :planes.shape[1]] = planes
        ones = np.bitwise_count(padded).reshape(len(planes), -1, BLOCK // 8).sum(2, dtype=np.int64)
        self.before = np.concatenate([np.zeros((len(planes), 1), np.int64), ones.cumsum(1)], axis=1)
        self.zeros = size - self.before[:, -1]

    @staticmethod
    def planes_of(ids: np.ndarray, digits: int) -> np.ndarray:
        planes = np.zeros((digits, -(-len(ids) // 8)), np.uint8)
        for level in range(digits):
            bit = (ids & ids.dtype.type(1 << (digits - 1 - level))) != 0
            planes[level] = np.packbits(bit)
            if level + 1 < digits:
                ids = np.concatenate([np.compress(~bit, ids), np.compress(bit, ids)])
        return planes

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        return cls(len(ids), cls.planes_of(ids, max(1, int(ids.max(initial=0)).bit_length())))

    def _bit(self, level: int, place: int) -> int:
        return int(self.planes[level, place >> 3]) >> (7 - (place & 7)) & 1

    def _ones(self, level: int, place: int) -> int:
        """Ones before ``place``."""
        block = place // BLOCK
        head = self.planes[level, block * BLOCK // 8:place >> 3]
        rest = int(self.planes[level, place >> 3]) >> (8 - (place & 7)) if place & 7 else 0
        return int(self.before[level, block]) + int(np.bitwise_count(head).sum(dtype=np.int64)) + rest.bit_count()

    def _down(self, level: int, place: int, bit: int) -> int:
        ones = self._ones(level, place)
        return int(self.zeros[level]) + ones if bit else place - ones

    def access(self, place: int) -> int:
        """The id at ``place``."""
        found = 0
        for level in range(len(self.planes)):
            bit = self._bit(level, place)
            found, place = found << 1 | bit, self._down(level, place, bit)
        return found

    def _range(self, token: int, place: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` before ``place`` stand below the last plane."""
        start, end = 0, place
        for level in range(len(self.planes)):
            bit = token >> (len(self.planes) - 1 - level) & 1
            start, end = self._down(level, start, bit), self._down(level, end, bit)
        return start, end

    def rank(self, token: int, place: int) -> int:
        """How often ``token`` occurs before ``place``."""
        if token < 0 or token >> len(self.planes):
            return 0
        start, end = self._range(token, place)
        return end - start

    def select(self, token: int, nth: int) -> int:
        """The place of occurrence ``nth`` of ``token``, from 0; -1 if there are fewer."""
        if not 0 <= nth < self.rank(token, self.size):
            return -1
        place = self._range(token, self.size)[0] + nth
        for level in reversed(range(len(self.planes))):
            bit = token >> (len(self.planes) - 1 - level) & 1
            wanted = place - int(self.zeros[level]) if bit else place
            low, high = 0, self.size - 1  # the last place with ``wanted`` such bits before it, and such a bit itself
            while low < high:
                middle = (low + high) // 2
                ones = self._ones(level, middle + 1)
                low, high = (middle + 1, high) if (ones if bit else middle + 1 - ones) <= wanted else (low, middle)
            place = low
        return place

    def ids(self) -> np.ndarray:
        """All ids in order."""
        found = np.zeros(self.size, np.uint32 if len(self.planes) > 16 else np.uint16)
        for level in reversed(range(len(self.planes))):
            bit = np.unpackbits(self.planes[level], count=self.size).view(bool)
            above, zeros = np.empty_like(found), int(self.zeros[level])
            above[~bit] = found[:zeros]
            above[bit] = found[zeros:] | (1 << (len(self.planes) - 1 - level))
            found = above
        return found


def write_token_files(docs: DataFrame, path: str, doc_id: str = "doc_id", text: str = "text",
                      tokenizer: str | None = None, end_id: int = END_OF_DOCUMENT, file_tokens: int = FILE_TOKENS) -> DataFrame:
    """Write the ids of every document, each followed by ``end_id``, and return the files as a table.

    A file takes whole documents until it has ``file_tokens`` ids; ``file`` numbers ascend with the document ids.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))
    fields = pa.schema([("file", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                        ("lengths", pa.list_(pa.int64())), ("digits", pa.int32()), ("planes", pa.binary())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, names, lengths = TaskContext.get().partitionId() << 32, [], [], []

        def file() -> pa.RecordBatch:
            ids = np.concatenate(held)
            digits = max(1, int(ids.max()).bit_length())
            if digits <= 16:
                ids = ids.astype(np.uint16)
            planes = WaveletMatrix.planes_of(ids, digits).tobytes()
            return pa.RecordBatch.from_pylist([{"file": number, "n_tokens": len(ids), "doc_ids": names, "lengths": lengths,
                                                "digits": digits, "planes": planes}], schema=fields)

        for rows in chunks(batches, "text", CHUNK_BYTES):
            ids, ends = encoder(definition.value).encode(rows.column("text"))
            ids, ends = np.insert(ids, ends[1:], end_id), ends + np.arange(len(ends))
            first, docs_here = 0, rows.column("doc_id").to_pylist()
            while first < len(docs_here):
                room = file_tokens - sum(map(len, held))
                last = min(int(np.searchsorted(ends, ends[first] + room)), len(docs_here))
                held.append(ids[ends[first]:ends[last]])
                names += docs_here[first:last]
                lengths += np.diff(ends[first:last + 1]).tolist()
                first = last
                if sum(map(len, held)) >= file_tokens:
                    yield file()
                    number, held, names, lengths = number + 1, [], [], []
        if held:
            yield file()

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    keys = ["doc_id", F.xxhash64("text")]  # the second spreads the copies of a repeated id
    ordered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    files = ordered.mapInArrow(encode, FILE_SCHEMA)
    files.write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path)
    return read_token_files(docs.sparkSession, path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FILE_SCHEMA).parquet(path)


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, WaveletMatrix]]:
    for batch in batches:
        for n in range(batch.num_rows):
            row = {name: batch.column(name)[n] for name in batch.schema.names}
            planes = np.frombuffer(row["planes"].as_buffer(), np.uint8).reshape(row["digits"].as_py(), -1)
            yield row, WaveletMatrix(row["n_tokens"].as_py(), planes)


def occurrences(files: DataFrame, token: int) -> DataFrame:
    """Per file, how often ``token`` occurs and where it occurs first (NULL: nowhere), read from the planes alone."""
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, matrix in _matrices(batches):
            first = matrix.select(token, 0)
            yield pa.RecordBatch.from_pylist([{"file": row["file"].as_py(), "count": matrix.rank(token, matrix.size),
                                               "first": None if first < 0 else first}],
                                             schema=pa.schema([("file", pa.int64()), ("count", pa.int64()), ("first", pa.int64())]))

    return files.select("file", "n_tokens", "digits", "planes").mapInArrow(look, "file long, count long, first long")


def document_digests(files: DataFrame) -> DataFrame:
    """Per stored document: ids of all documents before it, its number of ids, and their checksum."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, matrix in _matrices(batches):
            data = memoryview(matrix.ids().astype("<u4")).cast("B")
            lengths = row["lengths"].values.to_numpy()
            ends = np.cumsum(lengths)
            sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip((ends - lengths).tolist(), ends.tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ends), row["file"].as_py())), row["doc_ids"].values, pa.array(ends - lengths),
                 pa.array(lengths), pa.array(sums, pa.int64())], names=["file", "doc_id", "place", "n_tokens", "ids_crc32"])

    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("file_start"))  # a row per file
    documents = files.mapInArrow(read, "file long, doc_id long, place long, n_tokens long, ids_crc32 long")
    return documents.join(starts, "file").select(
        "doc_id", (F.col("file_start") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")


def stored_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files and describe each from what the files hold."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return document_digests(write_token_files(docs, new_location(spark, "token-files"), tokenizer=tokenizer))
