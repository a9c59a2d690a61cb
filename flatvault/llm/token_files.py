"""Token-ID files: documents as one id array with Elias-Fano encoded boundaries.

A dataset is a folder of Parquet files whose rows are blocks. A block holds the
little-endian ids of consecutive documents (16 bits each when the vocabulary
allows, else 32) and the documents' end offsets as an Elias-Fano sequence: the
low bits packed, the high bits in unary. That takes about two bits and the low
width for each document, and ``EliasFano.select`` returns any offset without
unpacking the rest. Blocks are written in document order by Spark's own committer,
so a lost executor repeats its task and leaves no half-written file behind.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCK_TOKENS = 1 << 18
KNOWN_WORDS = 600_000  # encoded words that a worker remembers at most
SAMPLE = 64
# A word that ends in an ASCII letter or digit, and the marks that close it.
CLOSED = r"^(?P<stem>[^<]*[A-Za-z0-9])(?P<marks>[.,;:!?#$%&*]*)$"


class EliasFano:
    """A non-decreasing sequence of non-negative integers in near-minimal space, with direct access."""

    def __init__(self, count: int, width: int, low: bytes, high: bytes):
        self.count, self.width, self.low, self.high = count, width, low, high
        self._samples: np.ndarray | None = None

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        n = len(values)
        width = max(0, int(values[-1]) // n).bit_length() - 1 if n and int(values[-1]) >= n else 0
        lows = values[:, None] >> np.arange(width, dtype=np.uint64) & np.uint64(1)
        high = np.zeros(int(values[-1] >> np.uint64(width)) + n + 1 if n else 0, np.uint8)
        high[(values >> np.uint64(width)).astype(np.int64) + np.arange(n)] = 1
        packed = [np.packbits(x.astype(np.uint8).ravel(), bitorder="little").tobytes() for x in (lows, high)]
        return cls(n, width, *packed)

    def _lows(self, start: int, stop: int) -> np.ndarray:
        if not self.width:
            return np.zeros(stop - start, np.int64)
        first, last = start * self.width, stop * self.width
        bits = np.unpackbits(np.frombuffer(self.low, np.uint8)[first // 8 : -(-last // 8)], bitorder="little")
        bits = bits[first % 8 : first % 8 + last - first].reshape(-1, self.width)
        return bits @ (1 << np.arange(self.width, dtype=np.int64))

    def values(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))
        return ((ones - np.arange(self.count)) << self.width) | self._lows(0, self.count)

    def select(self, i: int) -> int:
        """The i-th value: jump to a sampled byte of the high bits, then count on from there."""
        high = np.frombuffer(self.high, np.uint8)
        if self._samples is None:
            before = np.cumsum(np.bitwise_count(high), dtype=np.int64)
            self._samples = np.searchsorted(before, np.arange(0, self.count, SAMPLE) + 1).astype(np.uint32)
            self._ranks = (before - np.bitwise_count(high))[self._samples].astype(np.uint32)
        at, rank = int(self._samples[i // SAMPLE]), int(self._ranks[i // SAMPLE])
        while rank + int(high[at]).bit_count() <= i:
            rank, at = rank + int(high[at]).bit_count(), at + 1
        one = 8 * at + int(np.flatnonzero(np.unpackbits(high[at : at + 1], bitorder="little"))[i - rank])
        return (one - i) << self.width | int(self._lows(i, i + 1)[0])


class WordEncoder:
    """Encodes texts with a word-level tokenizer, taking each distinct word through it once.

    The tokenizer must lower-case, split at white space and keep letters and digits
    apart from marks; then a text's ids are those of its words, one after the other,
    and a word's closing marks can be encoded apart from it.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.bits = 16 if self.tokenizer.get_vocab_size() <= 1 << 16 else 32
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.starts, self.sizes = (np.zeros(0, np.int32) for _ in range(3))

    def rest(self) -> None:
        """Give back memory before the worker waits for its next task, which may be quite another job."""
        if len(self.known) > KNOWN_WORDS // 2:
            self._forget()
        pa.default_memory_pool().release_unused()

    def _pieces(self, strings: pa.Array) -> np.ndarray:
        """Number of each string among the known ones; new ones go through the tokenizer."""
        coded = strings.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if new := [w for w in distinct if w not in self.known]:
            ids, sizes = array("i"), array("i")
            for found in self.tokenizer.encode_batch_fast(new, add_special_tokens=False):
                own = found.ids
                sizes.append(len(own))
                ids.extend(own)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            sizes = np.frombuffer(sizes, np.int32)
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes, dtype=np.int32) - sizes])
            self.sizes = np.concatenate([self.sizes, sizes])
            self.ids = np.concatenate([self.ids, np.frombuffer(ids, np.int32)])
        at = np.fromiter(map(self.known.__getitem__, distinct), np.int32, len(distinct))
        return at[coded.indices.to_numpy()]

    def encode(self, texts: pa.Array, chunk: int = 1 << 21) -> Iterator[np.ndarray]:
        """The ids of each text (NULL: none), working on about ``chunk`` bytes of texts at a time."""
        texts = pc.fill_null(texts, "")
        group = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)) // chunk
        cuts = np.flatnonzero(np.diff(group)) + 1
        for i, j in zip([0, *cuts], [*cuts, len(texts)]):
            if len(self.known) > KNOWN_WORDS:
                self._forget()
            lines = pc.ascii_split_whitespace(texts[i:j])
            words = lines.flatten().dictionary_encode()
            cut = pc.extract_regex(words.dictionary, CLOSED)
            stems = pc.coalesce(pc.ascii_lower(pc.struct_field(cut, "stem")), words.dictionary)
            marks = pc.fill_null(pc.struct_field(cut, "marks"), "")
            pieces = np.stack([self._pieces(stems), self._pieces(marks)], axis=1)[words.indices.to_numpy()].ravel()
            sizes = self.sizes[pieces]
            ends = np.append(0, np.cumsum(sizes, dtype=np.int64))
            ids = self.ids[np.repeat(self.starts[pieces] - ends[:-1], sizes) + np.arange(ends[-1])]
            bounds = ends[2 * np.append(0, np.cumsum(pc.list_value_length(lines).to_numpy(zero_copy_only=False)))]
            yield from (ids[a:b] for a, b in zip(bounds[:-1], bounds[1:]))


@cache
def _encoder(tokenizer_file: str) -> WordEncoder:
    return WordEncoder(tokenizer_file)


def write_token_files(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int, order: tuple[str | Column, ...] = ("doc_id",)
) -> None:
    """Encode every whole text of ``docs`` and write it to a new folder ``path`` in the given order.

    ``end_id`` closes each document, so a NULL or empty text has one id. Repeated
    rows are written as often as they occur; a NULL doc_id sorts first; other
    columns are ignored; no documents make an empty dataset. The tokenizer must
    split at white space before it encodes, as word-level BPE does.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = _encoder(tokenizer_file), TaskContext.get().partitionId(), 0
        ids: list[np.ndarray] = []
        keys: list = []
        size = 0

        def block() -> pa.RecordBatch:
            ends = EliasFano.encode(np.cumsum([len(x) for x in ids]))
            data = np.concatenate(ids).astype(f"<u{encoder.bits // 8}").tobytes()
            row = [part, before, len(ids), size, encoder.bits, data, ends.width, ends.low, ends.high, keys]
            return pa.RecordBatch.from_pylist([dict(zip(schema.names, row))], schema)

        for batch in batches:
            for key, found in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1))):
                ids.append(np.append(found, end_id))
                keys.append(key)
                size += len(ids[-1])
                if size >= BLOCK_TOKENS:
                    yield block()
                    before, size, ids, keys = before + size, 0, [], []
        if ids:
            yield block()
        ids = []
        encoder.rest()

    kind = docs.schema["doc_id"].dataType.simpleString()
    ddl = (
        "part int, before long, n_docs int, n_tokens long, bits int, ids binary,"
        f" low_width int, low binary, high binary, doc_ids array<{kind}>"
    )
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    schema = to_arrow_schema(StructType.fromDDL(ddl))
    names = [f"_order{i}" for i in range(len(order))]
    columns = [(F.col(c) if isinstance(c, str) else c).alias(n) for c, n in zip(order, names)]
    ordered = docs.select("doc_id", "text", *columns).repartitionByRange(*names).sortWithinPartitions(*names)
    ordered.select("doc_id", "text").mapInArrow(run, ddl).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` for every document of a dataset.

    ``start`` counts the ids of all documents before it; ``ids`` holds the
    document's ids, its end id included, as little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.parquet(path)
    # One row for each write task, however large the data: their number is a setting, not a data size.
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect()
    starts, total = {}, 0
    for part, n in sorted(parts):
        starts[part], total = total, total + n
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {n: batch.column(n)[i].as_py() for n in ("part", "before", "n_docs", "bits", "ids", "low_width", "low", "high")}
                ids = np.frombuffer(row["ids"], f"<u{row['bits'] // 8}").astype("<u4")
                ends = EliasFano(row["n_docs"], row["low_width"], row["low"], row["high"]).values()
                begins = np.concatenate([[0], ends[:-1]])
                offset = starts[row["part"]] + row["before"]
                data = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(ends), [None, pa.py_buffer(4 * np.append(begins, ends[-1])), pa.py_buffer(ids)]
                )
                yield pa.record_batch(
                    [batch.column("doc_ids")[i].values, pa.array(offset + begins), pa.array(ends - begins), data.cast(pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    return blocks.mapInArrow(run, f"doc_id {kind}, start long, n_tokens long, ids binary")
