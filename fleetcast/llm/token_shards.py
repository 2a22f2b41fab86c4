"""Token ids of a corpus in compressed shards that can be read anywhere: wavelet matrices.

A shard holds the ids of consecutive documents as one bit plane per bit of an id, the highest
first. Behind each plane the ids are parted by that bit, zeros first and otherwise in order.
With the number of ones before each block of a plane, that gives the id at any position, the
number of occurrences of an id before a position and the position of its n-th occurrence,
each in one step per plane and without unpacking the shard.
"""

from __future__ import annotations

import os
import string
import zlib
from array import array
from collections.abc import Iterator
from itertools import chain, filterfalse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcast.llm.common import broadcast_if_small, read_documents, text_blocks
from fleetcast.plans.runtime import scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
PLANES = 16

# How the vocabulary marks the last piece of a word.
WORD_END = "</w>"

# ASCII marks that are encoded apart from the letters before them; an apostrophe may belong to both.
PUNCTUATION = string.punctuation.replace("'", "")

# Texts that one shard covers, in bytes.
SHARD_BYTES = 8 << 20

# Words that a worker remembers before it starts anew.
REMEMBERED_WORDS = 1_000_000

SHARD_FIELDS = "n_tokens long, doc_ids binary, lengths binary, planes binary"


class WaveletMatrix:
    """A sequence of ids below 2 ** ``PLANES``, as packed bit planes."""

    BLOCK = 64  # bytes of a plane between two counts of ones

    def __init__(self, n: int, planes: np.ndarray):
        self.n, self.planes = n, planes
        ones = np.bitwise_count(planes).astype(np.int64)
        ones = np.pad(ones, ((0, 0), (0, -ones.shape[1] % self.BLOCK)))
        blocks = ones.reshape(PLANES, -1, self.BLOCK).sum(2)
        self.before = np.concatenate([np.zeros((PLANES, 1), np.int64), blocks.cumsum(1)], 1)
        self.zeros = n - self.before[:, -1]

    @staticmethod
    def build(ids: np.ndarray) -> WaveletMatrix:
        if len(ids) and int(ids.max()) >= 1 << PLANES:
            raise ValueError(f"ids must be below {1 << PLANES}")
        ids, planes = ids.astype(np.uint16), []
        for bit in range(PLANES - 1, -1, -1):
            ones = (ids >> np.uint16(bit) & np.uint16(1)).astype(bool)
            planes.append(np.packbits(ones))
            ids = ids.take(np.concatenate([np.flatnonzero(~ones), np.flatnonzero(ones)]))
        return WaveletMatrix(len(ids), np.stack(planes))

    def _rank(self, plane: int, i: int) -> int:
        """Ones of a plane before position ``i``."""
        byte, bits = divmod(i, 8)
        block = byte // self.BLOCK
        ones = int(self.before[plane, block]) + int(
            np.bitwise_count(self.planes[plane, block * self.BLOCK:byte]).sum(dtype=np.int64))
        return ones + (int(self.planes[plane, byte]) >> (8 - bits)).bit_count() if bits else ones

    def access(self, i: int) -> int:
        """The id at position ``i``."""
        found = 0
        for p in range(PLANES):
            one = int(self.planes[p, i // 8]) >> (7 - i % 8) & 1
            found = found << 1 | one
            ones = self._rank(p, i)
            i = int(self.zeros[p]) + ones if one else i - ones
        return found

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of an id before ``end`` lie behind the last plane."""
        start = 0
        for p in range(PLANES):
            one, a, b = token >> (PLANES - 1 - p) & 1, self._rank(p, start), self._rank(p, end)
            start, end = (int(self.zeros[p]) + a, int(self.zeros[p]) + b) if one else (start - a, end - b)
        return start, end

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of an id before position ``end``."""
        start, stop = self._range(token, self.n if end is None else end)
        return stop - start

    def select(self, token: int, k: int) -> int:
        """The position of an id's occurrence number ``k``, from 0."""
        start, stop = self._range(token, self.n)
        if not 0 <= k < stop - start:
            raise IndexError(f"id {token} occurs {stop - start} times")
        i = start + k
        for p in range(PLANES - 1, -1, -1):
            one = token >> (PLANES - 1 - p) & 1
            wanted = i - int(self.zeros[p]) if one else i
            lo, hi = 0, self.n  # the position with so many equal bits before it
            while lo < hi:
                mid = (lo + hi) // 2
                ones = self._rank(p, mid + 1)
                lo, hi = (mid + 1, hi) if (ones if one else mid + 1 - ones) <= wanted else (lo, mid)
            i = lo
        return i

    def ids(self) -> np.ndarray:
        """All ids in order: the parting of each plane undone, from the last to the first."""
        found = np.zeros(self.n, np.uint16)
        for p in range(PLANES - 1, -1, -1):
            ones = np.unpackbits(self.planes[p], count=self.n).view(bool)
            parted, zeros = found, self.n - int(np.count_nonzero(ones))
            found = np.empty(self.n, np.uint16)
            found[np.flatnonzero(~ones)] = parted[:zeros]
            found[np.flatnonzero(ones)] = parted[zeros:] | np.uint16(1 << (PLANES - 1 - p))
        return found

    def to_bytes(self) -> bytes:
        return self.planes.tobytes()

    @staticmethod
    def from_bytes(n: int, data: bytes) -> WaveletMatrix:
        return WaveletMatrix(n, np.frombuffer(data, np.uint8).reshape(PLANES, -1))


class WordEncoder(dict):
    """The ids of each word, as 16-bit values, for a tokenizer that lowers the case, marks the last id of a word and
    never joins words parted by a space or line feed, nor letters and punctuation. A word is encoded when it is first met."""

    def __init__(self, tokenizer_file: str, remembered: int = REMEMBERED_WORDS):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.remembered = remembered
        self.ends_word = np.zeros(1 << PLANES, bool)
        self.ends_word[[i for piece, i in self.tokenizer.get_vocab().items() if piece.endswith(WORD_END)]] = True

    def __missing__(self, word: str) -> bytes:
        letters = word.rstrip(PUNCTUATION)
        if letters != word and letters.isalpha():
            ids = self[letters] + self[word[len(letters):]]
        elif word.isascii() and word.isalpha() and not word.islower():
            ids = self[word.lower()]
        else:
            ids = array("H", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        self[word] = ids
        return ids

    def learn(self, words: set[str]) -> None:
        """Encode the words of letters among new words as one text, which is twice as fast as one by one."""
        letters = {w.rstrip(PUNCTUATION) for w in words}
        new = [w for w in {w.lower() if w.isascii() else w for w in letters if w.isalpha()} if w not in self]
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(new)], add_special_tokens=False)[0].ids, "<u2")
        ends = (2 * np.flatnonzero(self.ends_word[ids]) + 2).tolist()
        if len(ends) == len(new):  # else some letter became a letter and a mark, which part a word
            data = ids.tobytes()
            self.update((w, data[i:j]) for w, i, j in zip(new, [0, *ends], ends))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Each text's ids."""
        split = [t.replace("\n", " ").split(" ") for t in texts]
        if len(self) > self.remembered:
            self.clear()
        self.learn(set(filterfalse(self.__contains__, chain.from_iterable(split))))
        for words in split:
            yield b"".join(map(self.__getitem__, words))


_ENCODERS: dict[str, WordEncoder] = {}


def word_encoder(tokenizer_file: str | None) -> WordEncoder:
    """This worker's encoder for a tokenizer file; None: the file in ``TOKENIZER_DIR``."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]


def write_token_shards(docs: DataFrame, path: str, tokenizer_file: str | None = None,
                       end_id: int = END_ID, shard_bytes: int = SHARD_BYTES) -> None:
    """Write the ids of ``docs`` (``doc_id, text``) below ``path``, in ascending order of doc_id.

    Each row of the Parquet table is a shard: ``shard`` (their order), ``n_tokens``, ``doc_ids`` and
    ``lengths`` (of its documents, 64-bit little-endian) and ``planes``, the wavelet matrix. Every text
    (null: none) is followed by ``end_id``. ``tokenizer_file`` is a path that every executor
    can open; None: the file in ``TOKENIZER_DIR``. Rows with one id keep an order by text. A null
    id is an error.
    """
    total = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = max(1, total // shard_bytes)
    end = np.array([end_id], "<u2").tobytes()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        doc_ids, texts, held, place = [], [], 0, 0

        def shard() -> pa.RecordBatch:
            ids = b"".join(texts)
            matrix = WaveletMatrix.build(np.frombuffer(ids, "<u2"))
            return pa.RecordBatch.from_pydict({
                "place": [place], "n_tokens": [matrix.n], "doc_ids": [np.array(doc_ids, "<i8").tobytes()],
                "lengths": [np.array([len(t) // 2 for t in texts], "<i8").tobytes()], "planes": [matrix.to_bytes()]})

        for batch in batches:
            for first, block in text_blocks(batch.column(1)):
                doc_ids += batch.column(0)[first:first + len(block)].to_pylist()
                new = [ids + end for ids in encoder.encode(block.to_pylist())]
                texts += new
                held += sum(map(len, new))
                if held >= shard_bytes:
                    yield shard()
                    doc_ids, texts, held, place = [], [], 0, place + 1
        if texts:
            yield shard()

    (docs.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(build, "place long, " + SHARD_FIELDS)
     .select((F.shiftleft(F.spark_partition_id().cast("long"), 32) + F.col("place")).alias("shard"),
             "n_tokens", "doc_ids", "lengths", "planes")
     .write.option("compression", "zstd").parquet(path))


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the shards below ``path``: ``doc_id``, ``start`` (ids of all documents before
    it), ``n_tokens`` and ``ids_crc32`` (of its ids as little-endian unsigned 32-bit values)."""
    shards = spark.read.parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select(F.col("shard").alias("_shard"),
                           F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("first"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, n, doc_ids, lengths, planes in zip(*[c.to_pylist() for c in batch.columns]):
                ids = WaveletMatrix.from_bytes(n, planes).ids()
                lengths = np.frombuffer(lengths, "<i8")
                ends = lengths.cumsum()
                yield pa.RecordBatch.from_pydict({
                    "doc_id": np.frombuffer(doc_ids, "<i8"), "start": first + ends - lengths, "n_tokens": lengths,
                    "ids_crc32": [zlib.crc32(ids[e - k:e].astype("<u4").tobytes())
                                  for e, k in zip(ends.tolist(), lengths.tolist())]})

    return (shards.join(broadcast_if_small(starts, 16), F.col("shard") == F.col("_shard"))
            .select("first", "n_tokens", "doc_ids", "lengths", "planes")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's ids lie in the token shards, and their checksum as read back."""
    path = scratch_path(spark, "tokens")
    write_token_shards(read_documents(spark, folder), path)
    return read_token_shards(spark, path)
