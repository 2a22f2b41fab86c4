"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

A text is encoded by an agenda of adjacent symbol pairs: of all neighbours that together are a
piece of the vocabulary, the pair whose piece has the best score (the leftmost on ties) is merged
first, and the new symbol's pairs join the agenda. No piece crosses from a character into a space
mark or a line feed, so a text is encoded chunk by chunk and the ids of common chunks are
remembered. Every newly met chunk is also encoded by the sentencepiece library, batch by batch;
where the two ever differ, the library's ids count.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from array import array
from collections.abc import Iterator
from itertools import chain, filterfalse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fleetcast.llm.common import read_documents, text_blocks

MODEL_FILE = "piece_bpe_32k.model"

# Chunks that a worker remembers before it starts anew.
REMEMBERED_CHUNKS = 800_000

# Characters from which a chunk has an agenda of its own.
LONG_CHUNK = 48

NO_PAIR = 1 << 62
SPACE = "▁"
_CHUNK = re.compile(f"{SPACE}*[^{SPACE}\n]+|\n|{SPACE}+")


class PieceEncoder:
    """Encodes and decodes texts with one vocabulary file, as the sentencepiece library does."""

    def __init__(self, model_file: str, remembered: int = REMEMBERED_CHUNKS):
        import sentencepiece
        self.library = sentencepiece.SentencePieceProcessor(model_file=model_file)
        lib = self.library
        self.ids = {lib.id_to_piece(i): i for i in range(lib.get_piece_size())
                    if not (lib.is_byte(i) or lib.is_control(i) or lib.is_unknown(i))}
        self.scores = {piece: lib.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.remembered = remembered
        self._prepare_pairs()
        self.decimals = [str(i) for i in range(lib.get_piece_size())]
        self.known: dict[str, bytes] = {}  # 32-bit ids
        self.differing = 0

    def _prepare_pairs(self) -> None:
        """Tables for ``merge_all``: each character's id, and for every two pieces that form a third one its
        id and rank (the best score first). 0 stands for no piece."""
        ids, pieces = self.ids, self.library.get_piece_size()
        self.characters = np.zeros(0x110000, np.int64)
        for piece, i in ids.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = i
        ranks = {s: r for r, s in enumerate(sorted(set(self.scores.values()), reverse=True))}
        pairs = sorted((ids[p[:k]] * pieces + ids[p[k:]], i, ranks[self.scores[p]])
                       for p, i in ids.items() for k in range(1, len(p)) if p[:k] in ids and p[k:] in ids)
        self.pairs, self.merged, self.ranks = np.array([*pairs, (1 << 62, 0, 0)], np.int64).T.copy()

    def merge_all(self, chunks: list[str]) -> list[list[int]]:
        """The ids of each chunk, by one agenda for all: every step merges the best pair of each chunk.
        Long chunks and those with characters that are no pieces get an agenda of their own."""
        sizes = np.array([len(c) for c in chunks])
        found: list[list[int]] = [[]] * len(chunks)
        symbols = self.characters[np.frombuffer("".join(chunks).encode("utf-32-le"), np.uint32)]
        alone = (sizes > LONG_CHUNK) | (np.minimum.reduceat(symbols, sizes.cumsum() - sizes) == 0)
        for i in np.flatnonzero(alone).tolist():
            found[i] = self.merge(chunks[i])
        symbols, sizes, together = symbols[np.repeat(~alone, sizes)], sizes[~alone], np.flatnonzero(~alone).tolist()
        if not together:
            return found
        n, ends = len(symbols), sizes.cumsum()
        first = starts = ends - sizes
        symbols = np.append(symbols, 0)  # place n: beyond the ends of all chunks
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[ends - 1], before[starts] = n, n
        agenda, into = np.full(n + 1, NO_PAIR), np.zeros(n + 1, np.int64)

        def look(at: np.ndarray) -> None:
            pair = symbols[at] * self.library.get_piece_size() + symbols[after[at]]
            k = np.searchsorted(self.pairs, pair)
            agenda[at] = np.where(self.pairs[k] == pair, self.ranks[k] << 32 | at, NO_PAIR)
            into[at] = self.merged[k]

        look(np.arange(n))
        while len(starts):
            best = np.minimum.reduceat(agenda, starts)
            starts, at = starts[best < NO_PAIR], best[best < NO_PAIR] & 0xFFFFFFFF
            gone = after[at]
            symbols[at], symbols[gone], agenda[gone] = into[at], 0, NO_PAIR
            after[at] = after[gone]
            before[after[at]] = at
            look(at)
            look(before[at][before[at] < n])
        left = symbols[:n] != 0
        ids, ends = symbols[:n][left].tolist(), np.add.reduceat(left, first, dtype=np.int64).cumsum().tolist()
        for i, a, b in zip(together, [0, *ends], ends):
            found[i] = ids[a:b]
        return found

    def merge(self, chunk: str) -> list[int]:
        """The ids of one chunk, by an agenda of its own."""
        symbols = list(chunk)
        after = list(range(1, len(symbols) + 1))
        before = list(range(-1, len(symbols) - 1))
        scores = self.scores
        agenda = [(-scores[pair], i, pair) for i, pair in enumerate(map(str.__add__, chunk, chunk[1:]))
                  if pair in scores]
        heapq.heapify(agenda)
        end = len(symbols)
        while agenda:
            _, i, pair = heapq.heappop(agenda)
            j = after[i]
            if not symbols[i] or j == end or symbols[i] + symbols[j] != pair:
                continue  # one of the two has been merged since
            symbols[i], symbols[j] = pair, ""
            after[i] = k = after[j]
            if k != end:
                before[k] = i
                if (new := pair + symbols[k]) in scores:
                    heapq.heappush(agenda, (-scores[new], i, new))
            if (h := before[i]) >= 0 and (new := symbols[h] + pair) in scores:
                heapq.heappush(agenda, (-scores[new], h, new))
        found = []
        for s in filter(None, symbols):
            if (i := self.ids.get(s)) is not None:
                found.append(i)
            else:
                found.extend(self.bytes[b] for b in s.encode())
        return found

    def learn(self, new: list[str]) -> None:
        """Encode chunks not met before, and check them against the library."""
        if not new:
            return
        # The library puts a space mark in front of a text, but for an empty one. A chunk without a mark, or
        # that is only one, is given to it after a line feed, and the ids of both are taken off again.
        spaced = [c[0] == SPACE and len(c) > 1 for c in new]
        checked = self.library.encode([c[1:] if s else "\n" + c for c, s in zip(new, spaced)], num_threads=1)
        for c, s, own, ids in zip(new, spaced, self.merge_all(new), checked):
            ids = ids if s else ids[2:]
            self.differing += own != ids
            self.known[c] = array("i", ids).tobytes()

    def encode(self, texts: list[str]) -> Iterator[tuple[list[int], str]]:
        """Each text's ids, and the same in decimal, joined by spaces."""
        split = [_CHUNK.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.known) > self.remembered:
            self.known.clear()
        self.learn(list(set(filterfalse(self.known.__contains__, chain.from_iterable(split)))))
        for chunks in split:
            ids = array("i", b"".join(map(self.known.__getitem__, chunks))).tolist()
            yield ids, " ".join(map(self.decimals.__getitem__, ids))


_ENCODERS: dict[str, PieceEncoder] = {}


def encoder(model_file: str | None) -> PieceEncoder:
    """This worker's encoder for a vocabulary file; None: the file in ``TOKENIZER_DIR``."""
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    if path not in _ENCODERS:
        _ENCODERS[path] = PieceEncoder(path)
    return _ENCODERS[path]


def encode_texts(docs: DataFrame, text_column: str = "text", model_file: str | None = None,
                 keep_ids: bool = True) -> DataFrame:
    """``docs`` with each whole text's ids, the end id last, and the text decoded from them.

    Adds ``piece_ids`` (array of int, only with ``keep_ids``), ``n_tokens``, ``ids_sha256`` (of the
    decimal ids joined by one space), ``decoded_sha256`` and, with ``keep_ids``, ``decoded``;
    replaces columns of these names and drops the text. Null counts as empty and has the end
    id only. ``model_file`` is a path that every executor can open.
    """
    added = [("piece_ids", "array<int>"), ("decoded", "string")] if keep_ids else []
    added += [("n_tokens", "bigint"), ("ids_sha256", "string"), ("decoded_sha256", "string")]
    kept = [c for c in docs.columns if c != text_column and c not in dict(added)]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = encoder(model_file)
        end = tool.library.eos_id()
        for batch in batches:
            for first, texts in text_blocks(batch.column(len(kept))):
                rows = [(ids + [end], f"{s} {end}" if s else str(end)) for ids, s in tool.encode(texts.to_pylist())]
                decoded = tool.library.decode([ids for ids, _ in rows], num_threads=1)
                new = [pa.array([ids for ids, _ in rows], pa.list_(pa.int32())), pa.array(decoded)] if keep_ids else []
                new += [pa.array([len(ids) for ids, _ in rows], pa.int64()),
                        pa.array([hashlib.sha256(s.encode()).hexdigest() for _, s in rows]),
                        pa.array([hashlib.sha256(t.encode()).hexdigest() for t in decoded])]
                old = batch.slice(first, len(texts)).columns[:len(kept)]
                yield pa.RecordBatch.from_arrays([*old, *new], names=[*kept, *[n for n, _ in added]])

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for c in kept for f in [docs.schema[c]]]
                       + [f"{n} {t}" for n, t in added])
    return docs.select(*kept, text_column).mapInArrow(encode, schema)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and checksums of every document's ids and of the text decoded from them."""
    return encode_texts(read_documents(spark, folder).select("doc_id", "text"), keep_ids=False)
