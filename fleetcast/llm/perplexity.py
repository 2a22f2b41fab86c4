"""Quality rules for texts: how much they repeat, and how surprising a language model finds them.

Every language has a model of its own texts: modified Kneser-Ney over byte n-grams. Spark counts the n-grams of all
documents that aren't littered with symbols, and works out the probabilities. They are kept in sorted hash arrays, in
parts of bounded size that go to the tasks one after another. N-grams seen once are left to the shorter ones, so that
no text makes its own noise likely.

A text is rejected if its perplexity lies above or below the band of its language: far outside the middle half of
that language's texts, and by more than the chance that a short text leaves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcast.llm.common import broadcast_if_small, mix64, range_hashes, read_documents, text_blocks, utf8_bytes
from fleetcast.plans.runtime import materialize

# Bytes of an n-gram, 7 at most; they are packed into one long.
ORDER = 5
# Of three bytes or more, n-grams seen less often are left to the shorter ones.
FEWEST = 2
# Largest part of a model, in bytes, that a task holds at once.
PART_BYTES = 128 << 20
ENTRY_BYTES = 12
# Log-probabilities are whole numbers of this many per unit, so that their sums don't depend on their order.
STEPS = 1024
# Distinct n-grams that a counting task keeps before it passes them on.
HELD_NGRAMS = 1 << 22

# Width of a band: quartile distances beyond the quartiles, with at least this much room for a small spread.
FENCE = 3.0
ROOM = 0.05
# Standard errors of a text's own mean that it is given beyond the band.
DOUBT = 4.0

UNKNOWN = "und"
SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
FEWEST_WORDS = 10
WINDOW = 5
MOST_REPEATED = 20  # percent of the words
# A model learns from the texts with at most this many symbols for a hundred words.
MOST_SYMBOLS = 10

_IS_SPACE = np.isin(np.arange(256), [*SPACES.encode()])
_IS_SYMBOL = np.isin(np.arange(256), [*SYMBOLS.encode()])
_FOLDED = np.arange(256, dtype=np.uint64)
_FOLDED[48:58] = 48  # all digits count as one


class Block:
    """Some texts as one array of bytes, with ``ORDER - 1`` zeros before each."""

    def __init__(self, texts: pa.LargeStringArray):
        data, offsets = utf8_bytes(texts)
        sizes = np.diff(offsets)
        self.n = len(texts)
        self.sizes = sizes
        self.starts = offsets[:-1] + np.arange(1, self.n + 1) * (ORDER - 1)
        self.places = np.arange(len(data)) + np.repeat(self.starts - offsets[:-1], sizes)
        self.data = np.zeros(len(data) + (self.n + 1) * (ORDER - 1), np.uint8)
        self.data[self.places] = data
        self.bytes = data
        self.offsets = offsets

    def ngrams(self) -> np.ndarray:
        """The n-gram that ends on each byte of the texts."""
        folded = _FOLDED[self.data]
        packed = np.zeros(len(folded), np.uint64)
        for back in range(ORDER):
            packed[back:] |= folded[:len(folded) - back] << np.uint64(8 * back)
        return packed[self.places]

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where each word starts and ends in ``data``, and the number of each text's first word (and of the end)."""
        inner = np.zeros(len(self.data) + 1, bool)
        inner[self.places] = ~_IS_SPACE[self.bytes]
        starts = np.flatnonzero(inner[1:] & ~inner[:-1]) + 1
        ends = np.flatnonzero(inner[:-1] & ~inner[1:]) + 1
        return starts, ends, np.searchsorted(starts, np.append(self.starts, len(inner)))

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sums over each text of a value for every byte of the texts."""
        return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[self.offsets])


# Counting and probabilities -----------------------------------------------------------

def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}

    def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        grams, place = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
        return grams, np.bincount(place, np.concatenate([n for _, n in parts]), len(grams)).astype(np.int64)

    def flush() -> Iterator[pa.RecordBatch]:
        for lang, parts in held.items():
            grams, n = merged(parts)
            for at in range(0, len(grams), 100_000):
                some = grams[at:at + 100_000].astype(np.int64)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(some), pa.string()), "gram": some,
                                                  "n": n[at:at + 100_000]})
        held.clear()

    for batch in batches:
        for lang, texts in by_language(batch.column(0), batch.column(1)):
            for _, some in text_blocks(texts):
                parts = held.setdefault(lang, [])
                block = Block(some)
                plain = block.per_text(_IS_SYMBOL[block.bytes]) * 100 <= MOST_SYMBOLS * np.diff(block.words()[2])
                parts.append(np.unique(block.ngrams()[np.repeat(plain, block.sizes)], return_counts=True))
                if len(parts) > 8 and sum(len(g) for g, _ in parts[1:]) > len(parts[0][0]):
                    parts[:] = [merged(parts)]
        if sum(len(g) for parts in held.values() for g, _ in parts) > HELD_NGRAMS:
            yield from flush()
    yield from flush()


def by_language(texts: pa.Array, langs: pa.Array) -> Iterator[tuple[str, pa.Array]]:
    for lang in langs.unique().to_pylist():
        yield lang, texts.filter(pc.equal(langs, lang))


def _mask(order: int) -> int:
    return (1 << 8 * order) - 1


def count_ngrams(texts: DataFrame) -> DataFrame:
    """``lang, size, gram, n`` of all byte n-grams of ``texts`` (``text, lang``). The longest are counted in the
    texts; a shorter one counts the different bytes that stand before it."""
    whole = texts.mapInArrow(_count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    whole = materialize(whole, "ngram-counts")
    before = F.expr("shiftrightunsigned(gram, 8 * size) & 255")
    seen = [F.bit_or(F.when(F.floor(before / 64) == i, F.expr("shiftleft(1L, cast(before % 64 as int))")).otherwise(0))
            for i in range(4)]
    shorter = (whole.withColumn("size", F.explode(F.array(*[F.lit(k) for k in range(1, ORDER)])))
               .withColumn("before", before).groupBy("lang", "size", F.expr("gram & (shiftleft(1L, 8 * size) - 1)").alias("gram"))
               .agg(*[s.alias(f"s{i}") for i, s in enumerate(seen)]))
    total = sum((F.bit_count(f"s{i}") for i in range(1, 4)), F.bit_count("s0"))
    return (shorter.select("lang", "size", "gram", total.cast("long").alias("n"))
            .union(whole.select("lang", F.lit(ORDER), "gram", "n")))


def _discount(times: int) -> Column:
    """What is taken off the count of an n-gram seen so many times (3: or more), from how many are seen 1 to 4 times."""
    expected = times - (times + 1) * F.try_divide(F.col("n1") * F.col(f"n{times + 1}"),
                                                  (F.col("n1") + 2 * F.col("n2")) * F.col(f"n{times}"))
    usable = (F.col("n1") > 0) & (F.col(f"n{times}") > 0)
    return F.when(usable, F.least(F.greatest(expected, F.lit(0.1)), F.lit(float(times)))).otherwise(times / 2)


def ngram_model(texts: DataFrame) -> DataFrame:
    """``lang, size, gram, p, rest`` of the n-grams kept: the probability of the last byte behind the others, and
    what is left, behind the whole n-gram, for bytes that the longer n-grams don't list (null if it heads none)."""
    counts = materialize(count_ngrams(texts), "ngrams")
    times = counts.groupBy("lang", "size").agg(*[F.count(F.when(F.col("n") == i, 1)).alias(f"n{i}") for i in range(1, 5)])
    discounts = materialize(times.select("lang", "size", *[_discount(i).alias(f"d{i}") for i in (1, 2, 3)]), "discounts")
    # A context has 256 continuations at most.
    context = Window.partitionBy("lang", "size", "context")
    off = F.when(F.col("n") == 1, F.col("d1")).when(F.col("n") == 2, F.col("d2")).otherwise(F.col("d3"))
    kept = (F.col("size") <= 2) | (F.col("n") >= FEWEST)
    shares = (counts.join(broadcast_if_small(discounts, 100), ["lang", "size"])
              .withColumn("context", F.shiftrightunsigned("gram", 8)).withColumn("off", off).withColumn("kept", kept)
              .select("lang", "size", "gram", "context", "kept",
                      F.when(F.col("kept"), (F.col("n") - F.col("off")) / F.sum("n").over(context)).otherwise(0.0).alias("share"),
                      (F.sum(F.when(F.col("kept"), F.col("off")).otherwise(F.col("n"))).over(context)
                       / F.sum("n").over(context)).alias("left")))
    shares = materialize(shares, "ngram-shares")
    shorter, levels = None, []
    for size in range(1, ORDER + 1):
        level = shares.filter(F.col("size") == size)
        if shorter is None:
            p = F.col("share") + F.col("left") / 256
        else:
            level = level.withColumn("suffix", F.col("gram").bitwiseAND(_mask(size - 1))).join(
                shorter.select("lang", F.col("gram").alias("suffix"), F.col("p").alias("shorter")), ["lang", "suffix"])
            p = F.col("share") + F.col("left") * F.col("shorter")
        shorter = materialize(level.select("lang", "size", "gram", "context", "kept", "left", p.alias("p")), f"ngrams-{size}")
        levels.append(shorter)
    rows = levels[0]
    for level in levels[1:]:
        rows = rows.union(level)
    heads = rows.groupBy("lang", F.col("size") - 1, "context").agg(F.first("left"))
    return (rows.filter("kept").select("lang", "size", "gram", F.log("p").alias("p"), F.lit(None).cast("double").alias("rest"))
            .union(heads.select("*", F.lit(None).cast("double")).toDF("lang", "size", "gram", "rest", "p")
                   .select("lang", "size", "gram", "p", F.log("rest").alias("rest"))))


# Sorted hash arrays -------------------------------------------------------------------

# Hashes in ascending order, their values, the first place of each group of hashes with equal leading bits, and the
# number of the other bits.
HashArray = tuple[np.ndarray, np.ndarray, np.ndarray, np.uint64]


def hash_array(keys: np.ndarray, values: np.ndarray) -> HashArray:
    """Whole numbers to be found by different 64-bit keys."""
    hashes = mix64(keys)
    order = np.argsort(hashes)
    hashes = hashes[order]
    shift = np.uint64(64 - max(1, len(keys).bit_length()))
    heads = np.arange(1 << (64 - int(shift)), dtype=np.uint64) << shift
    return (np.append(hashes, ~np.uint64(0)), np.append(values[order], 0).astype(np.int32),
            np.searchsorted(hashes, heads).astype(np.int32), shift)


def find(array: HashArray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Values of the keys, and which of them are there (the value of others is 0)."""
    hashes, values, first, shift = array
    wanted = mix64(keys)
    place = first[wanted >> shift]
    behind = np.flatnonzero(hashes[place] < wanted)
    while len(behind):
        place[behind] += 1
        behind = behind[hashes[place[behind]] < wanted[behind]]
    found = (hashes[place] == wanted) & (place < len(hashes) - 1)
    return np.where(found, values[place], 0), found


def _keys(grams: np.ndarray, size: int | np.ndarray) -> np.ndarray:
    return grams | np.asarray(size).astype(np.uint64) << np.uint64(56)


def _part_of(grams: np.ndarray, parts: int) -> np.ndarray:
    """The model part with everything about the byte behind these two, but for the shortest n-grams."""
    return mix64(grams & np.uint64(0xFFFF)) % np.uint64(parts)


def model_parts(model: DataFrame, part_bytes: int = PART_BYTES) -> Iterator[tuple[int, int, dict[str, tuple[HashArray, HashArray]]]]:
    """Number of the part, number of parts, and the part of the model: for each language its probabilities and its rests."""
    model = materialize(model, "ngram-model")
    parts = max(1, -(-model.count() * ENTRY_BYTES // part_bytes))
    # The two bytes before the last one of an n-gram, or the last two of a context, name the part.
    pair = F.when(F.col("p").isNotNull(), F.shiftrightunsigned("gram", 8)).otherwise(F.col("gram"))
    short = F.col("size") <= F.when(F.col("p").isNotNull(), 2).otherwise(1)
    if parts > 1:
        numbers = F.udf(lambda g: int(_part_of(np.array([g], np.uint64), parts)[0]), "int")
        pairs = materialize(model.filter(~short).select(pair.bitwiseAND(0xFFFF).alias("pair")).distinct()
                            .withColumn("part", numbers("pair")), "pairs")
        model = (model.withColumn("pair", F.when(~short, pair.bitwiseAND(0xFFFF)))
                 .join(F.broadcast(pairs), "pair", "left"))  # 65,536 pairs at most
    for part in range(parts):
        rows = model if parts == 1 else model.filter(F.col("part").isNull() | (F.col("part") == part))
        rows = rows.select("lang", "size", "gram", F.round(F.coalesce("p", "rest") * STEPS).cast("int").alias("value"),
                           F.col("p").isNotNull().alias("listed")).toArrow()
        found = {}
        for lang in rows["lang"].unique().to_pylist():
            own = rows.filter(pc.equal(rows["lang"], lang))
            keys = _keys(own["gram"].to_numpy().astype(np.uint64), own["size"].to_numpy())
            values, listed = own["value"].to_numpy(), own["listed"].to_numpy()
            found[lang] = hash_array(keys[listed], values[listed]), hash_array(keys[~listed], values[~listed])
        yield part, parts, found


def log_probabilities(grams: np.ndarray, model: tuple[HashArray, HashArray]) -> np.ndarray:
    """Log-probability, in steps, of the last byte of each n-gram behind the others."""
    listed, rests = model
    total = np.zeros(len(grams), np.int64)
    todo = np.arange(len(grams))
    for size in range(ORDER, 0, -1):
        some = grams[todo] & np.uint64(_mask(size))
        value, found = find(listed, _keys(some, size))
        total[todo] += value
        todo, some = todo[~found], some[~found]
        if not len(todo):
            return total
        total[todo] += find(rests, _keys(some >> np.uint64(8), size - 1))[0]
    total[todo] -= round(np.log(256) * STEPS)
    return total


# Texts --------------------------------------------------------------------------------

def text_counts(texts: pa.LargeStringArray, block: Block) -> dict[str, np.ndarray]:
    """Words and what speaks against a text: symbols, lines given before, words in passages given before."""
    starts, ends, first = block.words()
    n_words = np.diff(first)
    words = range_hashes(block.data, starts, ends)
    windows = np.zeros(max(0, len(words) - WINDOW + 1), np.uint64)
    for i in range(WINDOW):
        windows = mix64(windows + words[i:i + len(windows)])
    text = np.repeat(np.arange(block.n), n_words)
    at = np.flatnonzero(text[:len(windows)] == text[WINDOW - 1:])
    hashes = windows[at] + mix64(text[at].astype(np.uint64))
    order = np.argsort(hashes)
    same = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
    repeated = at[np.unique(np.concatenate([order[same], order[same + 1]]))]
    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, repeated, 1)
    np.add.at(covered, repeated + WINDOW, -1)
    covered = np.append(0, np.cumsum(np.cumsum(covered[:-1]) > 0))
    lines = [[line for line in text.split("\n") if line.strip(SPACES)] for text in texts.to_pylist()]
    return {"n_words": n_words,
            "word_chars": block.per_text(~_IS_SPACE[block.bytes] & (block.bytes & 0xC0 != 0x80)),
            "n_symbols": block.per_text(_IS_SYMBOL[block.bytes]),
            "n_dup_lines": np.array([len(some) - len(set(some)) for some in lines], np.int64),
            "n_repeat_words": np.diff(covered[first])}


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SUMS = ["_bytes", "_sum", "_squares"]


def score_texts(docs: DataFrame, model: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """``docs`` (with ``text`` and a ``lang`` that is never null) without their texts, but with the counts of
    :func:`text_counts`, their number of bytes, and the sum and sum of squares of the bytes' log-probabilities."""
    kept = [c for c in docs.columns if c != "text"]
    scored = docs.select(*kept, "text", *[F.lit(0).cast("long").alias(c) for c in SUMS])
    for part, parts, arrays in model_parts(model, part_bytes):
        shared = docs.sparkSession.sparkContext.broadcast(arrays)
        last = part == parts - 1
        names = [*kept, *([] if last else ["text"]), *SUMS, *(COUNTS if last else [])]

        def add(batches: Iterator[pa.RecordBatch], part=part, parts=parts, shared=shared, last=last,
                names=names) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at, texts in text_blocks(batch.column("text")):
                    block = Block(texts)
                    rows = batch.slice(at, len(texts))
                    grams = block.ngrams()
                    steps = np.zeros(len(grams), np.int64)
                    langs = rows.column("lang").dictionary_encode()
                    lang = np.repeat(langs.indices.to_numpy(), block.sizes)
                    mine = _part_of(grams >> np.uint64(8), parts) == part if parts > 1 else np.ones(len(grams), bool)
                    for i, name in enumerate(langs.dictionary.to_pylist()):
                        if name in shared.value:
                            chosen = np.flatnonzero(mine & (lang == i))
                            steps[chosen] = log_probabilities(grams[chosen], shared.value[name])
                    sums = {"_bytes": block.sizes, "_sum": block.per_text(steps), "_squares": block.per_text(steps**2)}
                    if last:
                        sums |= text_counts(texts, block)
                    columns = {c: rows.column(c) for c in names if c not in sums}
                    for c in ("_sum", "_squares"):
                        sums[c] = sums[c] + rows.column(c).to_numpy()
                    yield pa.RecordBatch.from_pydict({c: columns.get(c, sums.get(c)) for c in names})

        schema = ", ".join(f"`{c}` {scored.schema[c].dataType.simpleString() if c in scored.columns else 'long'}" for c in names)
        scored = materialize(scored.mapInArrow(add, schema), f"scores-{part}")
    return scored


def judge_quality(docs: DataFrame) -> DataFrame:
    """The rules applied to ``docs`` (``doc_id, text, lang``; other columns are left out), a row for each.

    ``base_failed`` marks texts with fewer than 10 words or with over a fifth of the words in passages that the text
    holds before. ``kept`` is true for the others if their ``perplexity`` (of a byte, in the model of their language) is
    inside their language's band, ``lowest`` to ``highest``. A null text counts as empty, a null language as one of its
    own. An empty text has no perplexity; where a language has only texts littered with symbols, all have perplexity 1.
    Repeated rows are judged alike.
    """
    docs = docs.select("doc_id", "text", F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"))
    scored = score_texts(docs, ngram_model(docs.select("text", "lang")))
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    size = F.nullif("_bytes", F.lit(0))
    scored = scored.withColumn("base_failed", failed).withColumn("_mean", -F.col("_sum") / size / STEPS)
    # Rounded means have few different values, so that exact quartiles take little memory.
    quartile = [F.percentile(F.round("_mean", 3), q) for q in (0.25, 0.75)]
    bands = scored.filter("not base_failed").groupBy("lang").agg(quartile[0].alias("_low"), quartile[1].alias("_high"))
    width = FENCE * (F.col("_high") - F.col("_low")) + ROOM
    bands = materialize(bands.select("lang", (F.col("_low") - width).alias("_low"), (F.col("_high") + width).alias("_high")), "bands")
    variance = F.greatest(F.col("_squares") / size / STEPS**2 - F.col("_mean")**2, F.lit(0.0))
    doubt = DOUBT * F.sqrt(variance / size)
    inside = F.col("_mean").between(F.col("_low") - doubt, F.col("_high") + doubt)
    return scored.join(broadcast_if_small(bands, 100), "lang", "left").select(
        "doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & F.coalesce(inside, F.lit(False))).alias("kept"),
        "lang", F.exp("_mean").alias("perplexity"), F.exp("_low").alias("lowest"), F.exp("_high").alias("highest"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document of a data folder."""
    return judge_quality(read_documents(spark, folder))
