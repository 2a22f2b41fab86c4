"""Mixing sources to target weights by Pareto order sampling.

Each source's share of the mix follows its weight, up to a most number of repeats. A
source whose target exceeds its size gives every document its whole copies; the rest of the
target is a sample without repeats: documents are ranked by their random odds divided by
their odds of inclusion, and the first ones are taken until the words left for the source are
reached. Ranks come from a seeded hash of the document's id, so reruns agree.

No task holds a source: running totals are kept per band of ranks, and only the band in which
a source's sample ends is put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcast.llm.common import WHITE_SPACE, broadcast_if_small, read_documents, with_given_columns
from fleetcast.plans.runtime import materialize

WEIGHTS = (3.0, 1.0, 2.0)
TOTAL_SHARE = 1.5
MOST_REPEATS = 2.0
RANK_BANDS = 1 << 14


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    gaps = F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\x20\x09-\x0D]+", "x")
    return F.length(F.regexp_replace(gaps, WHITE_SPACE, "")).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   total_share: float = TOTAL_SHARE, most: float = MOST_REPEATS) -> DataFrame:
    """Words that the mix takes of each source: ``source, source_size, target``.

    ``sizes`` holds ``source`` and ``source_size``. In order of their names by code point, null
    last, the sources weigh ``weights``, repeating. They share ``total_share`` of all words
    by weight; where that exceeds ``most`` times a source's size, the excess is shared again
    among the others, until none is above. All sources with room left then get the same
    words per weight, the level. In the order in which sources fill up, what is left of the
    total over the weights left rises to that level and falls after it, so it is the maximum.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(weights)
    weight = F.element_at(F.array(*map(F.lit, weights)), (place + 1).cast("int"))
    filling = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    level = ((F.lit(total_share) * F.sum("source_size").over(everything)
              - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
             / F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
    return (sizes.withColumn("weight", weight)
            .withColumn("most", F.col("source_size") * F.lit(float(most)))
            .withColumn("fills_at", F.col("most") / F.col("weight"))
            .withColumn("left_over", level)
            .withColumn("level", F.max("left_over").over(everything))
            .select("source", "source_size", F.least("most", F.expr("level * weight")).alias("target")))


# Columns that a mix adds to its documents.
ADDED = ("size", "source_size", "target", "copies")


def pareto_rank(id_column: str, inclusion: Column, seed: int) -> Column:
    """Random odds over inclusion odds, as a value from 0 to 1 that keeps their order. The random
    number is a hash of the id, so the rank doesn't depend on where or when a row is read."""
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_column), 11) + 0.5) / float(1 << 53)
    q = u / (1 - u) * (1 - inclusion) / inclusion
    return F.when(inclusion <= 0, 1.0).when(inclusion >= 1, 0.0).otherwise(q / (1 + q))


def sampling_rules(sizes: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """For each source, which of its documents the mix takes: ``source, source_size, target,
    whole`` (copies of every document), ``share`` (odds that one more is taken), ``cut`` (the
    first document, by rank, that no longer fits) and ``filler`` (the later document that
    brings the total closest to the target, if any does).

    ``sizes`` is a written table of ``doc_id, source, size``.
    """
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = (targets.withColumn("whole", F.floor(ratio + 1e-9))  # a full source: rounding aside
            .withColumn("share", F.greatest(F.lit(0.0), ratio - F.col("whole")))
            .withColumn("missing", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size"))))
    plan = materialize(plan, "plan")
    ranked = (with_source(sizes.filter("size > 0"), plan).filter("share > 0")
              .withColumn("rank", pareto_rank("doc_id", F.col("share"), seed))
              .withColumn("band", F.floor(F.col("rank") * RANK_BANDS)))
    by_band = Window.partitionBy("source").orderBy("band")
    ends = (ranked.groupBy("source", "band").agg(F.sum("size").alias("words"), F.first("missing").alias("missing"))
            .withColumn("upto", F.sum("words").over(by_band)).filter("upto > missing")
            .groupBy("source").agg(F.min(F.struct("band", F.expr("upto - words").alias("before"))).alias("end")))
    ends = materialize(ends, "ends")
    in_order = Window.partitionBy("source").orderBy("rank", "doc_id", "size")
    cuts = (with_source(ranked, ends).filter("band = end.band")
            .withColumn("upto", F.expr("end.before") + F.sum("size").over(
                in_order.rowsBetween(Window.unboundedPreceding, 0)))
            .filter("upto > missing").groupBy("source")
            .agg(F.min(F.struct("rank", "doc_id", "size", F.expr("missing - (upto - size)").alias("gap"))).alias("cut")))
    cuts = materialize(cuts, "cuts")
    fillers = (with_source(ranked, cuts)
               .filter("size < 2 * cut.gap and (rank, doc_id, size) >= (cut.rank, cut.doc_id, cut.size)")
               .groupBy("source")
               .agg(F.min(F.struct(F.expr("abs(size - cut.gap)").alias("off"), "rank", "doc_id", "size")).alias("filler")))
    return materialize(with_source(with_source(plan, cuts, "left"), fillers, "left"), "rules")


def with_source(rows: DataFrame, small: DataFrame, how: str = "inner") -> DataFrame:
    """Join a table with one row per source, null being a source too. It is broadcast only
    while it is small."""
    small = broadcast_if_small(small.withColumnRenamed("source", "_source"), 400)
    return rows.join(small, F.col("source").eqNullSafe(F.col("_source")), how).drop("_source")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                total_share: float = TOTAL_SHARE, most: float = MOST_REPEATS,
                seed: int = 20) -> DataFrame:
    """``docs`` with ``size`` (words), ``source_size``, ``target`` (of its source) and ``copies``
    (how often the mix takes the row); columns of these names are replaced.

    A source gives every document ``floor(target / source size)`` times and a sample of its
    documents once more. Rows without words are never sampled. Rows that repeat an id and
    size are taken alike. An empty table gives an empty mix.
    """
    sized = docs.drop(*ADDED).withColumn("size", word_count(F.col("text")))
    sizes = materialize(sized.select("doc_id", "source", "size"), "sizes")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rules = sampling_rules(sizes, source_targets(totals, weights, total_share, most), seed)
    if set(docs.columns) <= {"doc_id", "source", "text"}:
        sized = sizes
    sampled = F.expr("""share > 0 and size > 0 and (cut is null
        or (_rank, doc_id, size) < (cut.rank, cut.doc_id, cut.size)
        or (_rank, doc_id, size) <=> (filler.rank, filler.doc_id, filler.size))""")
    return (with_source(sized, rules).withColumn("_rank", pareto_rank("doc_id", F.col("share"), seed))
            .withColumn("copies", F.col("whole") + sampled.cast("long"))
            .select(*sized.columns, "source_size", "target", "copies"))


def repeat_to_mix(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as the mix takes it, columns as given."""
    def repeat(docs: DataFrame) -> DataFrame:
        taken = mix_sources(docs, **options).filter("copies > 0")
        return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))

    return with_given_columns(docs, ADDED, repeat)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the training mix takes of every document, next to its source's target."""
    mix = mix_sources(read_documents(spark, folder).select("doc_id", "source", "text"))
    return mix.select("doc_id", "size", "source_size", "target", F.expr("copies * size").alias("taken"), "source")
