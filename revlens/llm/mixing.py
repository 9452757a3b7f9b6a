"""Mix sources of text to target weights.

Every source has a target number of words. A source above its target is cut to
part of its documents; one below it is repeated. Which documents are taken in
the last, partial repeat is decided by a hash of the document: those below the
source's threshold. The threshold is found from histograms of words by source
and hash range. Each level divides only the range in which the target falls, so
no documents are sorted and none are gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.common import saved
from revlens.llm.words import WORD_PATTERN

#: Bits of the document hash that one histogram level resolves, and the levels.
BITS, LEVELS = 12, 3
#: Sources whose thresholds are sent to every executor (about 100 bytes each).
BROADCAST_SOURCES = 1_000_000


def word_count(text: Column) -> Column:
    """Words of a text: runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, weights: tuple[float, ...] = (5, 2, 1),
                   max_repeats: int = 3) -> DataFrame:
    """Add ``target`` words to one row per source (``source``, ``source_size``).

    Sources take the ``weights`` in turn, by code point of their names, null
    last. Together the targets equal the size of all sources. A source is
    repeated ``max_repeats`` times at most; what it cannot fill goes to the
    others by weight. With r the share of one unit of weight, each target is
    the smaller of ``max_repeats`` times the size and r times the weight; r is
    the largest share reached when the sources are filled from the one that is
    full first. The windows hold one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    rows = totals.withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
    full = F.col("source_size") * F.lit(max_repeats)
    by_share = Window.orderBy(full / F.col("_weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum(full).over(by_share.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weight_left = F.sum("_weight").over(by_share.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    rows = rows.withColumn("_share", (F.sum("source_size").over(everything) - before) / weight_left)
    share = F.max("_share").over(everything)
    return (rows.withColumn("target", F.least(full.cast("double"), share * F.col("_weight")))
            .select("source", "source_size", "target"))


def _cell(level: int) -> Column:
    """Leading hash bits of a document, as fine as histogram ``level``."""
    return F.shiftright(F.col("_cell"), BITS * (LEVELS - level))


def source_thresholds(sizes: DataFrame, weights: tuple[float, ...], max_repeats: int) -> DataFrame:
    """Per source: size, target, whole repeats and the hash threshold of the partial one.

    ``sizes`` has one row per document: ``source``, ``_words`` and ``_cell``.
    """
    sums = saved(sizes.groupBy("source", _cell(1).alias("_at")).agg(F.sum("_words").alias("_sum")))
    totals = sums.groupBy("source").agg(F.sum("_sum").alias("source_size"))
    targets = source_targets(totals, weights, max_repeats)
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = saved(targets.withColumn("_repeats", repeats.cast("long"))
                    .withColumn("_rest", F.col("target") - F.col("_repeats") * F.col("source_size")))
    small = targets.count() <= BROADCAST_SOURCES
    sent = F.broadcast if small else (lambda df: df)

    found = None
    for level in range(1, LEVELS + 1):
        if level == 1:
            ranges = sums.join(sent(targets.select(F.col("source").alias("_s"), "_rest")),
                               F.col("source").eqNullSafe(F.col("_s"))).withColumn("_before", F.lit(0))
        else:
            inside = F.col("source").eqNullSafe(F.col("_s")) & (_cell(level - 1) == F.col("_in"))
            edge = found.select(F.col("source").alias("_s"), "_rest", F.col("_at").alias("_in"), "_before")
            ranges = (sizes.join(sent(edge), inside)
                      .groupBy("source", "_rest", "_before", _cell(level).alias("_at"))
                      .agg(F.sum("_words").alias("_sum")))
        lower = Window.partitionBy("source").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
        found = (ranges.withColumn("_before", F.col("_before") + F.coalesce(F.sum("_sum").over(lower), F.lit(0)))
                 .filter((F.col("_before") <= F.col("_rest")) & (F.col("_rest") < F.col("_before") + F.col("_sum"))))
    nearer = F.col("_before") + F.col("_sum") - F.col("_rest") < F.col("_rest") - F.col("_before")
    edge = found.select(F.col("source").alias("_s"), (F.col("_at") + nearer.cast("long")).alias("_below"))
    out = (targets.join(edge, F.col("source").eqNullSafe(F.col("_s")), "left")
           .select(F.col("source").alias("_source"), "source_size", "target", "_repeats",
                   F.coalesce("_below", F.lit(0)).alias("_below")))
    return sent(out)


def mix_sources(docs: DataFrame, size: Column, source: str = "source", doc_id: str = "doc_id",
                weights: tuple[float, ...] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """Decide how often each document enters the mix.

    Adds ``size`` (words), ``source_size``, ``target`` (words of the source),
    ``copies`` (times the document is taken, 0 to ``max_repeats``) and ``taken``
    (size times copies). An input column with one of these names is replaced.

    The taken words of a source differ from its target by at most half a
    document, the one at the threshold. A null source is a source of its own; a
    document without words is never taken beyond whole repeats. Rows with the
    same id are taken or left together, because the choice depends on nothing
    but the id: a rerun takes the same documents.
    """
    cell = F.shiftrightunsigned(F.xxhash64(F.col(doc_id)), 64 - BITS * LEVELS)
    sizes = saved(docs.select(F.col(source).alias("source"), size.alias("_words"), cell.alias("_cell")))
    plan = source_thresholds(sizes, weights, max_repeats)
    kept = [c for c in docs.columns if c.lower() not in ("size", "source_size", "target", "copies", "taken")]
    marked = docs.select(*[F.col(f"`{c}`") for c in kept], size.alias("size"), cell.alias("_hash"),
                         F.col(source).alias("_from"))
    copies = F.col("_repeats") + (F.col("_hash") < F.col("_below")).cast("long")
    return (marked.join(plan, F.col("_from").eqNullSafe(F.col("_source")))
            .withColumn("copies", copies)
            .withColumn("taken", F.col("size") * F.col("copies"))
            .select(*kept, "size", "source_size", "target", "copies", "taken"))
