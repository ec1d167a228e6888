"""Mixing document sources to target weights.

Each source gets a share of all words by its weight, limited to a few times its
own size. Whole passes over the source come first; the rest is drawn without
replacement by Efraimidis-Spirakis keys (exponential variates divided by the
document's quality weight): documents are sorted by key within their source and
taken while the running sum of their sizes stays within the budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatline.llm.common import WORD, staged, whole_text
from beatline.settings import partitions_for

# Weights of the sources in code point order, repeated as often as needed.
WEIGHTS = (5.0, 2.0, 1.0)
# No source contributes more than this many times its size.
MOST_PASSES = 3
SEED = 20
# Bounds of a document's quality weight.
LOW, HIGH = 0.5, 1.5
# A source's keys are sorted in ranges of about this many rows, or the square root of all.
RANGE_ROWS = 512


def quality_weight(text: str = "text") -> Column:
    """0.5 to 1.5: the share of characters that are letters, digits or white space, plus a half."""
    whole = whole_text(text)
    plain = F.length(whole) - F.length(F.regexp_replace(whole, r"[\p{L}\p{M}\p{N}\s]+", ""))
    return F.lit(LOW) + F.coalesce(F.try_divide(plain, F.length(whole)), F.lit(0.0))


def _keyed(docs: DataFrame, text: str, weight: Column, seed: int) -> DataFrame:
    """``row`` (all of ``docs`` in one column, so that no name can clash), ``source`` and ``draw_``: size and sampling key.

    Chances depend on the text, too, so that rows that share an id, or have none, are drawn one by one.
    """
    size = F.regexp_count(whole_text(text), F.lit(WORD)).cast("long")
    chance = (F.xxhash64("doc_id", text, F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1)) + 0.5) / F.lit(float(1 << 53))
    bounded = F.greatest(F.lit(LOW), F.least(F.lit(HIGH), F.coalesce(weight, F.lit(LOW))))
    draw = F.struct((-F.log(chance) / bounded).alias("key"), "doc_id", size.alias("size"), F.xxhash64(text).alias("mark"))
    return docs.select(F.struct("*").alias("row"), "source", draw.alias("draw_"))


def source_weights(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Adds ``weight`` by the position of ``source`` in code point order, null last.

    Positions come from a range-partitioned sort: each range is numbered on its
    own, and only one row per range is summed up.
    """
    last = F.col("source").isNull()
    dealt = sources.repartitionByRange(partitions_for(sources), last, "source")
    ranges = staged(dealt.withColumn("range", F.spark_partition_id()), "source-ranges")
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("range").count().select("range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("range").orderBy(last, "source")) - 1 + F.col("start")
    cycle = F.array(*map(F.lit, weights))
    return ranges.join(starts, "range").withColumn("weight", F.get(cycle, F.pmod(place, F.lit(len(weights))).cast("int"))).drop("range", "start")


def source_targets(sources: DataFrame, most: float = MOST_PASSES) -> DataFrame:
    """Adds ``target``: the words that each source contributes.

    All words are shared by ``weight``; a source stops at ``most`` times its
    ``source_size``, and the excess is shared again until none is above.
    """
    cap = F.lit(most) * F.col("source_size")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, capped = 0.0, -1
    while True:
        full = cap <= F.lit(level) * F.col("weight")
        sums = sources.agg(
            F.count(F.when(full, 1)).alias("n"),
            F.sum(F.when(full, cap).otherwise(0)).alias("taken"),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).alias("open"),
        ).first()
        if sums["n"] == capped or not sums["open"]:
            break
        capped, level = sums["n"], (total - sums["taken"]) / sums["open"]
    return sources.withColumn("target", F.least(cap, F.lit(level) * F.col("weight")).cast("double"))


def _cuts(drawn: DataFrame, sources: DataFrame) -> DataFrame:
    """The last document, in key order, that each source still takes: ``source``, ``cut``."""
    rows = drawn.join(sources.select(F.col("source").alias("s"), "docs", "budget"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    ranges = F.ceil(F.col("docs") / F.greatest(F.lit(float(RANGE_ROWS)), F.sqrt("docs")))
    # keys grow with the range, and no range gets more than HIGH / LOW times its share
    place = F.floor(ranges * (1 - F.exp(-F.col("draw_.key") * LOW))).cast("long")
    rows = rows.select("source", "budget", "draw_", place.alias("range"))
    sums = rows.groupBy("source", "range").agg(F.sum("draw_.size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(F.col("source").alias("s"), F.col("range").alias("r"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start"))
    inside = Window.partitionBy("source", "range").orderBy("draw_").rowsBetween(Window.unboundedPreceding, 0)
    reached = F.sum("draw_.size").over(inside)
    rows = rows.withColumn("reached", reached).join(starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("range") == F.col("r")))
    # the document at the border is taken if that comes closer to the budget
    taken = F.col("start") + F.col("reached") - F.col("draw_.size") / 2 <= F.col("budget")
    return rows.where(taken).groupBy("source").agg(F.max("draw_").alias("cut"))


def _planned(drawn: DataFrame) -> DataFrame:
    """One row per source: sizes, target, whole passes and the last document drawn."""
    sizes = drawn.groupBy("source").agg(F.sum("draw_.size").alias("source_size"), F.count("*").alias("docs"))
    sources = staged(source_targets(staged(source_weights(staged(sizes, "source-sizes")), "source-weights")), "source-targets")
    passes = F.coalesce(F.floor(F.try_divide(F.col("target"), F.col("source_size"))), F.lit(1)).cast("int")
    sources = sources.withColumn("passes", passes).withColumn("budget", F.col("target") - F.col("passes") * F.col("source_size"))
    cuts = _cuts(drawn, sources).select(F.col("source").alias("s"), "cut")
    return staged(sources.join(cuts, F.col("source").eqNullSafe(F.col("s")), "left").drop("s", "docs", "budget"), "source-plan")


def _counted(keyed: DataFrame, plan: DataFrame) -> DataFrame:
    plan = plan.withColumnsRenamed({c: f"{c}_" for c in plan.columns})
    more = F.when(F.col("draw_") <= F.col("cut_"), 1).otherwise(0)
    joined = keyed.join(plan, F.col("source").eqNullSafe(F.col("source_")))
    return joined.withColumn("copies_", F.col("passes_") + more)


def mix(docs: DataFrame, text: str = "text", weight: Column | None = None, seed: int = SEED) -> DataFrame:
    """How much of every document the mix takes.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` (of its
    source) and ``taken`` (size times copies). Null texts have size 0; null
    sources form one source, the last. A source without words gives each
    document one copy of nothing. Rows that repeat an id and a text share one
    key and one fate. Reruns agree; other columns are ignored.
    """
    weight = quality_weight(text) if weight is None else weight
    drawn = staged(_keyed(docs, text, weight, seed).select("source", "draw_"), "document-draws")
    rows = _counted(drawn, _planned(drawn))
    return rows.select(
        "draw_.doc_id",
        "draw_.size",
        F.col("source_size_").alias("source_size"),
        F.col("target_").alias("target"),
        (F.col("draw_.size") * F.col("copies_")).alias("taken"),
    )


def mixed(docs: DataFrame, text: str = "text", weight: Column | None = None, seed: int = SEED) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, columns unchanged.

    See ``mix`` for texts, sources and ids that are null or repeated. An empty table stays empty; other
    columns may have any names.
    """
    weight = quality_weight(text) if weight is None else weight
    keyed = _keyed(docs, text, weight, seed)
    plan = _planned(staged(keyed.select("source", "draw_"), "document-draws"))
    rows = _counted(keyed, plan).where("copies_ > 0")
    copies = F.explode(F.sequence(F.lit(1), F.col("copies_")))
    return rows.select("row", copies).select("row.*")
