"""Mix document sources to target shares by entropy balancing.

Each source gets a target number of words.  Every document's rate, the mean
number of copies the mix takes of it, starts at one and is tilted by its length
just so far that its source meets the target: of all rates from 0 to ``LIMIT``
these have the least relative entropy to taking everything once.  The tilt of
each source solves a convex dual problem, found by Newton's method over counts
of documents by source and length.  Rates are then rounded into whole copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.tables import text_key, written
from tidewater.sources import read_table

WORD = r"[^\x20\x09-\x0D]+"
SOURCE_WEIGHTS = (5, 2, 1)
SHARE = 1.5
LIMIT = 2
# Documents of one source and length that are ranked together for rounding.
RANKED_TOGETHER = 2000
MAX_STEPS = 60


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float) -> DataFrame:
    """``key``, ``source_size`` and ``target`` for each source.

    Sources in code point order, null last, take the weights in turn.  Together
    they get ``share`` times all words; a source that would get over ``LIMIT``
    times its size stops there, and the others share the rest by weight.
    """
    # One row for each source from here on.
    sources = sizes.groupBy("key", "source").agg(F.sum("size").alias("source_size"))
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(in_order) - 1) % len(weights)
    sources = sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place + 1))
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("source_size") / F.col("weight"), "key").rowsBetween(Window.unboundedPreceding, -1)
    full = F.col("source_size") * LIMIT
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum(full).over(filling), F.lit(0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(filling), F.lit(0.0))
    sources = sources.withColumns({"level": left / open_weight, "full": full.cast("double")})
    capped = F.col("full") <= F.col("weight") * F.col("level")
    # All sources after the first open one, in filling order, are open at its level.
    level = F.min(F.when(~capped, F.struct(F.col("source_size") / F.col("weight"), "key", "level"))).over(everything)
    target = F.when(capped, F.col("full")).otherwise(F.col("weight") * level.getField("level"))
    return sources.select("key", "source_size", F.coalesce(target, "full").alias("target"))


def _rate() -> Column:
    """Copies per document; the tilt is null where everything is taken ``LIMIT`` times."""
    tilted = LIMIT / (1 + F.exp(-F.col("tilt") * F.col("size") / F.col("scale")))
    return F.when(F.col("tilt").isNull(), F.lit(float(LIMIT))).otherwise(tilted)


def source_tilts(cells: DataFrame, targets: DataFrame) -> DataFrame:
    """Solve the dual problem of every source at once: adds ``scale`` and ``tilt`` to ``targets``.

    ``cells`` counts documents ``n`` by ``key`` and ``size``.  A Newton step that
    leaves the known bounds of a tilt is replaced by halving or doubling.
    """
    scale = cells.groupBy("key").agg(F.try_divide(F.sum(F.expr("n * size * double(size)")), F.sum(F.expr("n * size"))).alias("scale"))
    full = F.col("target") >= F.col("source_size") * LIMIT * (1 - 1e-9)
    state = targets.join(scale, "key").select(
        "key", "source_size", "target", F.coalesce("scale", F.lit(1.0)).alias("scale"),
        F.when(~full, F.log(F.try_divide("target", F.col("source_size") * LIMIT - F.col("target")))).alias("tilt"),
        F.lit(None).cast("double").alias("low"), F.lit(None).cast("double").alias("high"), F.lit(1.0).alias("error"),
    )
    state = written(state, "mixing-tilts")
    for _ in range(MAX_STEPS):
        rate = _rate()
        slope = rate * (1 - rate / LIMIT) * F.col("size") / F.col("scale")
        sums = (
            cells.join(F.broadcast(state.filter("tilt is not null").select("key", "scale", "tilt")), "key")
            .groupBy("key")
            .agg(
                F.sum(F.col("n") * F.col("size") * rate).alias("taken"),
                F.sum(F.col("n") * F.col("size") * slope).alias("slope"),
            )
        )
        over = F.col("taken") > F.col("target")
        low = F.when(over, F.col("low")).otherwise(F.col("tilt"))
        high = F.when(over, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") - F.try_divide(F.col("taken") - F.col("target"), "slope")
        away = F.when(over, F.col("tilt") - 1 - F.abs("tilt")).otherwise(F.col("tilt") + 1 + F.abs("tilt"))
        reach = 2 + 2 * F.abs("tilt")
        inside = (F.col("slope") > 0) & newton.between(
            F.coalesce("new_low", F.col("tilt") - reach), F.coalesce("new_high", F.col("tilt") + reach)
        )
        state = written(
            state.join(sums, "key", "left")
            .withColumns({"new_low": low, "new_high": high})
            .select(
                "key", "source_size", "target", "scale",
                F.when(F.col("tilt").isNull() | F.col("taken").isNull(), F.col("tilt"))
                .when(inside, newton)
                .otherwise(F.coalesce((F.col("new_low") + F.col("new_high")) / 2, away))
                .alias("tilt"),
                F.col("new_low").alias("low"), F.col("new_high").alias("high"),
                F.coalesce(F.abs(F.col("taken") - F.col("target")) / F.greatest("target", F.lit(1.0)), F.lit(0.0)).alias("error"),
            ),
            "mixing-tilts",
        )
        if (state.agg(F.max("error")).first()[0] or 0) < 1e-6:
            break
    return state


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS, share: float = SHARE) -> DataFrame:
    """How often the mix takes every document.

    Returns ``doc_id``, ``size`` (words; 0 for a null text), ``source_size``,
    ``target`` (words for its source), ``taken`` (words the mix takes), ``copies``
    and ``body`` (the text's key).  ``docs`` needs ``doc_id``, ``text`` and
    ``source``; a null source is a source of its own.  Rounding goes through a
    source from long to short documents and carries what is over, so that a
    source misses its target by about the length of a document at most.  Reruns agree.
    """
    sizes = written(
        docs.select(
            "doc_id",
            "source",
            F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key"),
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            text_key().alias("body"),
        ),
        "mixing-sizes",
    )
    cells = written(sizes.groupBy("key", "size").agg(F.count("*").alias("n")), "mixing-lengths")
    tilts = source_tilts(cells, source_targets(sizes, weights, share))

    # Cells of many documents are cut by hash, so that none has to be ranked in one task.
    parts = F.ceil(F.col("n") / RANKED_TOGETHER)
    rows = sizes.join(cells, ["key", "size"]).withColumn("part", F.pmod(F.xxhash64("doc_id", "body"), parts))
    before = Window.partitionBy("key").orderBy(F.col("size").desc(), "part").rowsBetween(Window.unboundedPreceding, -1)
    plan = (
        rows.groupBy("key", "size", "part")
        .agg(F.count("*").alias("n"))
        .join(tilts, "key")
        .withColumn("rate", _rate())
        .select(
            "key", "size", "part", "source_size", "target", "rate",
            F.coalesce(F.sum(F.col("n") * F.col("rate")).over(before), F.lit(0.0)).alias("before"),
        )
    )
    ranked = rows.repartition("key", "size", "part").withColumn(
        "rank", F.row_number().over(Window.partitionBy("key", "size", "part").orderBy("doc_id", "body"))
    ).join(plan, ["key", "size", "part"])
    upto = lambda rank: F.floor(F.col("before") + rank * F.col("rate") + 0.5)
    copies = F.greatest(F.lit(0), F.least(F.lit(LIMIT), upto(F.col("rank")) - upto(F.col("rank") - 1)))
    return ranked.withColumn("copies", copies.cast("int")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies", "body"
    )


def documents_source_mix(spark, data_dir: str) -> DataFrame:
    """How often a mix of the table ``documents`` takes each document."""
    return mix_sources(read_table(spark, data_dir, "documents"))
