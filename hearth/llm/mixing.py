"""Mixing of sources: which documents to take, and how often, to meet a word budget."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.llm.common import cut, decided, join_groups, numbered, small_or_shuffled, text_or_empty, with_decision

#: Bits of a document's hash that each histogram looks at, and how many there are.
BITS, LEVELS = 12, 3


def word_count(text: Column) -> Column:
    """Number of runs of other characters than ASCII white space."""
    ends_in_word = F.rtrim(text, F.lit(" \t\n\x0b\x0c\r"))
    return F.octet_length(F.regexp_replace(ends_in_word, r"[ \x09-\x0D]*+[^ \x09-\x0D]++", "w")).cast("long")


def share_budget(sources: DataFrame, budget: float, repeats: float) -> DataFrame:
    """``sources`` (``source``, ``weight``, ``source_size``) with each one's ``target``.

    The budget, as a multiple of all words, is shared by weight; no target passes ``repeats``
    times its source's words, and what is cut off goes to the others by weight.  Sources
    reach their ceiling in order of ceiling by weight, so running sums find where this ends.
    """
    order = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    every = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ceiling = F.col("source_size") * F.lit(float(repeats))
    level = (F.lit(float(budget)) * F.sum("source_size").over(every) - F.coalesce(F.sum("ceiling").over(before), F.lit(0.0))) / (
        F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    shared = (
        sources.withColumn("ceiling", ceiling)
        .withColumn("ratio", F.col("ceiling") / F.col("weight"))
        .withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("ratio") > F.col("level"), F.col("level"))).over(every))
    )
    return shared.withColumn(
        "target", F.least("ceiling", F.coalesce(F.col("level") * F.col("weight"), F.col("ceiling")))
    ).drop("ceiling", "ratio", "level")


def cycled_weights(sources: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """``sources`` with the ``weight`` that ``cycle`` gives them in order of their names, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*(F.lit(float(w)) for w in cycle))
    return sources.withColumn("weight", F.get(weights, place % len(cycle)))


def mix(docs: DataFrame, cycle: tuple[float, ...] = (3, 1, 2), budget: float = 1.5, repeats: int = 2) -> DataFrame:
    """How many times the mix takes each document, so that every source meets its target.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are ignored.  Returns a
    row per input row: ``doc_id``, ``text_hash``, ``source``, ``size`` (words; a null text has
    none), ``source_size``, ``target`` and ``copies`` (0 to ``repeats``).

    All documents of a source are taken as often as its target allows, and those whose
    hash lies below the source's threshold once more.  A larger budget only raises the
    threshold, so it takes all that a smaller one took.  The threshold comes from sums of
    words by source and leading hash bits: the range in which the target falls is looked
    at again by the next bits, and the rest of the source never is.  Rows that repeat a
    ``doc_id`` and text share a hash; where the target falls among them, as many are taken as
    it needs, and ``split`` is true.  A null source is a source of its own.
    """
    names = ["known", "name"]
    rows = cut(
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "source", word_count(text_or_empty()).alias("size"))
        .withColumn("known", F.col("source").isNotNull())
        .withColumn("name", F.coalesce("source", F.lit("")))
        .withColumn("draw", F.xxhash64("doc_id", "text_hash"))
        .withColumn("key", F.shiftrightunsigned("draw", 64 - BITS * LEVELS))
    )
    sources = rows.groupBy(*names).agg(
        F.first("source").alias("source"), F.sum("size").alias("source_size"), F.count("*").alias("rows")
    )
    targets = share_budget(cycled_weights(sources, cycle), budget, repeats)
    # Whole rounds over the source's documents, and the words still missing after them.
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(1))
    targets = cut(
        targets.withColumn("rounds", rounds.cast("int"))
        .withColumn("missing", F.col("target") - F.col("rounds") * F.col("source_size"))
        .select(*names, "source_size", "rows", "target", "rounds", "missing")
    )
    missing, inside = targets.select(*names, "missing"), rows.select(*names, "draw", "key", "size")
    for level in range(1, LEVELS + 1):
        inside = inside.withColumn("cell", F.shiftright("key", BITS * (LEVELS - level)))
        words = inside.groupBy(*names, "cell").agg(F.sum("size").alias("words"))
        below = F.sum("words").over(Window.partitionBy(*names).orderBy("cell")) - F.col("words")
        edges = cut(
            words.withColumn("below", below)
            .join(missing, names)
            .filter((F.col("below") <= F.col("missing")) & (F.col("missing") < F.col("below") + F.col("words")))
            .select(*names, "cell", "words", (F.col("missing") - F.col("below")).alias("missing"))
        )
        missing = edges.select(*names, "missing")
        inside = inside.join(small_or_shuffled(edges.select(*names, "cell"), edges.count()), [*names, "cell"])
    chosen = cut(targets.join(edges.select(*names, F.col("cell").alias("threshold")), names, "left").drop("missing"))
    drawn = join_groups(rows, chosen, names, "rows", rows.count()).drop("rows")
    # The last range holds equal rows, or very few documents: of these as many are taken as are needed.
    equal = inside.join(missing, names).groupBy(*names, "draw", "size", "missing").agg(F.count("*").alias("rows"))
    words = F.col("rows") * F.col("size")
    left = F.col("missing") - F.sum(words).over(Window.partitionBy(*names).orderBy("draw")) + words
    needed = F.least("rows", F.greatest(F.lit(0), F.round(F.try_divide(left, "size")))).cast("long")
    at_threshold = F.coalesce(F.col("key") == F.col("threshold"), F.lit(False))
    last = numbered(cut(drawn.filter(at_threshold)), [*names, "draw"]).join(equal.select(*names, "draw", needed.alias("needed")), [*names, "draw"])
    once_more = lambda taken: (F.col("rounds") + F.coalesce(taken, F.lit(False)).cast("int")).alias("copies")
    columns = ["doc_id", "text_hash", "source", "size", "source_size", "target"]
    return (
        drawn.filter(~at_threshold)
        .select(*columns, once_more(F.col("key") < F.col("threshold")), F.lit(False).alias("split"))
        .unionByName(last.select(*columns, once_more(F.col("number") <= F.col("needed")), F.lit(True).alias("split")))
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents that :func:`mix` takes, with all their columns, repeated where it says so."""
    decisions = decided(mix(docs).filter("split or copies != 1"), F.col("source").alias("decided_source"), "copies")
    least, total = F.min("copies"), F.sum("copies")
    changes = decisions.groupBy("decided_id", "decided_hash", "decided_source").agg(
        least.alias("decided_copies"), (total - least * F.count("*")).alias("decided_more")
    )
    joined = with_decision(docs, cut(changes), F.col("source").eqNullSafe(F.col("decided_source")))
    own = F.struct(*(docs[c] for c in docs.columns)).alias("document")
    joined = joined.select(own, "decided_id", "decided_hash", "decided_source", F.coalesce("decided_copies", F.lit(1)).alias("copies"), "decided_more")
    # Of equal rows, some can be taken once more than the others.
    uneven = F.coalesce(F.col("decided_more") > 0, F.lit(False))
    equal = F.xxhash64("decided_id", "decided_hash", "decided_source").alias("equal")
    some = numbered(cut(joined.filter(uneven).select("document", "copies", "decided_more", equal)), ["equal"])
    some = some.select("document", (F.col("copies") + (F.col("number") <= F.col("decided_more")).cast("int")).alias("copies"))
    every = joined.filter(~uneven).select("document", "copies").unionByName(some)
    return every.select("document", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))).select("document.*")
