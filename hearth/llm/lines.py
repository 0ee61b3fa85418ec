"""Removal of lines whose template recurs across documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.llm.common import cut, decided, join_groups, with_decision

#: White space inside a line that is not just one blank.
WIDE_SPACE = r"[\t\x0B\f\r][ \t\x0B\f\r]*| [ \t\x0B\f\r]+"


def _is_short(line: Column, least_tokens: int) -> Column:
    # A line of n words has n - 1 blanks; looking for them is cheaper than splitting short lines.
    return F.substring_index(line, " ", max(least_tokens - 1, 0)) == line


def _plain_lines(text: Column, least_tokens: int) -> Column:
    """The lines of ``text`` with one blank between words; digits, which vary from one use of a
    line to the next, read as 0 in lines of ``least_tokens`` words or more."""
    spaced = F.regexp_replace(text, WIDE_SPACE, " ")
    plain = F.split(F.regexp_replace(spaced, "[0-9]+", "0"), "\n")
    return F.zip_with(F.split(spaced, "\n"), plain, lambda own, line: F.when(_is_short(F.trim(line), least_tokens), own).otherwise(line))


def _places(docs: DataFrame, depth: int, least_tokens: int) -> DataFrame:
    """Where every line with words stands, its ``wording``, and the ``leaf`` that it reaches in the
    template tree; each wording of fewer than ``least_tokens`` words has a leaf of its own."""
    # Hashed and made plain before the texts are split: one pass over each text, not one per line.
    plain = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), _plain_lines(F.col("text"), least_tokens).alias("plain"))
    numbered = plain.select("doc_id", "text_hash", F.posexplode("plain").alias("at", "line"))
    lines = numbered.select("doc_id", "text_hash", "at", F.trim("line").alias("line")).filter("line != ''")
    # A line of n words has n - 1 blanks, so it need not be split to be placed in the tree.
    blanks = F.octet_length("line") - F.octet_length(F.replace("line", F.lit(" "), F.lit("")))
    leading = F.when(_is_short(F.col("line"), least_tokens), F.col("line")).otherwise(F.substring_index("line", " ", depth))
    return lines.select("doc_id", "text_hash", "at", F.xxhash64(blanks, leading).alias("leaf"), F.xxhash64("line").alias("wording"))


def _marks(lines: Column) -> Column:
    """Sorted line numbers as a text with an x for each and a dot for every other line up to the last."""
    gap = lambda at, i: at - F.coalesce(F.get(lines, i - 1), F.lit(-1)) - 1
    return F.array_join(F.transform(lines, lambda at, i: F.concat(F.repeat(F.lit("."), gap(at, i)), F.lit("x"))), "").cast("binary")


def _is_marked(marks: str, line: Column) -> Column:
    return F.coalesce(F.substring(marks, line + 1, F.lit(1)) == F.lit(b"x"), F.lit(False))


def _wordings(docs: DataFrame, inside: DataFrame, least_tokens: int) -> DataFrame:
    """The words (``tokens``) of each wording in ``inside``, its leaf as ``node``, and its number of ``uses``.

    One place of each wording is looked up; only the documents that hold these are read again.
    """
    known = inside.groupBy("leaf", "wording").agg(F.count("*").alias("uses"), F.min(F.struct("doc_id", "text_hash", "at")).alias("place"))
    known = cut(known.select("leaf", "wording", "uses", "place.*"))
    asked = known.groupBy("doc_id", "text_hash").agg(_marks(F.sort_array(F.collect_set("at"))).alias("decided_marks"))
    texts = with_decision(docs, cut(decided(asked, "decided_marks")), payload="decided_marks").filter("decided_marks is not null")
    lines = texts.select("decided_marks", F.posexplode(F.split(docs["text"], "\n")).alias("at", "line")).filter(_is_marked("decided_marks", F.col("at")))
    tokens = F.split(F.trim(_plain_lines(F.col("line"), least_tokens)[0]), " ")
    found = lines.select(tokens.alias("tokens")).select("tokens", F.xxhash64(F.array_join("tokens", " ")).alias("wording"))
    found = found.dropDuplicates(["wording"])
    return known.select(F.col("leaf").alias("node"), "wording", "uses").join(found, "wording").select("node", "wording", "tokens", "uses")


def _count_documents(places: DataFrame, key: str) -> DataFrame:
    """Per ``key`` its ``lines``, its distinct ``documents`` and the ``first`` of them."""
    own = places.groupBy(key, "doc_id", "text_hash").agg(F.count("*").alias("own_lines"))
    return own.groupBy(key).agg(
        F.sum("own_lines").alias("lines"), F.count("*").alias("documents"), F.min(F.struct("doc_id", "text_hash")).alias("first")
    )


def _patterns(wordings: DataFrame) -> DataFrame:
    """Per ``node`` its ``pattern`` and its number of ``wordings``.

    The pattern has at each place the word of most wordings, or null where no word has a majority.
    """
    words = wordings.select("node", F.posexplode("tokens").alias("place", "word"))
    by_word = words.groupBy("node", "place", "word").agg(F.count("*").alias("users"))
    places = by_word.groupBy("node", "place").agg(F.max(F.struct("users", "word")).alias("top"), F.sum("users").alias("wordings"))
    fixed = F.when(2 * F.col("top.users") > F.col("wordings"), F.col("top.word"))
    patterns = places.groupBy("node").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("place", fixed.alias("word")))), lambda p: p.word).alias("pattern"),
        F.first("wordings").alias("wordings"),
    )
    return cut(patterns)


def _templates(wordings: DataFrame, least_documents: int, depth: int, similarity: float) -> DataFrame:
    """The ``template`` of each of the ``wordings``; a leaf can hold any number of them.

    The wordings of a leaf start as one node.  Its pattern is a template if at most half
    of the words after the leading ones, or one word, are variable fields; it takes the
    wordings that agree with a share of ``similarity`` of its fixed words.  If these are most
    of the node, the others form the next node together; else each goes on with those that
    share its most common word outside the pattern.  Either way the next nodes have half
    the wordings at most, so the number of rounds grows with the logarithm of the largest leaf.
    A wording that no template takes is its own.
    """
    every, found = wordings.select("wording"), None
    fixed = F.size(F.filter("pattern", lambda word: word.isNotNull()))
    agreeing = F.size(F.filter(F.zip_with("tokens", "pattern", lambda a, b: a == b), lambda same: same))
    free = F.greatest(F.lit(1), F.floor((F.size("tokens") - depth) / 2))
    fits = (F.size("tokens") - fixed <= free) & (agreeing >= similarity * fixed)
    while True:
        # Nodes that cannot recur as a template, or hold a single wording, are done.
        nodes = wordings.groupBy("node").agg(F.count("*").alias("wordings"), F.sum("uses").alias("uses"))
        nodes = cut(nodes.filter((F.col("uses") >= least_documents) & (F.col("wordings") > 1)).drop("uses"))
        if nodes.isEmpty():
            break
        total = wordings.count()
        wordings = cut(join_groups(wordings, nodes, ["node"], "wordings", total).drop("wordings"))
        judged = cut(join_groups(wordings, _patterns(wordings), ["node"], "wordings", total).withColumn("fits", fits))
        taken = judged.groupBy("node").agg(
            F.count("*").alias("wordings"), F.count_if("fits").alias("taken"), F.sum(F.when(F.col("fits"), F.col("uses"))).alias("uses")
        )
        taken = cut(taken.select("node", "wordings", "taken", (F.col("uses") >= least_documents).alias("holds")))
        judged = cut(
            join_groups(judged.drop("wordings"), taken, ["node"], "wordings", total)
            .withColumn("fits", F.col("fits") & F.coalesce("holds", F.lit(False)))
            .withColumn("most", F.coalesce("holds", F.lit(False)) & (2 * F.col("taken") >= F.col("wordings")))
        )
        new = judged.filter("fits").select("wording", F.xxhash64("node", F.lit("template")).alias("template"))
        found = new if found is None else found.unionByName(new)
        rest = judged.filter("not fits")
        together = rest.filter("most").withColumn("node", F.xxhash64("node", F.lit("rest")))
        apart = rest.filter("not most")
        outside = apart.select("node", "wording", F.posexplode(F.arrays_zip("tokens", "pattern")).alias("place", "pair")).select(
            "node", "wording", "place", F.col("pair.tokens").alias("word"), F.col("pair.pattern").alias("usual")
        )
        outside = cut(outside.filter(~F.col("word").eqNullSafe(F.col("usual"))).drop("usual"))
        by_word = cut(outside.groupBy("node", "place", "word").agg(F.count("*").alias("users")))
        shared = join_groups(outside, by_word.filter("users > 1"), ["node", "place", "word"], "users", outside.count())
        chosen = shared.groupBy("wording").agg(F.max(F.struct("users", "place", "word")).alias("word"))
        apart = apart.join(chosen, "wording").withColumn("node", F.xxhash64("node", "word.place", "word.word"))
        columns = ["node", "wording", "tokens", "uses"]
        wordings = cut(together.select(columns).unionByName(apart.select(columns)))
    if found is None:
        return every.withColumn("template", F.col("wording"))
    return every.join(found, "wording", "left").select("wording", F.coalesce("template", "wording").alias("template"))


def recurring(docs: DataFrame, least_documents: int, depth: int, least_tokens: int, similarity: float) -> DataFrame:
    """Where recurring templates stand: ``doc_id``, ``text_hash``, ``at`` (line from 0) and ``template``,
    without the first document of each template."""
    places = cut(_places(docs, depth, least_tokens))
    leaves = cut(_count_documents(places, "leaf").filter(F.col("documents") >= least_documents))
    total = places.count()
    inside = cut(join_groups(places, leaves.select("leaf", F.col("lines").alias("leaf_lines")), ["leaf"], "leaf_lines", total))
    wordings = cut(_wordings(docs, inside, least_tokens))
    templates = _templates(wordings, least_documents, depth, similarity)
    known = cut(templates.join(wordings.select("wording", "uses"), "wording"))
    named = cut(join_groups(inside, known, ["wording"], "uses", total).select("doc_id", "text_hash", "at", "template"))
    found = cut(_count_documents(named, "template").filter(F.col("documents") >= least_documents))
    return (
        join_groups(named, found, ["template"], "lines", total)
        .filter(~F.struct("doc_id", "text_hash").eqNullSafe(F.col("first")))
        .select("doc_id", "text_hash", "at", "template")
    )


def without_recurring(
    docs: DataFrame, least_documents: int = 10, depth: int = 3, least_tokens: int = 3, similarity: float = 0.8
) -> DataFrame:
    """``docs`` without the lines whose template recurs in ``least_documents`` documents or more.

    Lines descend a tree of fixed depth: first by their number of words, then by each of
    their ``depth`` leading words.  Lines that end in one leaf and agree in most places
    share a template, whose other places are variable fields; numbers always are.  A leaf
    holds as many templates as its lines show.  The template's first document, by ``doc_id``, keeps its lines, so no content is lost
    from the corpus.  Lines of fewer than ``least_tokens`` words have no
    variable fields: they go where they recur word for word, digits included.

    ``docs`` has ``doc_id`` and ``text``, which is changed; other columns stay as they are.
    A null text stays null; a text all of whose lines go becomes empty.  Rows that repeat
    a ``doc_id`` and text count as one document.
    """
    places = recurring(docs, least_documents, depth, least_tokens, similarity)
    # A mark per line up to the last one that goes, so that a long text is cut in one pass.
    per_document = places.groupBy("doc_id", "text_hash").agg(_marks(F.sort_array(F.collect_set("at"))).alias("decided_marks"))
    joined = with_decision(docs, cut(decided(per_document, "decided_marks")), payload="decided_marks")
    stays = F.filter(F.split(docs["text"], "\n"), lambda line, i: ~_is_marked("decided_marks", i))
    text = F.when(F.col("decided_marks").isNull(), docs["text"]).otherwise(F.array_join(stays, "\n"))
    return joined.select(*(text.alias(c) if c == "text" else docs[c] for c in docs.columns))
