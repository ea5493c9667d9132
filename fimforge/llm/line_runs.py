"""Line dedup: delete later copies of long repeated runs of lines.

A run is a sequence of neighbouring lines (lines without a word are skipped over) with at least 50 words.
Where a run occurs again, in another document or further on in the same one without overlapping its first
occurrence, the later lines go. The first occurrence in order of ``doc_id`` and line stays.

The method is a suffix array over line ids, built by prefix doubling. Lines that occur once can't repeat, so
they only end the sequences of repeated lines between them. Level k ranks every suffix of these sequences by its
first 2**k lines, in order, from the two ranks of its halves. Suffixes that share at least m lines lie side by
side in the suffix array, in an interval of longest common prefixes of m or more; two overlapping ranks of the
level below m name that interval. A run that just reaches 50 words has at most 50 lines, so six levels are
enough however long the documents are, and the longest repeated runs are the unions of such runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fimforge.llm.staging import staged

MIN_WORDS = 50
WORD = r"[^\x20\x09-\x0D]+"
_PLACE = ["doc_id", "copy", "seq"]


def _lines(docs: DataFrame) -> DataFrame:
    """One row per line with a word: its place in the text and among such lines, its id and number of words.

    ``copy`` tells rows with the same ``doc_id`` and different texts apart.
    """
    lines = F.transform(F.split("text", "\n"), lambda line, at: F.struct(at.alias("at"), line.alias("line")))
    return (docs.select("doc_id", F.xxhash64("text").alias("copy"),
                        F.posexplode(F.filter(lines, lambda s: s["line"].rlike(WORD))).alias("seq", "s"))
            .select(*_PLACE, F.col("s.at").alias("at"), F.xxhash64("s.line").alias("line"),
                    F.xxhash64(F.lit("second"), "s.line").alias("check"),
                    F.regexp_count("s.line", F.lit(WORD)).alias("n_words")))


def _ranked(table: DataFrame, first: str, second: str, rank: str) -> DataFrame:
    """Add ``rank``: the order of the pair ``(first, second)`` among all pairs, equal for equal pairs.

    Only the distinct pairs are sorted, so a pair that very many rows share costs one row. Row numbers grow
    along the sorted partitions; they have gaps, which doesn't matter for an order.
    """
    pairs = table.groupBy(first, second).agg(F.count("*").alias("n"))
    order = staged(pairs.where("n > 1").drop("n").repartitionByRange(first, second).sortWithinPartitions(first, second)
                   .withColumn(rank, F.monotonically_increasing_id()), "ranks")
    return table.join(order, [first, second], "left")


def _windows(lines: DataFrame, min_words: int) -> DataFrame:
    """The shortest runs of ``min_words`` that start or end at each line, as ``(place, size)``."""
    stretch = Window.partitionBy("doc_id", "copy", "stretch").orderBy("seq")
    before, through = F.sum("n_words").over(stretch) - F.col("n_words"), F.sum("n_words").over(stretch)
    near = stretch.rowsBetween(-(min_words - 1), min_words - 1)  # each line has a word at least
    counted = lines.withColumns({"before": before, "through": through})
    around = F.collect_list(F.struct("seq", "before", "through")).over(near)
    counted = counted.withColumn("around", around)
    end = F.array_min(F.transform(F.filter("around", lambda s: s["through"] - F.col("before") >= min_words), lambda s: s["seq"]))
    start = F.array_max(F.transform(F.filter("around", lambda s: F.col("through") - s["before"] >= min_words), lambda s: s["seq"]))
    runs = F.array(F.struct(F.col("seq").alias("seq"), (end - F.col("seq") + 1).alias("size")),
                   F.struct(start.alias("seq"), (F.col("seq") - start + 1).alias("size")))
    return (counted.select("doc_id", "copy", F.explode(runs).alias("r")).select("doc_id", "copy", "r.seq", "r.size")
            .where("size is not null").distinct())


def _level(size: Column) -> Column:
    """The largest k with 2**k up to ``size``."""
    return F.length(F.bin(size)) - 1


def repeated_line_places(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``(doc_id, copy, lines)``: the numbers of the lines, from 0, that belong to later copies of runs."""
    lines = staged(_lines(docs).distinct(), "lines")
    common = lines.groupBy("line", "check").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    repeated = lines.join(common, ["line", "check"])
    by_line = Window.partitionBy("doc_id", "copy").orderBy("seq")
    repeated = staged(_ranked(repeated.withColumn("stretch", F.col("seq") - F.row_number().over(by_line)), "line", "check", "r0")
                      .select(*_PLACE, "at", "stretch", "n_words", "r0"), "repeated")
    runs = staged(_windows(repeated, min_words), "runs")

    stretch = Window.partitionBy("doc_id", "copy", "stretch").orderBy("seq")
    top = runs.agg(F.max(_level(F.col("size")))).first()[0] or 0
    ranks = repeated
    for level in range(1, top + 1):
        half = 1 << (level - 1)
        ranks = ranks.withColumn("next", F.lead(f"r{level - 1}", half).over(stretch))
        whole = ranks.where(F.col("next").isNotNull() & F.col(f"r{level - 1}").isNotNull())
        ranked = _ranked(whole.select(*_PLACE, f"r{level - 1}", "next"), f"r{level - 1}", "next", f"r{level}")
        ranks = staged(ranks.drop("next").join(ranked.select(*_PLACE, f"r{level}"), _PLACE, "left"), "suffixes")

    named = ranks.select("doc_id", "copy", "seq", F.array(*[f"r{k}" for k in range(top + 1)]).alias("ranks"))
    heads = runs.join(named, _PLACE).withColumn("level", _level(F.col("size")))
    heads = heads.select(*_PLACE, "size", F.get("ranks", F.col("level")).alias("head"), "level",
                         (F.col("seq") + F.col("size") - F.pow(F.lit(2), "level").cast("int")).alias("last"))
    tails = named.select("doc_id", "copy", F.col("seq").alias("last"), F.col("ranks").alias("last_ranks"))
    shared = staged(heads.where("head is not null").join(tails, ["doc_id", "copy", "last"])
                    .withColumn("tail", F.get("last_ranks", F.col("level"))).where("tail is not null")
                    .select(*_PLACE, "size", "head", "tail"), "shared")
    first = shared.groupBy("size", "head", "tail").agg(F.min(F.struct(*_PLACE)).alias("first"))
    later = shared.join(first, ["size", "head", "tail"]).where(
        (F.struct("doc_id", "copy") != F.struct("first.doc_id", "first.copy")) | (F.col("seq") >= F.col("first.seq") + F.col("size")))
    # A line is covered if a run that starts at or before it reaches it.
    reach = later.groupBy(*_PLACE).agg(F.max(F.col("seq") + F.col("size")).alias("reach"))
    covered = repeated.join(reach, _PLACE, "left").withColumn("reach", F.max("reach").over(stretch)).where("seq < reach")
    return covered.groupBy("doc_id", "copy").agg(F.collect_list("at").alias("lines"))


def without_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with later copies of runs cut from ``text``, and ``n_removed_lines``, the lines that went.

    All rows and columns of ``docs(doc_id, text, ...)`` return. A null text stays null, and a text of which nothing
    is left is empty. Equal rows are one document: a run that occurs in them alone isn't repeated.
    """
    found = repeated_line_places(docs.select("doc_id", "text"), min_words)
    found = found.select(F.col("doc_id").alias("_doc"), F.col("copy").alias("_copy"), F.col("lines").alias("_lines"))
    joined = docs.join(found, (F.col("doc_id") == F.col("_doc")) & (F.xxhash64("text") == F.col("_copy")), "left")
    lines = F.split("text", "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_lines"))
    text = F.when(F.col("_lines").isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(left, lambda at: F.get(F.col("_split"), at)), "\n"))
    return (joined.withColumn("_split", lines).withColumn("text", text)
            .withColumn("n_removed_lines", F.coalesce(F.size("_lines"), F.lit(0)))
            .select(*[F.col(f"`{c}`") for c in docs.columns], "n_removed_lines"))
