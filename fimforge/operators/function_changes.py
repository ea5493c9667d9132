"""What changed from one revision of a repository to the next, function by function."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fimforge.operators.js_spans import cut, is_statement_start, parsed_texts, places, tok, token

FILE = ["repo_id", "revision", "path"]


def top_level_functions() -> Column:
    """Named function declarations at a file's top level, without generators: name, place and text."""
    found = places(lambda at: (tok(at) == "function") & (token(at)["up"] == -1) & (token(at + 1)["kind"] == "word")
                   & (tok(at + 2) == "(") & (tok(token(at + 2)["mate"] + 1) == "{") & is_statement_start(at))
    first = lambda at: at - F.when(tok(at - 1) == "async", 1).otherwise(0)
    return F.transform(found, lambda at: F.struct(
        tok(at + 1).alias("name"), at.alias("place"),
        cut(token(first(at))["start_byte"], token(token(token(at + 2)["mate"] + 1)["mate"])["end_byte"]).alias("text")))


def function_changes(files: DataFrame) -> DataFrame:
    """``(repo_id, revision, name, old_path, new_path, change)`` for each revision that has one before it.

    ``files(file_id, repo_id, revision, path, text, grammar)``; a null text is one that can't be decoded. A function is
    ``unchanged`` or ``changed`` where it was, ``moved`` with its text to another path, ``added`` or ``removed``. A path
    that can't be read in one of two revisions is left out of their comparison. Texts are compared by their digests.
    """
    chosen = files.join(files.groupBy(*FILE).agg(F.min("file_id").alias("file_id")).select("file_id"), "file_id", "left_semi")
    order = Window.partitionBy("repo_id").orderBy("revision")
    revisions = files.select("repo_id", "revision").distinct().select(
        "repo_id", "revision", F.lag("revision").over(order).alias("before"), F.lead("revision").over(order).alias("after"))
    # Each file is new in its own revision and old in the next one.
    sides = F.filter(F.array(F.struct(F.when(F.col("before").isNotNull(), F.col("revision")).alias("revision"), F.lit(True).alias("is_new")),
                             F.struct(F.col("after").alias("revision"), F.lit(False).alias("is_new"))),
                     lambda side: side["revision"].isNotNull())
    parsed = parsed_texts(chosen.where("text IS NOT NULL"))
    read = parsed.where("status = 'ok'").select(*FILE, F.explode(top_level_functions()).alias("f")).select(
        *FILE, "f.name", "f.place", F.sha2("f.text", 256).alias("digest"))
    unread = chosen.where("text IS NULL").select(*FILE).unionByName(parsed.where("status != 'ok'").select(*FILE))

    def compared(rows: DataFrame) -> DataFrame:
        both = rows.join(revisions, ["repo_id", "revision"]).withColumn("side", F.explode(sides))
        return both.drop("revision", "before", "after").select("*", "side.*").drop("side")

    last = lambda is_new: F.max_by("digest", F.when(F.col("is_new") == is_new, F.col("place")))
    here = (compared(read).join(compared(unread).select(*FILE).distinct(), FILE, "left_anti")
            .groupBy(*FILE, "name").agg(last(False).alias("old"), last(True).alias("new")))
    stayed = here.where("old IS NOT NULL AND new IS NOT NULL").select(
        "repo_id", "revision", "name", F.col("path").alias("old_path"), F.col("path").alias("new_path"),
        F.when(F.col("old") == F.col("new"), "unchanged").otherwise("changed").alias("change"))
    # Equal functions that came and went pair up in the order of their paths.
    text = ["repo_id", "revision", "name", "digest"]
    single = here.where("old IS NULL OR new IS NULL").withColumn("digest", F.coalesce("old", "new")).withColumn(
        "turn", F.row_number().over(Window.partitionBy(*text, F.col("new").isNull()).orderBy("path")))
    moved = single.groupBy(*text, "turn").agg(F.max(F.when(F.col("old").isNotNull(), F.col("path"))).alias("old_path"),
                                              F.max(F.when(F.col("new").isNotNull(), F.col("path"))).alias("new_path"))
    return stayed.unionByName(moved.select(
        "repo_id", "revision", "name", "old_path", "new_path",
        F.when(F.col("old_path").isNull(), "added").when(F.col("new_path").isNull(), "removed").otherwise("moved").alias("change")))
