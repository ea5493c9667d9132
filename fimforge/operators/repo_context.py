"""Similar code from elsewhere in a repository, as context for the holes of its files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK_LINES, CHUNK_STEP = 20, 10
CONTEXT_ITEMS = 15
# Chunks of a repository that are compared in one group.
GROUP_CHUNKS = 5_000
WORD = r"[A-Za-z0-9_$]+"


def _words(lines: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.array_join(lines, "\n"), F.lit(WORD), F.lit(0)))


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def latest_revision(files: DataFrame) -> DataFrame:
    """The files of each repository's greatest revision."""
    latest = files.groupBy("repo_id").agg(F.max("revision").alias("revision"))
    return files.join(latest, ["repo_id", "revision"], "left_semi")


def retrieve_context(holes: DataFrame, files: DataFrame, n_items: int = CONTEXT_ITEMS) -> DataFrame:
    """The ``n_items`` chunks of each hole's repository that share most words with the code before the hole.

    ``holes(example_id, repo_id, import_filepath, prefix)`` ask with the last lines of their prefix; ``files(file_id,
    repo_id, path, text)`` answer with overlapping chunks of lines. The similarity is the number of words in both over the
    number in either; ties go to the smaller path, line and file. Holes without a similar chunk give no row.

    A repository's chunks are dealt to groups of about ``GROUP_CHUNKS``, and its holes visit each group, so a very large
    repository is many tasks. Only words and places take part in the comparison, and each task passes on the best
    ``n_items`` of a hole; the texts of the winners are fetched last.
    """
    starts = lambda lines: F.sequence(F.lit(0), F.size(lines) - 1, F.lit(CHUNK_STEP))
    n_chunks = F.ceil((F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1) / CHUNK_STEP)
    groups = files.groupBy("repo_id").agg(F.ceil(F.sum(n_chunks) / GROUP_CHUNKS).cast("int").alias("n_groups"))
    split = files.select("repo_id", "file_id", F.col("path").alias("filename"), _lines(F.col("text")).alias("lines"))
    chunks = split.select("repo_id", "file_id", "filename", F.explode(F.transform(starts(F.col("lines")), lambda at: F.struct(
        at.alias("first_line"), _words(F.slice("lines", at + 1, CHUNK_LINES)).alias("chunk_words")))).alias("c")).select(
        "repo_id", "file_id", "filename", "c.*").where(F.size("chunk_words") > 0)
    dealt = chunks.join(groups, "repo_id").withColumn("group", F.pmod(F.xxhash64("file_id", "first_line"), "n_groups").cast("int"))
    before = _lines(F.col("prefix"))
    asking = holes.select("example_id", "repo_id", "import_filepath", _words(
        F.slice(before, F.greatest(F.size(before) - CHUNK_LINES, F.lit(0)) + 1, CHUNK_LINES)).alias("words"))
    visits = asking.where(F.size("words") > 0).join(groups, "repo_id").withColumn(
        "group", F.explode(F.sequence(F.lit(0), F.col("n_groups") - 1)))
    shared = F.size(F.array_intersect("words", "chunk_words"))
    pairs = (visits.drop("n_groups").join(dealt.drop("n_groups"), ["repo_id", "group"]).where("filename != import_filepath")
             .select("example_id", "filename", "first_line", "file_id", shared.alias("shared"),
                     (F.size("words") + F.size("chunk_words")).alias("total")).where("shared > 0")
             .withColumn("similarity", F.col("shared") / (F.col("total") - F.col("shared"))))
    order = Window.partitionBy("example_id").orderBy(F.desc("similarity"), "filename", "first_line", "file_id")
    best = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n_items)
    return best.join(split.select("file_id", "lines"), "file_id").select(
        "example_id", "rank", "filename", "first_line", "similarity",
        F.array_join(F.slice("lines", F.col("first_line") + 1, CHUNK_LINES), "\n").alias("retrieved_chunk"))


def with_context(holes: DataFrame, retrieved: DataFrame) -> DataFrame:
    """Holes with their retrieved chunks as one list in rank order, the ``context`` from which prompts are built."""
    lists = retrieved.groupBy("example_id").agg(F.sort_array(F.collect_list(F.struct("rank", "filename", "retrieved_chunk"))).alias("c"))
    return holes.join(lists, "example_id", "left").withColumn(
        "context", F.transform("c", lambda c: F.struct(c["filename"], c["retrieved_chunk"]))).drop("c")
