"""Pairs of a Java test and the one method that it checks, with the class around that method."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fimforge.operators.java import JavaFiles

CLASS = ["file_id", "class_index"]


def _tested_names(test_class: Column) -> Column:
    """What a test class may be named after: ``Cart`` for ``CartTest`` and ``TestCart``."""
    names = F.array(F.regexp_extract(test_class, "^(.+)Test$", 1), F.regexp_extract(test_class, "^Test(.+)$", 1))
    return F.array_distinct(F.filter(names, lambda name: name != ""))


def focal_methods(files: DataFrame, is_test_case: Callable[[Column, Column], Column]) -> DataFrame:
    """One row per test of ``files(file_id, repo_id, text)`` whose focal method is clear.

    A test's focal class has the name its own class is built on, in the same repository and package. Its focal method is
    the only method of that class that the test calls and is named after; if there is none, the only one that it calls.
    Overloads count as one method. Tests meet their class by id, and a class's members are gathered once.
    """
    java = JavaFiles(files)
    package = F.regexp_replace(F.regexp_extract("declarations", r"^package\s+([^;]+);", 1), r"\s+", "")
    homes = java.declarations().select("file_id", package.alias("package")).join(files.select("file_id", "repo_id"), "file_id")
    classes = java.classes().select(*CLASS, "identifier").join(homes, "file_id")
    methods = java.methods()
    tests = methods.where(is_test_case(F.col("modifiers"), F.col("identifier"))).select(
        *CLASS, "method_index", F.col("identifier").alias("test_name"), F.col("body").alias("test_body"))

    testing = classes.withColumn("identifier", F.explode(_tested_names(F.col("identifier"))))
    tested = classes.groupBy("repo_id", "package", "identifier").agg(F.min(F.struct(*CLASS)).alias("focal"))
    focal = testing.join(tested, ["repo_id", "package", "identifier"]).groupBy(*CLASS).agg(
        F.min(F.struct("focal", "identifier")).alias("found")).select(
        *CLASS, F.col("found.focal.file_id").alias("focal_file_id"), F.col("found.focal.class_index").alias("focal_class_index"),
        F.col("found.identifier").alias("focal_class"))

    key = [F.col("file_id").alias("focal_file_id"), F.col("class_index").alias("focal_class_index")]
    wanted = focal.select(F.col("focal_file_id").alias("file_id"), F.col("focal_class_index").alias("class_index")).distinct()
    members = methods.join(wanted, CLASS, "left_semi").groupBy(*CLASS).agg(F.sort_array(F.collect_list(F.struct(
        "method_index", "identifier", "constructor", "body", "full_signature"))).alias("members")).select(*key, "members")
    fields = java.fields().join(wanted, CLASS, "left_semi").groupBy(*CLASS).agg(F.sort_array(F.collect_list(F.struct(
        "field_index", "original_string"))).alias("fields")).select(*key, F.col("fields.original_string").alias("fields"))

    called = tests.join(focal, CLASS).join(java.invocations(), [*CLASS, "method_index"]).join(
        members, ["focal_file_id", "focal_class_index"])
    is_focal = lambda m: ~m["constructor"] & (m["identifier"] == F.col("focal_name"))
    candidates = F.array_intersect(F.transform(F.filter("members", lambda m: ~m["constructor"]), lambda m: m["identifier"]), "invocations")
    namesakes = F.filter("candidates", lambda name: F.lower(name) == F.lower(F.regexp_replace("test_name", "^test", "")))
    only = lambda names: F.when(F.size(names) == 1, F.get(names, F.lit(0)))
    found = called.withColumn("candidates", candidates).withColumn(
        "focal_name", F.coalesce(only(namesakes), only(F.col("candidates")))).where("focal_name IS NOT NULL")
    return found.join(fields, ["focal_file_id", "focal_class_index"], "left").select(
        *CLASS, "method_index", "test_body", "focal_file_id", "focal_class", "focal_name",
        F.transform(F.filter("members", is_focal), lambda m: m["body"]).alias("focal_bodies"),
        F.coalesce("fields", F.array().cast("array<string>")).alias("fields"),
        F.transform(F.filter("members", lambda m: ~is_focal(m)), lambda m: m["full_signature"]).alias("signatures"))
