"""Connect similar texts that share groups without comparing all pairs of a group."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hangarflow.llm.components import components


def shared_groups(groups: DataFrame, folder: str) -> DataFrame:
    """The texts (``group, doc_id``) of groups that have several.

    Adds ``company``: how many texts each one meets in all its groups.
    """
    read = groups.sparkSession.read.parquet
    groups.write.parquet(f"{folder}/groups")
    sizes = read(f"{folder}/groups").groupBy("group").agg(F.count("*").alias("met")).where("met > 1")
    read(f"{folder}/groups").join(sizes, "group").write.parquet(f"{folder}/met")
    company = read(f"{folder}/met").groupBy("doc_id").agg(F.sum("met").alias("company"))
    read(f"{folder}/met").join(company, "doc_id").drop("met").write.parquet(f"{folder}/shared")
    return read(f"{folder}/shared")


def connect_by_stars(shared: DataFrame, confirm: Callable[[DataFrame], DataFrame], folder: str) -> DataFrame:
    """Components (``node, label``) of confirmed links between texts that share a group.

    Each group compares all its texts with one centre, the text with most company: of texts
    edited from one original that is the least edited, which the others resemble most.
    While this finds links, groups that hold several components get a further centre, which
    is compared with the texts of other components.  So the pairs of a turn never outnumber
    the rows of ``shared``, however many texts a group has.

    ``confirm(pairs)`` returns those of the pairs ``a, b`` that are links.
    """
    read = shared.sparkSession.read.parquet
    shared.withColumn("label", F.col("doc_id")).write.parquet(f"{folder}/texts-0")
    links, turn = None, 0
    while True:
        texts, here = read(f"{folder}/texts-{turn}"), f"{folder}/turn-{turn}"
        first = F.max(F.struct("company", (-F.col("doc_id")).alias("id"), "label"))
        texts.groupBy("group").agg(first.alias("centre")).write.parquet(f"{here}/centres")
        starred = texts.join(read(f"{here}/centres").select("group", (-F.col("centre.id")).alias("centre"), F.col("centre.label").alias("own")), "group")
        (starred.where("label != own").select(F.least("doc_id", "centre").alias("a"), F.greatest("doc_id", "centre").alias("b")).distinct()
         .write.parquet(f"{here}/pairs"))
        confirm(read(f"{here}/pairs")).write.parquet(f"{here}/links")
        new = read(f"{here}/links")
        if turn and new.isEmpty():
            return read(f"{folder}/turn-{turn - 1}/components/labels")
        links, turn = new if links is None else links.unionByName(new), turn + 1
        components(links, f"{here}/components").write.parquet(f"{here}/components/labels")
        labels = read(f"{here}/components/labels").withColumnRenamed("label", "lowest")
        rest = (starred.where("doc_id != centre").join(labels, F.col("doc_id") == F.col("node"), "left")
                .select("group", "doc_id", "company", F.coalesce("lowest", "label").alias("label")))
        rest.write.parquet(f"{here}/rest")
        mixed = read(f"{here}/rest").groupBy("group").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
        read(f"{here}/rest").join(mixed.select("group"), "group", "left_semi").write.parquet(f"{folder}/texts-{turn}")
