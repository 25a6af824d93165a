"""From raw documents to training sequences, in stages that each read what the last one kept.

``run(spark, base_dir)`` applies the stages to the ``documents`` table. Every
stage but the last returns the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.llm.batches import row_keyed, stored
from weft.llm.exact_dedup import exact_duplicates
from weft.llm.language_id import fit_languages, identified_languages
from weft.llm.packing import packed_sequences, tokenizer_file
from weft.llm.personal_data import masked_documents
from weft.llm.similar_documents import similar_documents
from weft.sources.tables import read_table


def _without(keyed: DataFrame, gone: DataFrame) -> DataFrame:
    """The documents less the rows whose ``row_key`` is in ``gone``.

    What goes is written first: it is the small side, so Spark can plan the
    join by its real size.
    """
    return keyed.join(stored(gone.select("row_key"), "corpus/gone"), "row_key", "left_anti").drop("row_key")


def _one_of_each(keyed: DataFrame, groups: DataFrame, chosen: Column) -> DataFrame:
    """One row of each group; ``groups`` has ``row_key, group``.

    ``chosen`` aggregates a group's rows to a struct that ends in the
    ``row_key`` of the row that stays.
    """
    groups = stored(groups, "corpus/groups")
    stay = (groups.join(keyed.select("row_key", "doc_id"), "row_key")
            .groupBy("group").agg(chosen.alias("chosen")).select("chosen.row_key"))
    return _without(keyed, groups.join(stay, "row_key", "left_anti"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones cover.

    Null and empty texts and those without a letter go. Where no document has
    both a text and a language, nothing is known and all stay.
    """
    keyed = row_keyed(docs)
    model = fit_languages(keyed)
    if not model.languages:
        return docs
    found = identified_languages(keyed, model, "row_key")
    return _without(keyed, found.where("rejected").withColumnRenamed("doc_id", "row_key"))


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of equal texts, that with the largest id; null and empty texts are equal."""
    keyed = row_keyed(docs)
    copies = exact_duplicates(keyed, "row_key").where("group_size > 1")
    return _one_of_each(keyed, copies.select(F.col("doc_id").alias("row_key"), F.col("keep_id").alias("group")),
                        F.max(F.struct("doc_id", "row_key")))


def keep_dissimilar_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id.

    Texts without words are like nothing and stay.
    """
    keyed = row_keyed(docs)
    found = similar_documents(keyed, "row_key")
    return _one_of_each(keyed, found.select(F.col("doc_id").alias("row_key"), F.col("component_id").alias("group")),
                        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")))


def mask_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Every document, with personal data replaced by its kind; null and empty texts stay as they are."""
    return masked_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token sequences of at most 1,024 ids; a null or empty text is its end mark alone."""
    return packed_sequences(docs, tokenizer_file())


STAGES = [
    ("language", keep_known_languages),
    ("exact_duplicates", keep_distinct_texts),
    ("near_duplicates", keep_dissimilar_texts),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages, writing each one's documents for the next to read."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), f"corpus/{name}")
    return docs
