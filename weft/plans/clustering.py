"""Topic clustering and 2-D projection of messages by their TF-IDF vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.functions.text import clean_text, word_terms
from weft.operators import ml
from weft.operators.messages import stop_words
from weft.plans.messages import lexicon_table, load_messages
from weft.session import run_dir, write_table

# Clusters when the caller names none.
DEFAULT_K = 3


def term_arrays(msgs: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``(msg_id, terms)``: terms of the cleaned text without stop words, in any order."""
    terms = word_terms(clean_text(F.col("text")))
    # A null, which matches no stop word and is not collected, keeps messages without terms.
    occ = msgs.select("msg_id", F.explode(F.array_append(terms, F.lit(None).cast("string"))).alias("term"))
    return (occ.join(stop_words(lexicon), "term", "left_anti")
            .groupBy("msg_id").agg(F.collect_list("term").alias("terms")))


def vectors_for(msgs: DataFrame, lexicon: DataFrame, out: str) -> DataFrame:
    """TF-IDF vectors of ``msgs`` written under ``out`` and cached for the
    iterative fits that read them many times. The term arrays are written
    first, so counting the vocabulary does not parse the messages again."""
    return vectors_from_terms(write_table(term_arrays(msgs, lexicon), out + "/terms"), out)


def vectors_from_terms(terms: DataFrame, out: str) -> DataFrame:
    """TF-IDF vectors of written ``(msg_id, terms)`` rows, written under
    ``out`` and cached for the iterative fits."""
    return ml.tfidf_vectors(terms, out + "/vectors").persist()


def cluster_and_project(vectors: DataFrame, out: str, k: int = DEFAULT_K) -> DataFrame:
    """``(msg_id, cluster, x, y)`` for one set of cached vectors, written
    under ``out``; the vectors are released afterwards."""
    labels = ml.kmeans_labels(vectors, k)
    coords = ml.svd_coordinates(vectors)
    table = write_table(labels.join(coords, "msg_id").select("msg_id", "cluster", "x", "y"),
                        out + "/clusters")
    vectors.unpersist()
    return table


def cluster_all_messages(spark: SparkSession, base_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """k-means topic clusters of every message of the feed."""
    out = run_dir(spark, "cluster_all_messages")
    vec = vectors_for(load_messages(spark, base_dir).select("msg_id", "text"),
                      lexicon_table(spark, base_dir), out)
    labels = write_table(ml.kmeans_labels(vec, k), out + "/labels")
    vec.unpersist()
    return labels


def svd_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coordinates of every message on the top two right singular vectors."""
    out = run_dir(spark, "svd_projection")
    vec = vectors_for(load_messages(spark, base_dir).select("msg_id", "text"),
                      lexicon_table(spark, base_dir), out)
    coords = write_table(ml.svd_coordinates(vec), out + "/coordinates")
    vec.unpersist()
    return coords
