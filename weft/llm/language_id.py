"""Language identification by the nearest of several centroids per language.

A text is a TF-IDF vector of hashed letter n-grams, normalised to length one.
Each language has a few centroids, found by spherical k-means, so that prose,
lists and shouting need not share one. The best cosine decides. Short texts lie
farther out than long ones, so a text is rejected when its cosine is below what
nearly all texts of that language and of similar length reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.llm.batches import keyed_text, slices, stored
from weft.sources.tables import read_table

BUCKETS = 2048
#: Texts per language that the centroids are fitted on, drawn at random.
SAMPLE = 800
CENTROIDS = 4
#: Lengths are told apart by the binary digits of their number of n-grams.
LENGTHS = 32
#: Texts of similar length that a bound is taken from, where a language has so many.
EXAMPLES = 100
UNKNOWN = "und"
# ASCII letters in lower case; all other ASCII becomes a space; other bytes stay.
_LETTERS = bytes(b | 0x20 if chr(b).isalpha() and b < 128 else b if b > 127 else 0x20 for b in range(256))


@dataclass
class LanguageModel:
    """``centroids[i]`` belongs to ``languages[i]``; ``nearest[i, length]`` is the least cosine it accepts.

    ``examples[i]`` texts of that language were drawn to find its centroids.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    nearest: np.ndarray
    examples: list[int]


def ngram_counts(content: bytes) -> np.ndarray:
    """Counts of hashed pairs and triples of letters, word ends included."""
    data = np.frombuffer(b" " + content.translate(_LETTERS) + b" ", np.uint8).astype(np.uint32)
    pairs = data[:-1] << np.uint32(8) | data[1:]
    pairs = pairs[pairs != 0x2020]
    triples = (data[:-2] << np.uint32(16)) | (data[1:-1] << np.uint32(8)) | data[2:]
    triples = triples[(triples & 0xFFFF) != 0x2020]
    codes = np.concatenate((pairs, triples)) * np.uint32(0x9E3779B1) >> np.uint32(21)
    return np.bincount(codes, minlength=BUCKETS)


def has_letter(content: bytes) -> bool:
    return any(map(str.isalpha, content.decode("utf-8", "replace")))


def _vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weights = np.log1p(counts) * idf
    return weights / np.maximum(np.linalg.norm(weights, axis=1, keepdims=True), 1e-12)


def cluster_centroids(vectors: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means from the vectors farthest from those chosen before."""
    centroids = vectors[:1]
    while len(centroids) < min(k, len(vectors)):
        far = (vectors @ centroids.T).max(1).argmin()
        centroids = np.vstack((centroids, vectors[far]))
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(1)
        sums = np.stack([vectors[nearest == i].sum(0) for i in range(len(centroids))])
        sums = sums[np.linalg.norm(sums, axis=1) > 0]
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centroids


def length_classes(counts: np.ndarray) -> np.ndarray:
    return np.minimum(np.frexp(counts.sum(1))[1], LENGTHS - 1)


def least_cosines(whole: np.ndarray, others: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each length class, a cosine that 99 in 100 texts of a language exceed.

    ``whole`` are the vectors of its texts. ``others`` has one row of vectors
    per text, of the text and its beginning, with their ``lengths``. Each half
    of the texts is held against centroids of the other half, as new texts are.
    A bound never exceeds that of longer texts, and texts shorter than all
    examples have none.
    """
    least = np.zeros(LENGTHS)
    if len(whole) < 2:
        return least
    cosines = np.empty(lengths.shape)
    for half in (0, 1):
        cosines[half::2] = (others[half::2] @ cluster_centroids(whole[1 - half::2], CENTROIDS).T).max(2)
    for length in range(lengths.min(), LENGTHS):
        apart = np.abs(lengths - length)
        # The nearest lengths that together have enough examples.
        reach = np.sort(apart, axis=None)[min(EXAMPLES, apart.size) - 1]
        least[length] = 0.9 * np.quantile(cosines[apart <= reach], 0.01)
    return np.minimum.accumulate(least[::-1])[::-1]


def fit_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang", sample: int = SAMPLE) -> LanguageModel:
    """Learn from the rows with a language and a text.

    Document frequencies count every such row. Centroids are fitted on about
    ``sample`` texts per language, each language in a task of its own; only the
    centroids come to the driver.
    """
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            for content in batch["content"]:
                total[:-1] += ngram_counts(content.as_py()) > 0
            total[-1] += batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(range(BUCKETS + 1)), pa.array(total)], ["bucket", "n"])

    seen = np.zeros(BUCKETS + 1)
    for bucket, n in (keyed_text(known, id_col, text_col).select("content")
                      .mapInArrow(frequencies, "bucket bigint, n bigint")
                      .groupBy("bucket").agg(F.sum("n")).collect()):
        seen[bucket] = n
    idf = (np.log((1 + seen[-1]) / (1 + seen[:-1])) + 1).astype(np.float32)

    # Written first, so that Spark plans the join by its real size: one row per language.
    sizes = stored(known.groupBy(F.col(lang_col).alias("lang")).agg(F.count("*").alias("n")), "language_sizes")
    # Drawn by row: ids may repeat or be missing, and their rows would all be drawn together.
    drawn = (known.select(F.col(lang_col).alias("lang"), F.rand(1).alias("draw"),
                          F.col(text_col).cast("binary").alias("content"))
             .join(sizes, "lang").where(F.col("draw") * F.col("n") < sample)
             .select("lang", "content"))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [x.as_py() for x in batch["content"]]
            # Beginnings of 16 bytes to 8 KB show how near short texts come.
            parts = [(x, x[:16 << i % 10]) for i, x in enumerate(texts)]
            counts = np.stack([ngram_counts(x) for pair in parts for x in pair])
            rows = _vectors(counts, idf).astype(np.float32).reshape(len(texts), -1)
            lengths = length_classes(counts).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [batch["lang"], pa.array([r.tobytes() for r in rows], pa.binary()),
                 pa.array(lengths.tolist(), pa.list_(pa.int32()))], ["lang", "vectors", "lengths"])

    def fit(texts: pa.Table) -> pa.Table:
        rows = sorted(zip(texts["vectors"].to_pylist(), texts["lengths"].to_pylist()))
        both = np.stack([np.frombuffer(pair, np.float32).reshape(2, BUCKETS) for pair, _ in rows])
        found = cluster_centroids(both[:, 0], CENTROIDS)
        nearest = least_cosines(both[:, 0], both, np.array([lengths for _, lengths in rows]))
        return pa.table({"lang": texts["lang"][:1], "centroids": [found.astype(np.float32).tobytes()],
                         "nearest": [nearest.tolist()], "n": [len(rows)]})

    fitted = (drawn.mapInArrow(vectors, "lang string, vectors binary, lengths array<int>").groupBy("lang")
              .applyInArrow(fit, "lang string, centroids binary, nearest array<double>, n bigint").collect())
    model = LanguageModel(idf, np.zeros((0, BUCKETS), np.float32), [], np.zeros((0, LENGTHS)), [])
    for lang, content, nearest, n in sorted(fitted):
        found = np.frombuffer(content, np.float32).reshape(-1, BUCKETS)
        model.centroids = np.vstack((model.centroids, found))
        model.nearest = np.vstack((model.nearest, [nearest] * len(found)))
        model.languages += [lang] * len(found)
        model.examples += [n] * len(found)
    return model


PREDICTED = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64()),
                       ("rejected", pa.bool_())])


def identified_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """``(doc_id, lang_pred, score, rejected)`` of every row, from its text alone.

    ``score`` is the cosine to the best centroid, 0 to 1. A null or empty text
    and one without any letter are ``und`` with score 0 and rejected; so is
    every text when the model knows no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in slices(batches):
            contents = [x.as_py() for x in batch["content"]]
            lettered = np.array([bool(known.languages) and has_letter(x) for x in contents])
            cosines = np.zeros((len(contents), max(1, len(known.languages))))
            if known.languages:
                counts = np.stack([ngram_counts(x) for x in contents])
                cosines = _vectors(counts, known.idf).astype(np.float32) @ known.centroids.T
                lengths = length_classes(counts)
            best = cosines.argmax(1)
            score = np.where(lettered, np.clip(cosines.max(1), 0, 1), 0).astype(float)
            far = [not ok or score[i] < known.nearest[best[i], lengths[i]] for i, ok in enumerate(lettered)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"],
                 pa.array([known.languages[b] if ok else UNKNOWN for b, ok in zip(best, lettered)], pa.string()),
                 pa.array(score), pa.array(far, pa.bool_())], schema=PREDICTED)

    return keyed_text(docs, id_col, text_col).mapInArrow(
        predict, "doc_id bigint, lang_pred string, score double, rejected boolean")


def held_out(parts: int, part: int, id_col: str = "doc_id") -> Column:
    """Rows kept out of training: a fixed share by a checksum of the id. Null ids are in none."""
    code = F.crc32(F.col(id_col).cast("string").cast("binary")) % parts
    return F.coalesce(code == part, F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of the whole ``documents`` table; a third of it is held out of training."""
    docs = read_table(spark, base_dir, "documents")
    model = fit_languages(docs.where(~held_out(3, 1)))
    return identified_languages(docs, model).select(
        "doc_id", held_out(3, 1).alias("held_out"), "lang_pred", "score", "rejected")
