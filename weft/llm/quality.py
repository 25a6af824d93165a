"""Text quality by a sparse ensemble of rules over text statistics.

Shallow trees propose the rules: every path from a root is a conjunction of
thresholds. A lasso logistic regression over the rules keeps the few that
matter, and these become one Spark column expression, which scores all rows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.llm.batches import keyed_text, stored
from weft.llm.language_id import held_out
from weft.sources.tables import read_table

#: Labelled texts that the rules are learned from, chosen by a hash of their id.
SAMPLE = 20_000
TREES = 20
DEPTH = 3
LASSO = 0.002

STATISTICS = ["log_bytes", "log_words", "word_length", "distinct_words", "distinct_lines",
              "line_length", "capitals", "digits", "marks", "shouts", "bars", "other_ascii",
              "other_bytes", "commonest_word", "ends_in_stop"]

Rule = tuple[tuple[int, bool, float], ...]


def text_statistics(content: bytes) -> list[float]:
    """Numbers that tell prose from junk, in the order of ``STATISTICS``; shares are of the bytes."""
    n = max(1, len(content))
    seen = np.bincount(np.frombuffer(content, np.uint8), minlength=256)
    words, lines = content.lower().split(), [x for x in content.splitlines() if x.strip()]
    distinct = Counter(words)
    commonest = max(distinct.values(), default=0) / max(1, len(words))
    marks = seen[[*b".,;:?'\"()-"]].sum()
    upper, lower, digits = seen[0x41:0x5B].sum(), seen[0x61:0x7B].sum(), seen[0x30:0x3A].sum()
    known = upper + lower + digits + marks + seen[[*b"!| \t\r\n"]].sum()
    return [np.log1p(len(content)), np.log1p(len(words)), n / max(1, len(words)),
            len(distinct) / max(1, len(words)), len(set(lines)) / max(1, len(lines)),
            np.log1p(n / max(1, len(lines))), upper / max(1, upper + lower), digits / n, marks / n,
            seen[0x21] / n, seen[0x7C] / n, (seen[:128].sum() - known) / n, seen[128:].sum() / n,
            commonest, float(content.rstrip().endswith((b".", b"!", b"?")))]


def statistics_table(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and the statistics of every whole text; a null text counts as empty."""
    schema = pa.schema([("doc_id", pa.int64()), *((s, pa.float64()) for s in STATISTICS)])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = np.array([text_statistics(x.as_py()) for x in batch["content"]])
                yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(c) for c in rows.T)],
                                                 schema=schema)

    return keyed_text(docs, id_col, text_col).mapInArrow(
        measure, "doc_id bigint, " + ", ".join(f"{s} double" for s in STATISTICS))


def tree_rules(description: str) -> list[Rule]:
    """Conjunctions on the paths of a printed tree ensemble, each of them once."""
    rules: dict[Rule, None] = {}
    path: list[tuple[int, tuple[int, bool, float]]] = []
    for line in description.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if found:
            depth = len(found[1])
            path = [p for p in path if p[0] < depth]
            path.append((depth, (int(found[2]), found[3] == "<=", float(found[4]))))
            rules[tuple(p[1] for p in path)] = None
        elif "Tree" in line:
            path = []
    return list(rules)


def rule_column(rule: Rule) -> Column:
    """1.0 where all conditions of the rule hold, else 0.0."""
    holds = [F.col(STATISTICS[i]) <= at if low else F.col(STATISTICS[i]) > at for i, low, at in rule]
    return F.when(reduce(lambda a, b: a & b, holds), 1.0).otherwise(0.0)


def fit_quality(labelled: DataFrame) -> Column:
    """The probability of label 1 as an expression over the statistics.

    ``labelled`` has the statistics and ``label`` (0 or 1). With no rows of one
    of the labels the expression is the constant share of label 1, or 0.5.
    """
    labelled = stored(labelled.select(F.col("label").cast("double").alias("label"), *STATISTICS), "quality")
    share = labelled.agg(F.avg("label")).first()[0]
    if share in (None, 0.0, 1.0):
        return F.lit(0.5 if share is None else share)
    rows = VectorAssembler(inputCols=STATISTICS, outputCol="features").transform(labelled)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=1, featureSubsetStrategy="onethird")
    rules = tree_rules(forest.fit(rows).toDebugString)
    if not rules:
        return F.lit(share)
    table = labelled.select("label", F.array(*map(rule_column, rules)).alias("fired"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=LASSO, standardization=False, maxIter=60)
    fitted = lasso.fit(table.select("label", array_to_vector("fired").alias("features")))
    total = F.lit(float(fitted.intercept))
    for rule, weight in zip(rules, fitted.coefficients.toArray()):
        if abs(weight) > 1e-6:
            total = total + rule_column(rule) * float(weight)
    return 1 / (1 + F.exp(-total))


def scored_quality(statistics: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``(doc_id, score)`` of every row of ``statistics``, learned from ``labels`` (``doc_id, label``).

    About ``sample`` labelled rows are used; null labels and ids are ignored.
    """
    labels = labels.where("doc_id is not null and label is not null")
    n = max(1, labels.count())
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(min(1, sample / n) * (1 << 30)))
    score = fit_quality(statistics.join(drawn.select("doc_id", "label"), "doc_id"))
    return statistics.select("doc_id", score.alias("score"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of the whole ``documents`` table; a quarter of the labels is held out of training."""
    statistics = stored(statistics_table(read_table(spark, base_dir, "documents")), "text_statistics")
    labels = read_table(spark, base_dir, "labels", ["doc_id", "quality"]).where(~held_out(4, 2))
    return (scored_quality(statistics, labels.withColumnRenamed("quality", "label"))
            .select("doc_id", held_out(4, 2).alias("held_out"), "score",
                    (F.col("score") >= 0.7).cast("int").alias("predicted")))
