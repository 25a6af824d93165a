"""Personal data by weak supervision: labelers vote, their reliabilities are learned.

Strict patterns propose e-mail and IP addresses, card and phone numbers; looser
ones propose what they miss, such as written-out addresses and national phone
numbers. Labelers vote on every candidate: its pattern, a gazetteer, the words
before it and its form. Expectation-maximisation over the counts of all vote
patterns in the corpus estimates how reliable each labeler is, and the labels
it infers train the final span classifier. A vote pattern has a handful of
small fields, so the counts stay a table of a few hundred rows at any size.

Spans of the strict patterns always stay; the classifier decides on the rest.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.llm.batches import keyed_text, record_batches, stored
from weft.sources.tables import read_table

KINDS = ["email", "ip", "card", "phone"]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_SPELLED = re.compile(r"(?<![\w.+-])[\w.+-]{1,64} ?[(\[]at[)\]] ?[\w-]{1,63}(?: ?(?:\.|[(\[]dot[)\]]) ?[\w-]{2,63})+",
                      re.IGNORECASE)
_NATIONAL = re.compile(r"(?<![\w+.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![\w-])")

# Gazetteers: endings of mail domains, first digits of card issuers, countries' dialling codes.
_MAIL_ENDINGS = ("com", "org", "net", "edu", "gov", "de", "fr", "es", "uk", "eu", "info")
_CARD_STARTS = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65")
_DIALLING_CODES = ("1", "33", "34", "39", "41", "43", "44", "49")
# Words that announce personal data, and words that announce other numbers.
_CUES = re.compile(r"mail|contact|write to|phone|call|tel|mobile|fax|card|visa|paid|host|address|kontakt|anruf|"
                   r"appel|llam|correo|tarjeta|carte|karte", re.IGNORECASE)
_OTHER = re.compile(r"isbn|version|order|invoice|serial|article|page|part no|ref", re.IGNORECASE)


def digits_in(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def luhn_valid(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses, found from their ``@`` so that long runs of letters cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        at = text.find("@", max(free, at + 1))


def _small(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or 0) <= 255


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of the strict patterns, by kind and place."""
    found = [(0, *span) for span in emails(text)]
    if re.search("[0-9]", text):
        found += [(1, *m.span()) for m in _IP.finditer(text) if all(map(_small, m[0].split(".")))]
        found += [(2, *m.span()) for m in _CARD.finditer(text)
                  if m.end() - m.start() >= 16 and 16 <= len(d := digits_in(m[0])) <= 19 and luhn_valid(d)]
        found += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= len(digits_in(m[0])) <= 15]
    return found


def loose_spans(text: str) -> list[tuple[int, int, int]]:
    """Further candidates: spelled-out e-mail addresses, shorter cards, national phone numbers."""
    found = []
    if re.search(r"[(\[]at[)\]]", text, re.IGNORECASE):
        found += [(0, *m.span()) for m in _SPELLED.finditer(text)]
    if re.search("[0-9]{3}", text):
        found += [(2, *m.span()) for m in _CARD.finditer(text)
                  if m.end() - m.start() >= 13 and 13 <= len(d := digits_in(m[0])) <= 15 and luhn_valid(d)]
        found += [(3, *m.span()) for m in _NATIONAL.finditer(text)]
    return found


def votes(text: str, kind: int, start: int, end: int, strict: bool) -> tuple[int, int, int, int]:
    """Votes of the labelers: 1 for personal data, -1 against, 0 for no opinion."""
    span, before = text[start:end], text[max(0, start - 40):start]
    digits = digits_in(span[:64])
    if kind == 0:
        known, sound = span.lower().endswith(_MAIL_ENDINGS), len(span) <= 254 and ".." not in span
    elif kind == 1:
        known, sound = not span.startswith(("0.", "127.", "255.")), True
    elif kind == 2:
        known, sound = digits.startswith(_CARD_STARTS), len(set(digits)) > 2
    else:
        known, sound = digits.startswith(_DIALLING_CODES) or not strict, len(set(digits)) > 2
    context = 1 if _CUES.search(before) else -1 if _OTHER.search(before) else 0
    return int(strict), 1 if known else -1, context, 1 if sound else -1


def candidates(text: str) -> list[tuple[int, int, int, bool, str]]:
    """``(kind, start, end, strict, pattern)``; a loose candidate that overlaps a strict one is none."""
    strict = strict_spans(text)
    by_start = sorted((start, end) for _, start, end in strict)
    starts = [start for start, _ in by_start]
    # reach[i]: the farthest end of the first i strict spans.
    reach = [0, *accumulate((end for _, end in by_start), max)]
    loose = [x for x in loose_spans(text) if reach[bisect_left(starts, x[2])] <= x[1]]
    return [(*x, known, " ".join(map(str, (x[0], *votes(text, *x, known)))))
            for known, spans in ((True, strict), (False, loose)) for x in spans]


def labeler_posteriors(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that candidates of each vote pattern are personal data.

    Expectation-maximisation for labelers that err independently: class shares
    and each labeler's votes given the class, from the patterns' counts. It
    starts from the share of votes in favour.
    """
    cast = (patterns != 0).sum(1)
    truth = np.clip(0.5 + patterns.sum(1) / (2 * np.maximum(cast, 1)), 0.05, 0.95)
    for _ in range(rounds):
        logs = np.zeros((2, len(patterns)))
        for label, weight in enumerate((counts * (1 - truth), counts * truth)):
            logs[label] = np.log(weight.sum() + 1)
            for column in patterns.T:
                # The prior keeps a labeler better than chance until counts say otherwise.
                right = 1 if label else -1
                share = {v: weight[column == v].sum() + (2 if v == right else 1) for v in (-1, 0, 1)}
                logs[label] += [np.log(share[v] / sum(share.values())) for v in column]
        truth = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -50, 50)))
    return truth


def span_classifier(patterns: np.ndarray, counts: np.ndarray, truth: np.ndarray) -> np.ndarray:
    """Probabilities of a logistic regression on kinds and votes, trained on inferred labels."""
    kinds, cast = patterns[:, 0], patterns[:, 1:]
    rows = np.hstack([np.ones((len(cast), 1)), kinds[:, None] == np.arange(len(KINDS)), cast == 1, cast == -1])
    rows, weight = rows.astype(float), counts / counts.sum()
    beta = np.zeros(rows.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(rows @ beta, -30, 30)))
        slope = rows.T @ (weight * (truth - p)) - 1e-4 * beta
        curve = (rows * (weight * p * (1 - p))[:, None]).T @ rows + 1e-4 * np.eye(len(beta))
        beta += np.linalg.solve(curve, slope)
    return 1 / (1 + np.exp(-np.clip(rows @ beta, -30, 30)))


def accepted_patterns(found: DataFrame) -> list[str]:
    """Vote patterns that the classifier takes for personal data, learned from all candidates."""
    rows = (found.select(F.explode("spans.pattern").alias("pattern")).groupBy("pattern").count()
            .orderBy("pattern").collect())
    if not rows:
        return []
    patterns = np.array([[int(v) for v in r[0].split()] for r in rows])
    counts = np.array([r[1] for r in rows], float)
    truth = labeler_posteriors(patterns[:, 1:], counts)
    return [r[0] for r, p in zip(rows, span_classifier(patterns, counts, truth)) if p >= 0.5]


FOUND_DDL = "doc_id bigint, spans array<struct<kind:int,start:int,end:int,strict:boolean,pattern:string>>"
FOUND = pa.schema([("doc_id", pa.int64()), ("spans", pa.list_(pa.struct([
    ("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("strict", pa.bool_()),
    ("pattern", pa.string())])))])


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ("kind", "start", "end", "strict", "pattern")
    yield from record_batches(
        ((doc_id, [dict(zip(names, c)) for c in candidates(content.as_py().decode())])
         for batch in batches for doc_id, content in zip(batch["doc_id"].to_pylist(), batch["content"])),
        FOUND)


def personal_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, spans)`` of every row, spans ``(kind, start, end, strict, pattern)`` in order.

    ``kind`` numbers ``KINDS``; places count characters from 0, ``end`` is
    exclusive. A null or empty text has no spans; repeated rows are searched
    row by row. Other columns are not read.
    """
    found = stored(keyed_text(docs, id_col, text_col).mapInArrow(_find, FOUND_DDL), "personal_data")
    accepted = accepted_patterns(found)
    keep = lambda s: s["strict"] | s["pattern"].isin(accepted)
    return found.select("doc_id", F.sort_array(F.filter("spans", keep)).alias("spans"))


def masked_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text_col`` replaced by ``[EMAIL]``, ``[IP]`` and so on.

    All columns and rows stay; a null text stays null. The text is searched
    again where it is masked, which is cheaper than joining it to its spans.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    found = stored(docs.select(F.lit(0).cast("bigint").alias("doc_id"), text.alias("content"))
                   .mapInArrow(_find, FOUND_DDL).where(F.size("spans") > 0), "personal_data")
    accepted = set(accepted_patterns(found))

    @F.pandas_udf("string")
    def mask(texts):
        return texts.map(lambda t: None if t is None else masked_text(t, accepted))

    return docs.withColumn(text_col, mask(F.col(text_col)))


def masked_text(text: str, accepted: set[str]) -> str:
    parts, at = [], 0
    spans = sorted((start, -end, kind) for kind, start, end, strict, pattern in candidates(text)
                   if strict or pattern in accepted)
    for start, end, kind in spans:
        if start >= at:
            parts += [text[at:start], f"[{KINDS[kind].upper()}]"]
        at = max(at, -end)
    return "".join(parts) + text[at:]


def written_spans(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in the whole ``documents`` table, counted by kind, with its places."""
    found = personal_spans(read_table(spark, base_dir, "documents"))
    strict = F.filter("spans", lambda s: s["strict"])
    count = lambda kind: F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("bigint")
    return found.select("doc_id", *[count(i).alias(f"n_{k}") for i, k in enumerate(KINDS)],
                        F.sha2(written_spans(strict), 256).alias("base_sha256"),
                        written_spans(F.col("spans")).alias("spans"))
