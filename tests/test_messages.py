"""Feed parsing, tagging, sentiment and terms on hand-made deliveries.

All payloads below are made up for the test.
"""

import datetime as dt
import json
import math

from helpers import write_tables
from weft.operators import messages as ms
from weft.plans import messages

FEED = "seq bigint, received_at timestamp, payload string"
LEX = "term string, kind string, valence double"


def _p(i, text, **extra):
    data = {"id": i, "text": text, **extra}
    return json.dumps({"data": data, "matching_rules": [{"id": "1", "tag": "t"}]})


def _base(spark, tmp_path):
    t = dt.datetime(2020, 6, 1)

    def s(n):
        return t + dt.timedelta(seconds=n)

    rows = [
        (0, s(0), _p("1", "Corona and COVID19 not good", created_at="2020-05-31T23:59:58.313Z")),
        (0, s(0), _p("1", "Corona and COVID19 not good", created_at="2020-05-31T23:59:58.313Z")),
        (1, s(1), "   "),
        (2, s(2), '{"data": {"id": "2", "text": "cut'),
        (3, s(3), json.dumps({"data": {"id": 12, "text": "x"}})),
        (4, s(4), json.dumps({"data": {"id": "3"}})),
        (5, s(5), _p("4", "coronation good bad")),
        (6, s(6), _p("5", "  Hi @bo #x http://a.b")),
        (7, s(7), '{"data": {"id": "6", "text": "caf\\u00e9 covid19s weather #COVID19x"}}'),
        (8, s(8), _p("1", "Corona and COVID19 not good")),
        (9, s(9), json.dumps({"data": {"id": "7", "text": None}})),
        (10, s(10), "[1, 2]"),
    ]
    lex = [("good", "valence", 2.0), ("bad", "valence", -2.0), ("not", "negator", None),
           ("and", "stop", None)]
    return write_tables(spark, str(tmp_path / "m"), {"message_feed": (rows, FEED),
                                                     "lexicon": (lex, LEX)})


def test_extract_and_quarantine(spark, tmp_path):
    base = _base(spark, tmp_path)
    msgs = {r.msg_id: r for r in messages.extract_messages(spark, base).collect()}
    assert sorted(msgs) == [1, 4, 5, 6]
    assert msgs[1].seq == 0 and msgs[1].created_at == dt.datetime(2020, 5, 31, 23, 59, 58, 313000)
    assert msgs[6].text == "café covid19s weather #COVID19x"
    bad = {r.seq: r.reason for r in messages.malformed_feed_records(spark, base).collect()}
    assert bad == {1: "blank", 2: "bad_json", 3: "no_id", 4: "no_text", 9: "no_text", 10: "bad_json"}


def test_keywords_tags_and_cleaning(spark, tmp_path):
    base = _base(spark, tmp_path)
    hits = {r.msg_id for r in messages.keyword_matches(spark, base).collect()}
    assert hits == {1, 6}
    tags = {r.msg_id: r.hash_tag for r in messages.topic_tags(spark, base).collect()}
    assert tags == {1: "#covid19", 4: "corona", 5: "others", 6: "#covid19"}
    clean = {r.msg_id: r.clean_text for r in messages.clean_message_text(spark, base).collect()}
    assert clean[5] == "hi   "


def test_sentiment_and_terms(spark, tmp_path):
    base = _base(spark, tmp_path)
    s = {r.msg_id: (r.compound, r.sentiment) for r in messages.sentiment_scores(spark, base).collect()}
    assert s[1][1] == "negative" and abs(s[1][0] + 2 / math.sqrt(19)) < 1e-12
    assert s[4] == (0.0, "neutral") and s[5] == (0.0, "neutral")
    terms = {(r.msg_id, r.term): r.n for r in messages.message_terms(spark, base).collect()}
    assert (1, "and") not in terms and terms[(1, "corona")] == 1
    w = messages.tfidf_weights(spark, base).collect()
    per_msg = {}
    for r in w:
        per_msg[r.msg_id] = per_msg.get(r.msg_id, 0.0) + r.weight ** 2
    assert all(abs(v - 1.0) < 1e-9 for v in per_msg.values())


def test_scores_equal_word_by_word_scoring(spark, sf001):
    import math
    import re
    from weft.operators import messages as ms
    msgs = messages.load_messages(spark, sf001).select("msg_id", "text")
    lex = messages.lexicon_table(spark, sf001)
    valence = {r.term: r.valence for r in lex.where("kind = 'valence'").collect()}
    negators = {r.term for r in lex.where("kind = 'negator'").collect()}

    def score(text):
        words = re.findall("[a-z0-9]+", re.sub("[^\x00-\x7f]", "", text).lower())
        s = round(sum(valence.get(w, 0.0) * (-1 if negators & set(words[max(0, i - 3):i]) else 1)
                      for i, w in enumerate(words)), 9)
        return s / math.sqrt(s * s + 15)

    texts = {r.msg_id: r.text for r in msgs.collect()}
    found = {r.msg_id: (r.compound, r.sentiment) for r in ms.sentiment(msgs, lex).collect()}
    assert found.keys() == texts.keys()
    for msg_id, text in texts.items():
        want = score(text)
        assert abs(found[msg_id][0] - want) < 1e-12
        assert found[msg_id][1] == ("negative" if want < 0 else "positive" if want > 0 else "neutral")


def test_payload_must_be_one_whole_object(spark):
    from weft.operators import messages as ms
    body = '{"data": {"id": "7", "text": "a"}}'
    payloads = [body, f" {body}\n", f"{body} {{}}", f"{body}, {{}}", f"{body} junk", f"[{body}]", "null", "{}", " "]
    feed = spark.createDataFrame([(i, None, p) for i, p in enumerate(payloads)],
                                 "seq bigint, received_at timestamp, payload string")
    reasons = [r.reason for r in ms.parse_deliveries(feed).orderBy("seq").collect()]
    assert reasons == [None, None, *["bad_json"] * 5, "no_id", "blank"]


def test_search_documents_survive_parsing(spark, tmp_path):
    import glob
    import json
    from weft.session import work_dir
    text = 'say "hi" \\ tab\there\nnew line é great #COVID19'
    payload = json.dumps({"data": {"id": "5", "text": text}})
    base = write_tables(spark, str(tmp_path / "in"), {
        "message_feed": ([(1, None, payload)], "seq bigint, received_at timestamp, payload string"),
        "lexicon": ([("great", "valence", 3.1)], "term string, kind string, valence double")})
    (row,) = messages.search_documents(spark, base, "made_up_index").collect()
    want = {"tweet": text.replace("é", ""), "sentiment": "positive", "hash_tag": "#covid19"}
    assert row.msg_id == 5 and json.loads(row.document) == want
    files = glob.glob(work_dir(spark).removeprefix("file:") + "/weft/search_documents/*/bulk/part-*")
    lines = next(t for t in (open(f).read().splitlines() for f in files) if t and "made_up_index" in t[0])
    assert json.loads(lines[0]) == {"index": {"_index": "made_up_index", "_id": "5"}}
    assert json.loads(lines[1]) == want and len(lines) == 2


def test_an_object_with_a_repeated_key_is_read(spark):
    # Made up for this test.
    payload = '{"data": {"id": "5", "text": "old", "text": "new"}, "data2": 1, "data2": 2}'
    feed = spark.createDataFrame([(1, None, payload)], "seq bigint, received_at timestamp, payload string")
    row = ms.parse_deliveries(feed).first()
    assert (row.reason, row.msg_id, row.text) == (None, 5, "new")


def test_a_bare_http_stays_in_clean_text(spark):
    from pyspark.sql import functions as F

    from weft.functions.text import clean_text
    texts = {"go http now": "go http now", "ends in HTTP": "ends in http", "see http://a.b/c there": "see  there",
             "https": "", "http​ x": " x"}
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r[0]: r[1] for r in rows.select("text", clean_text(F.col("text"))).collect()} == texts
