from __future__ import annotations

import base64
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from shelfcast.llm import secret_scan
from tests.llm import made


@pytest.fixture(scope="module")
def model(spark):
    dictionary = secret_scan.frequent_words(made.documents(spark))
    return secret_scan.train(secret_scan.example_findings(spark, dictionary), dictionary), dictionary


def _hex(seed, n=40):
    return "".join(random.Random(seed).choices("0123456789abcdef", k=n))


def test_held_out_examples(spark, model):
    forest, dictionary = model
    later = secret_scan.example_findings(spark, dictionary, size=4000).withColumn("id", secret_scan.F.xxhash64("value"))
    judged = forest.transform(secret_scan.with_features(later, dictionary)).select("secret", "prediction").collect()
    assert sum(r.secret == r.prediction for r in judged) > 0.98 * len(judged)


def test_found_in_place_and_redacted(spark, model):
    """The credentials here are made up."""
    keys = [_hex(i) for i in range(3)]
    texts = [f'é token = "{keys[0]}" then password="{keys[1]}" end', f"token = '{keys[2]}'", f"see commit {_hex(9)} here",
             "card 9807915762804490 ok", None, "", "no candidate"]
    docs = spark.createDataFrame([(i, t, "r") for i, t in enumerate(texts)], "doc_id int, text string, row string")
    found = secret_scan.scan(docs, *model).collect()
    assert all(r.doc.text[r.start:r.start + len(r.value)] == r.value for r in found) and len(found) == 5
    assert {r.value for r in found if r.secret} == set(keys)
    clean = {r.doc.doc_id: r.doc.text for r in secret_scan.redact(docs, *model).collect()}
    assert clean[0] == 'é token = "[secret]" then password="[secret]" end' and clean[1] == "token = '[secret]'"
    assert [clean[i] for i in range(2, 7)] == texts[2:]


def test_short_and_digit_free_values(spark, model):
    """The credentials here are made up."""
    secrets = {'password = "hunter2"': "hunter2",
               "secret: correct-horse-battery-staple": "correct-horse-battery-staple",
               "DB_PASSWORD=Tr0ub4dor&3\n": "Tr0ub4dor&3", '{"api_key": "kqzvwpfm"}': "kqzvwpfm",
               'password: str = "vexing gribble plonk"': "vexing gribble plonk",
               "see https://example.org/?token=zk4v9q&page=2 now": "zk4v9q",
               "Authorization: Basic dXNlcjpwdw==": "dXNlcjpwdw=="}
    harmless = ["password = None", "token: ${TOKEN}", 'secret = os.environ["SECRET"]', "max_tokens=512",
                "author: Vexing", 'name = "hunter2"']
    docs = spark.createDataFrame([(t,) for t in [*secrets, *harmless]], "text string")
    clean = {r.doc.text for r in secret_scan.redact(docs, *model).collect()}
    assert clean == {t.replace(value, "[secret]") for t, value in secrets.items()} | set(harmless)


def test_keys_of_several_parts(spark, model):
    """The credentials here are made up."""
    lines = "\n".join(base64.b64encode(random.Random(i).randbytes(48)).decode() for i in range(12))
    armoured = f"-----BEGIN RSA PRIVATE KEY-----\n{lines}\n-----END RSA PRIVATE KEY-----"
    dotted = ".".join(base64.urlsafe_b64encode(random.Random(i).randbytes(60)).decode() for i in range(3))
    listed = [_hex(i) for i in range(20, 32)]
    texts = [f"first {armoured} last", f"the bearer token {dotted} ends", 'api_keys = ["' + '", "'.join(listed) + '"]',
             "commits " + ", ".join(listed), f'token = "{listed[0]}" and then the commit {listed[1]}',
             f'token = "{listed[0]}" tamo 9807915762804490']
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    clean = {r.doc.doc_id: r.doc.text for r in secret_scan.redact(docs, *model).collect()}
    assert clean[0] == "first [secret] last" and clean[1] == "the bearer token [secret].[secret].[secret] ends"
    assert clean[2] == 'api_keys = ["' + '", "'.join(["[secret]"] * 12) + '"]'
    assert clean[3] == texts[3] and clean[4] == f'token = "[secret]" and then the commit {listed[1]}'
    assert clean[5] == 'token = "[secret]" tamo 9807915762804490'


def plain_items(text):
    """Number, start, context before and after of each candidate, one by one."""
    found, last, before = [], 0, ""
    for i, m in enumerate(re.finditer(r"K\d{17}", text)):
        before += text[last:m.start()]
        context = re.sub(r"\0[\W_]*$", "", before)
        after = re.split(r"K\d{17}", text[m.end():])[0]
        found.append((i, m.group(), m.start(), context[-40:], after[:40]))
        before, last = before + secret_scan.GAP, m.end()
    return found


def test_places_and_contexts(spark):
    """Made-up keys in random surroundings, more of them than lengths are summed at once."""
    rng = random.Random(4)
    texts = ["".join(rng.choice([f"K{rng.randrange(10**16, 10**17)}", "é word", ", ", '" "', " a long stretch of text " * 3])
                     + " " for _ in range(n)) for n in (1, 5, 60, 1500)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    found, rest = secret_scan._parts(F.col("text"))
    rows = secret_scan._evaluated(docs, _found=found, _rest=rest).filter(F.size("_found") > 0)
    got = {r["text"]: [tuple(i) for i in r["_items"]] for r in secret_scan._located(rows).collect()}
    assert got == {t: plain_items(t) for t in texts if plain_items(t)} and len(got[texts[3]]) > secret_scan.BLOCK


def test_many_candidates_in_one_text(spark, model):
    """Made-up keys; the time must grow with their number, not its square."""
    def seconds(n):
        text = " ".join(f'token = "{_hex(i)}" and' for i in range(n))
        docs = spark.createDataFrame([(text,)], "text string")
        begun = time.monotonic()
        clean = secret_scan.redact(docs, *model).first().doc.text
        assert clean == " ".join(['token = "[secret]" and'] * n)
        return time.monotonic() - begun

    seconds(100)
    assert seconds(40000) < 4 * seconds(10000) + 10


def test_odd_documents(spark, model):
    assert secret_scan.redact(made.documents(spark), *model).count() == len(made.texts())
    assert secret_scan.scan(made.empty(spark), *model).count() == 0
