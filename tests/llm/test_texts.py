"""Operators on single texts against plain Python; all personal data, keys and insults are made up."""

import base64
import gzip
import os
import random
import re
import time
import urllib.parse
import zlib

import pytest
import tiktoken
from pyspark.sql import functions as F

from sessionscope.llm import byte_bpe
from sessionscope.llm.personal_data import PATTERNS, can_state_a_value, personal_spans, sanitised
from sessionscope.llm.secrets import _unescaped, hidden, scan, secret_spans
from sessionscope.llm.toxicity import Lexicon, toxicity_scores

TEXTS = [None, "", " ", "it's 12 o'clock\n\n  ok", "naïve 日本語 🙂🙂 x", "a" * 20_000, "1234567 \t !?", "<|endoftext|>"]


def test_token_ids_equal_another_encoder_and_decode_to_the_text(docs):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    other = tiktoken.Encoding("other", pat_str=pattern, mergeable_ranks=table, special_tokens={})
    tokens = docs(enumerate(TEXTS)).withColumn("ids", byte_bpe.encode(F.col("text"), ranks))
    rows = tokens.select("text", "ids", byte_bpe.decode(F.col("ids"), ranks).alias("raw"), byte_bpe.token_offsets(F.col("ids"), ranks).alias("at")).collect()
    assert len(rows) == len(TEXTS)
    for text, ids, raw, at in rows:
        assert ids == other.encode_ordinary(text or "")
        assert bytes(raw).decode() == (text or "")
        opened = b"".join(other.decode_single_token_bytes(i) for i in ids[:3]).decode(errors="ignore")
        assert len(ids) < 4 or at[3] in (len(opened), len(opened) + 1)  # a character may be split between tokens


def test_secrets_are_found_through_layers_at_their_place(docs):
    key = "AKIA" + "ABCDEFGH12345678"  # made up
    packed = base64.b64encode(gzip.compress(f"the key is {key} here".encode())).decode()
    twice = urllib.parse.quote(base64.b64encode(f"password=hunter2hunter2 {packed}".encode()).decode(), safe="")
    text = f"see {twice} or %41KIA" + "ABCDEFGH12345678 end"
    found = hidden(text)
    assert {kind for kind, _, _ in found} == {"assign", "access"}
    assert ("access", text.index("%41"), text.index(" end")) in found
    assert all(text[a:b] in (twice, twice.rstrip("%3D")) or a == text.index("%41") for _, a, b in found)
    assert list(scan("token=short api_KEY: 'abcdefgh9' " + "0" * 31)) == [("assign", 12, 31)]
    rows = docs([(1, None), (2, text), (3, "plain words only")]).select(secret_spans(F.col("text")).alias("s")).collect()
    assert [len(r.s) for r in rows] == [0, len(found), 0]


@pytest.mark.parametrize(
    "text, secret",  # made up
    [
        ("see password%3A hunter2hunter2 ok", "password%3A hunter2hunter2"),
        (r"é {\u0022password\u0022: \u0022hunter2hunter2\u0022}", r"password\u0022: \u0022hunter2hunter2"),
        ("a %C3%A9 pass%2577ord = hunter2hunter2", "pass%2577ord = hunter2hunter2"),
    ],
)
def test_secrets_with_spaces_are_found_behind_escapes(text, secret):
    start = text.index(secret)
    assert hidden(text) == [("assign", start, start + len(secret))]


@pytest.mark.parametrize(
    "data",  # made up, partly corrupted on purpose
    [
        b"x_token=abcdefgh1234",
        b"\x00\x01\xff token=abcdefgh1234 \xfe\x07",
        gzip.compress(b"token=abcdefgh1234 " + bytes(range(256)) * 4)[:-9],
        b"caf%E9&token%3Dabcdefgh1234",
    ],
)
def test_secrets_are_found_beside_what_cannot_be_decoded(data):
    packed = base64.b64encode(data).decode()
    for text in (f"see {packed} ok", f"see {packed.rstrip('=')} ok"):
        assert {(kind, text[a:b].rstrip("=")) for kind, a, b in hidden(text)} == {("assign", packed.rstrip("="))}
    assert hidden("q=caf%E9&password%3Dhunter2hunter2") == [("assign", 9, 34)]


@pytest.mark.parametrize("seed", range(3))
def test_open_secrets_match_brute_force(docs, seed):
    # Made-up fragments that meet in every way.
    parts = ["token", "API_key", "passwd", '"', "'", " ", ":", "=", "AKIA", "ABCDEFGH1234", "hunter2/x", "0123456789abcdef" * 2, "-", "\n", "é", "🙂", "Secret"]
    rng = random.Random(seed)
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(300)] + [None, ""]
    rules = {
        "assign": (r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[1]) >= 8),
        "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
        "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 32),
    }
    want = {i: {(k, m.start(), m.end()) for k, (rule, fits) in rules.items() for m in re.finditer(rule, t or "") if fits(m)} for i, t in enumerate(texts)}
    found = docs(enumerate(texts)).select("doc_id", secret_spans(F.col("text")).alias("s"))
    assert {r.doc_id: {(s.kind, s.start, s.end) for s in r.s if not s.decoded} for r in found.collect()} == want
    assert found.limit(0).count() == 0


def test_nested_escapes_are_resolved_one_by_one():
    parts = ["%", "25", "41", "\\", "x", "u", "00", "&#", "37", ";", "4", "1", "z"]
    rng = random.Random(9)
    escape = re.compile(r"(?:%|\\x)([0-9A-Fa-f]{2})|(?:\\u|&#x(?=[0-9A-Fa-f]{1,6};))((?<=u)[0-9A-Fa-f]{4}|(?<=x)[0-9A-Fa-f]+;)|&#([0-9]{1,7});")
    for _ in range(3000):
        text = expected = "".join(rng.choice(parts) for _ in range(12))
        while m := escape.search(expected):
            code = int(m[3]) if m[3] else int(m[1] or m[2].rstrip(";"), 16)
            if m[1] and code > 127:
                code += 0xDC00  # one byte of a character
            elif code > 0x10FFFF or 0xD7FF < code < 0xE000:
                code = 0xFFFD
            expected = expected[: m.start()] + chr(code) + expected[m.end() :]
        expected = re.sub("[\udc80-\udcff]", "\ufffd", expected.encode(errors="surrogateescape").decode(errors="surrogateescape"))
        assert _unescaped(text, lambda a, b: (a, b))[0] == expected, text


def test_deep_escapes_and_large_packed_data_end_soon():
    deep = "token=abcdefg%" + "25" * 500_000 + "41"  # made up
    began = time.process_time()
    assert hidden(f"see {deep} ok") == [("assign", 4, 4 + len(deep))]
    lines = b"nothing to see here\n" * 500_000
    packed = base64.b64encode(zlib.compress(lines + b"token=abcdefgh1234\n" + lines)).decode()
    assert hidden(packed) == [("assign", 0, len(packed))]
    assert time.process_time() - began < 60


def brute_personal(text):
    digits = lambda s: re.sub("[^0-9]", "", s)
    luhn = lambda s: sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(s))) % 10 == 0
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    return {(kind, m.start(), m.end()) for kind, (rule, valid) in rules.items() for m in re.finditer(rule, text) if valid(m[0])}


def test_personal_data_matches_brute_force(docs):
    texts = [
        *TEXTS,
        "a@b.co_x@y.zz 🙂 x..y@z-1.example.com, a@b",
        "1.2.3.4.5.6.7.8 999.1.1.1 000.0.0.0 1.2.3",
        "4111 1111 1111 1111 and 4111-1111-1111-1112 \x01 5500000000000004",
        "+1 (555) 010-9999 +12 +1234567890123456 +49 30 1234567\n",
        "1 2 3 4 " * 5000,
    ]
    rows = {r.doc_id: {(s.kind, s.start, s.end) for s in r.spans} for r in personal_spans(docs(enumerate(texts))).collect()}
    for i, text in enumerate(texts):
        assert rows.get(i, set()) == brute_personal(text or "")
    clean = {r.doc_id: r.text for r in sanitised(docs(enumerate(texts))).collect()}
    assert clean[0] is None and clean[4] == TEXTS[4] and "[email]" in clean[len(TEXTS)]
    assert len(PATTERNS) == 4


def test_words_that_give_an_address_away_are_removed(docs):
    other = "ordinary words fill this text"
    texts = [f"{place} visit zorblax at zed@example.com soon {place}" for place in ("north", "south", "inner", "outer")]
    texts += [f"{other} {i} visit soon" for i in range(60)]
    spans = {r.doc_id: {texts[r.doc_id][s.start : s.end] for s in r.spans} for r in personal_spans(docs(enumerate(texts))).collect()}
    assert spans == {i: {"zorblax", "zed@example.com"} for i in range(4)}
    first = sanitised(docs(enumerate(texts))).where("doc_id = 0").first().text
    assert first == "north visit  at [email] soon north"


def test_only_texts_that_can_state_a_value_meet_the_values(docs):
    stated = ["to a.b@c-d.org now", "at 10.0.0.1", "card 4111 1111-1111 1111", "call +1 (202) 555-0143"]
    others = ["", None, "@ home", "version 3.5 of 2024", "1234 5678", "+ or -"]
    rows = docs(enumerate(stated + others)).where(can_state_a_value("text")).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(stated)))


def test_disclosing_words_go_wherever_they_stand(docs):
    common = "ordinary words that fill many texts in always another order until nothing else fits between them".split()
    far = lambda i: " ".join(random.Random(i).sample(common * 2, 30))
    texts = [f"Zorblax {far(i)} zed@example.com {far(-9 - i)} ZORBLAX, zorblax" for i in range(4)]
    texts += ["only zorblax here"] + [far(i) for i in range(5, 65)]
    copied = " ".join(f"{a}{b}word" for a in "klmnop" for b in "aeiouy")  # near copies of one text disclose nothing
    texts += [f"{copied} number {i} joe@example.com" for i in range(5)]
    spans = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.spans] for r in personal_spans(docs(enumerate(texts))).collect()}
    copies = {i: ["joe@example.com"] for i in range(65, 70)}
    assert spans == {i: ["Zorblax", "zed@example.com", "ZORBLAX", "zorblax"] for i in range(4)} | {4: ["zorblax"]} | copies
    assert sanitised(docs(enumerate(texts))).where("doc_id = 4").first().text == "only  here"


@pytest.mark.parametrize("word, found", [("grumble", 1), ("grumbel", 0), ("grumbles", 0.5), ("grmble", 0.5), ("snark", 1), ("snarkling", 1), ("bat", 1), ("cat", 0), ("", 0)])
def test_lexicon_allows_few_spelling_errors(word, found):
    assert Lexicon(("grumble", "snark*", "bat")).match(word) == pytest.approx(found)


def test_toxic_texts_are_learned_and_quotation_counts_less(spark, docs):
    texts = [f"you are a {'blorp' if i % 3 == 0 else 'friend'} number {i} today" for i in range(90)]  # blorp: a made-up insult
    texts += ["you blorpp", 'they called it "blorp" in the paper', "", None]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(90)] + [(93, None)], "doc_id bigint, toxic int")
    rows = {r.doc_id: r for r in toxicity_scores(docs(enumerate(texts)), labels, F.col("doc_id") % 5 == 0).collect()}
    assert len(rows) == len(texts)
    assert all(rows[i].predicted == (i % 3 == 0) for i in range(90))
    assert rows[90].predicted == 1 and rows[91].score < rows[90].score and rows[92].predicted == rows[93].predicted == 0


def test_rare_languages_have_toxic_terms_of_their_own(spark, docs):
    # Made-up insults: blorp in 500 texts, zwirnak in 8 of another language.
    texts = [f"you are a {'blorp' if i % 2 else 'friend'} number {i} today" for i in range(1000)]
    texts += [f"tegen {'zwirnak' if i % 2 else 'morgul'} {i} halden" for i in range(16)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(len(texts))], "doc_id bigint, toxic int")
    texts += ["sel zwirnak oden", "sel morgul oden"]
    rows = {r.doc_id: r.predicted for r in toxicity_scores(docs(enumerate(texts)), labels, F.col("doc_id") >= 1016).collect()}
    assert (rows[1016], rows[1017]) == (1, 0)
