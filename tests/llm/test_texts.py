"""Operators that read one text at a time, against libraries, regular expressions and held-out labels."""

from __future__ import annotations

import os
import random
import re
import time
from itertools import product
from re import _parser as regex

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rollcall.llm.bpe import encode_and_decode
from rollcall.llm.language import identify_languages, learn_languages, without_markup
from rollcall.llm.license_rules import license_rules
from rollcall.llm.licenses import find_licenses, license_summary
from rollcall.llm.personal_data import BASE_KINDS, find_personal_data, luhn, personal_data_summary
from rollcall.llm.toxicity import EXCEPTIONS, INSULTS, _hits, fold, learn, score_toxicity
from tests.llm.rows import SCHEMA, corpus, documents


def _random_texts(letters: str, n: int, longest: int = 60) -> list[str]:
    rng = random.Random(5)
    return ["".join(rng.choice(letters) for _ in range(rng.randint(0, longest))) for _ in range(n)]


def test_licences(spark):
    texts = {1: "Licensed under the Apache License, Version 2.0.\nMIT-license, mit LICENSE", 2: None, 3: "...",
             4: "under the GNU General Public License, version 3", 5: "CC BY-NC 4.0", 6: "admit license", 7: "É mit license " * 300}
    got = {r.doc_id: r for r in license_summary(documents(spark, [(i, t, "a") for i, t in texts.items()])).collect()}
    assert (got[1].n_words, got[1].n_base, got[1].first_word, got[1].last_word) == (12, 3, 3, 10)
    assert (got[1].base_labels, got[1].labels) == ("apache,mit", "Apache-2.0,MIT,apache,mit")
    assert got[4].labels == "GPL-3.0,gpl" and got[5].labels == "CC-BY-NC-4.0"
    assert (got[2].n_words, got[3].n_words, got[3].first_word, got[6].n_base, got[7].n_base) == (0, 0, None, 0, 300)
    assert find_licenses(spark.createDataFrame([], SCHEMA)).collect() == []


def test_narrower_detection_gives_way(spark):
    text = "Permission is hereby granted, free of charge, to any person or organization. Boost Software License version 1.0"
    row = find_licenses(documents(spark, [(1, text, "a")])).first()
    assert [d.label for d in row.detections] == ["BSL-1.0", "BSL-1.0"]


def test_overlapping_detections_are_resolved_by_rank(spark):
    texts = ["Licensed under the MIT No Attribution License", "licensed under the MIT No Attribution License " * 40_000,
             "Licensed under the MIT. " * 300 + "MIT No Attribution License"]
    rows = {r.doc_id: r for r in find_licenses(documents(spark, [(i, t, "a") for i, t in enumerate(texts)])).collect()}
    assert [[d.label for d in rows[i].detections] for i in range(3)] == [["MIT-0"], ["MIT-0"] * 40_000, ["MIT"] * 300 + ["MIT-0"]]


def test_detections_equal_a_search_word_by_word(spark):
    rng = random.Random(6)
    rules = [rule for rule in license_rules() if rng.random() < 0.3 or rule.label in ("MIT", "MIT-0", "BSD")]
    vocabulary = [w for rule in rng.sample(rules, 12) for w in [rng.choice(_matches(regex.parse(rule.pattern)))] * 3] + ["the", "license", "mit", "2 0"]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 25))) for _ in range(60)]
    for row in find_licenses(documents(spark, [(i, t, "a") for i, t in enumerate(texts)]), rules=rules).collect():
        line = f" {row.text.lower()} "
        found = {(rule.priority, -len(m[0].split()), line.count(" ", 0, m.start()) - 1, rule.label)
                 for rule in rules for m in re.finditer(f"(?<= )(?:{rule.pattern})(?= )", line)}
        shares = lambda a, b: a[2] < b[2] - b[1] and b[2] < a[2] - a[1]
        expected = {(d[2], d[3]) for d in found if not any(e < d and shares(d, e) for e in found)}
        assert {(d.start, d.label) for d in row.detections} == expected


def _matches(pattern) -> list[str]:
    """Every text that a parsed signature matches."""
    def part(kind, value):
        match str(kind):
            case "LITERAL":
                return [chr(value)]
            case "IN":
                return [chr(c) for _, c in value]
            case "SUBPATTERN":
                return _matches(value[-1])
            case "BRANCH":
                return [text for branch in value[1] for text in _matches(branch)]
            case "MAX_REPEAT":
                assert value[:2] == (0, 1)
                return ["", *_matches(value[2])]
    return ["".join(parts) for parts in product(*(part(*item) for item in pattern))]


def test_every_rule_finds_its_own_notice(spark):
    notices = [(rule.label, text) for rule in license_rules() for text in _matches(regex.parse(rule.pattern))]
    docs = documents(spark, [(i, text.replace(" ", "_\n").upper(), "a") for i, (_, text) in enumerate(notices)])
    found = {r.doc_id: {d.label for d in r.detections} for r in find_licenses(docs).collect()}
    assert [notice for i, notice in enumerate(notices) if notice[0] not in found[i]] == []


def test_tokens_equal_the_reference_library(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    library.no_truncation()
    library.no_padding()
    texts = [*_random_texts("abcdethinors éßΣσİ'sdt\n  1²٣한글中😀<|endoftext|>!?-_@", 400), None, "", "x<|endoftext|>Y", "the" * 900]
    docs = documents(spark, [(i, t, "a") for i, t in enumerate([*texts, *(t for _, t, _ in corpus())])])
    for row in encode_and_decode(docs, file).collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert memoryview(row.token_ids).cast("I").tolist() == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_personal_data_equals_the_patterns(spark):
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    digits = lambda s: re.sub("[^0-9]", "", s)
    valid = {"email": lambda s: True, "ip": lambda s: all(int(p) <= 255 for p in s.split(".")),
             "card": lambda s: 13 <= len(digits(s)) <= 19 and luhn(digits(s)), "phone": lambda s: 9 <= len(digits(s)) <= 15}
    # Made-up numbers and addresses.
    texts = [*_random_texts("12345 -.+()@ab.é", 3000, 80), None, "", "😀 4111 1111 1111 1111, a.b@c.example and +1 (555) 010-9999"]
    for row in find_personal_data(documents(spark, [(i, t, "a") for i, t in enumerate(texts)])).collect():
        expected = [(k, *m.span()) for k in BASE_KINDS for m in re.finditer(patterns[k], row.text or "") if valid[k](m[0])]
        assert [tuple(s) for s in row.personal_data if s.kind in BASE_KINDS] == expected


def test_accounts_and_credentials(spark):
    text = "IBAN DE89 3704 0044 0532 0130 00; account no: 12345678; ftp://user:secret@host.example/"  # made up for the test
    row = find_personal_data(documents(spark, [(1, text, "a")])).first()
    assert [text[s.start:s.stop] for s in row.personal_data if s.kind == "account"] == ["DE89 3704 0044 0532 0130 00", "12345678"]
    assert [text[s.start:s.stop] for s in row.personal_data if s.kind == "credential"] == ["user:secret"]


def test_secrets(spark):
    # Made-up keys, tokens and passwords.
    values = ["04dbebab91ab85687d33eeaaf9ac699e1188f962", "hunter2hunter2", "AKIA" + "A1" * 8, "ghp_" + "a1B2" * 9]
    text = f'token = "{values[0]}" PASSWORD: {values[1]}, {values[2]} and {values[3]}; a token of thanks, secret: gardenparty'
    row = personal_data_summary(documents(spark, [(1, text, "a")])).first()
    found = [s.split(":") for s in row.spans.split(",") if s.startswith("secret")]
    assert [text[int(a):int(b)] for _, a, b in found] == values and row.n_secret == 4


def test_very_long_odd_texts_take_seconds(spark):
    began = time.monotonic()
    hard = ["1.1.1." + "0" * 2_000_000 + "1", "1." * 1_000_000, "+1 " * 700_000, "@a." * 700_000, "token=" * 350_000, "eyJ" * 700_000,
            "-----BEGIN PRIVATE KEY-----" * 70_000]
    rows = find_personal_data(documents(spark, [(i, t, "a") for i, t in enumerate(hard)])).collect()
    assert [tuple(s) for s in rows[0].personal_data if s.kind == "ip"] == [("ip", 0, len(hard[0]))]
    pages = ["<script>" * 250_000, "<!--" * 500_000, "<" * 2_000_000, "<html " * 350_000, "<style></script>" * 120_000 + "ein text"]
    model = learn_languages(documents(spark, []).withColumn("lang", F.lit("x")))
    table = spark.createDataFrame([(i, None, p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    assert {r.language for r in identify_languages(table, *model).collect()} == {None}
    known = learn_languages(spark.createDataFrame([(1, "ein text", "de"), (2, "a text", "en")], "doc_id long, text string, lang string"))
    assert len(identify_languages(table, *known).collect()) == len(pages)
    assert time.monotonic() - began < 120


def test_markup_goes_and_text_stays():
    pages = {"a<b>c</b >d": "a c d", "x<script>if (a<b) c</SCRIPT >y<style>p</style>z": "x y z", "1<!-- <b> -->2<!-- 3 <i>4": "1 2 4",
             "<script>open": "open", "a < b": "a < b", "": ""}
    for html, text in pages.items():
        assert " ".join(without_markup(html).split()) == text


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(2)
    plain = ["river", "garden", "window", "market", "people", "evening", "stone", "letter"]
    row = lambda i: (i, " ".join(rng.choices(plain, k=40) + (["zorbfest", "zorbling"] if i % 5 == 0 else [])), int(i % 5 == 0))
    rows = [row(i) for i in range(600)]
    model = learn(spark.createDataFrame(rows[:400], "doc_id long, text string, toxic int"))
    tests = spark.createDataFrame([*rows[400:], (1000, "such an іd1ot, a pathetic l0ser", 1), (1001, "put it in the trash can", 0), (1002, None, 0)],
                                  "doc_id long, text string, toxic int")
    assert [r.doc_id for r in score_toxicity(tests, model).collect() if (r.toxicity >= 0.5) != r.toxic] == []
    unlabelled = learn(tests.limit(0))
    assert "idiot" in unlabelled.lexicon


def test_languages(spark):
    texts = {"en": "the river and the garden with this thing", "de": "der fluss und die gärten mit diesem ding"}
    model = learn_languages(spark.createDataFrame([(i, t, k) for i in range(20) for k, t in texts.items()], "doc_id long, text string, lang string"))
    pages = [(1, "http://a.example.de/x", f"<html lang='en'><p>{texts['de'] * 3}</p></html>"), (2, None, f"<p>{texts['en']}</p>"), (3, "odd", None)]
    pages += [(10 + i, "http://b.example.de/", f"<html lang=de>{texts['de']}") for i in range(30)] + [(50, "http://b.example.de/", "")]
    got = {r.page_id: r.language for r in identify_languages(spark.createDataFrame(pages, "page_id long, url string, html string"), *model).collect()}
    assert (got[1], got[2], got[50], len(got)) == ("de", "en", "de", len(pages))


def _plain_hits(lexicon: dict[str, float], text: str) -> tuple[float, int]:
    """Entry weights word by word, without the words of harmless phrases."""
    words, total, at = fold(text).split(" "), 0.0, 0
    while at < len(words):
        phrase = next((p for p in EXCEPTIONS for n in [p.count(" ") + 1] if " ".join(words[at:at + n]) in (p, p + "s")), None)
        if phrase is None:
            total += max((w for entry, w in lexicon.items() if words[at].startswith(entry)), default=0.0)
        at += phrase.count(" ") + 1 if phrase else 1
    return total, len([w for w in words if w])


def test_entries_equal_a_plain_search():
    rng, lexicon = random.Random(4), {**dict.fromkeys(INSULTS, 4.0), "tras": 1.5, "clownf": 2.5}
    # Made-up word salad of insults, harmless phrases and look-alikes.
    pool = ["clown", "Class", "trash", "can", "cans", "cancel", "bags", "fish", "1d10t", "tr\u0430sh", "tree", "losers", "bracket", "", "clownfish"]
    texts = ["", "  indented\n\n  text", *("".join(rng.choice(pool) + rng.choice([" ", " ", ", "]) for _ in range(12)) for _ in range(400))]
    assert list(zip(*_hits(lexicon)(texts))) == [_plain_hits(lexicon, t) for t in texts]
    assert _hits(lexicon)(["a class clown", "two trash cans", "clowns"])[0] == [0.0, 0.0, 4.0]
