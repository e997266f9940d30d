import random
import re

from tests.llm.helpers import documents
from tripflow.llm import license_rules


def test_base_phrases_match_brute_force(spark):
    rng = random.Random(8)
    parts = ["CC", "by", "general", "Public", "LICENSE", "all", "rights", "reserved", "é", "x1", "cc by", "-", ".\n"]
    rows = [(i, rng.choice(" -/").join(rng.choice(parts) for _ in range(rng.randrange(40)))) for i in range(150)]
    rows += [(500, None), (501, ""), (502, "word " * 200_000 + "all rights reserved"), (0, rows[0][1])]
    docs = documents(spark, rows, labels="clash", score="clash")
    for r in docs.select("doc_id", "text", license_rules.licenses().alias("found")).collect():
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in r.text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        places = [(i, label) for phrase, label in license_rules.BASE_PHRASES.items() for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split()]
        assert (r.found.n_words, r.found.n_base) == (len(words), len(places))
        assert (r.found.first_word, r.found.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert r.found.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(r.found.base_labels.split(",")) <= set(r.found.labels.split(",")) | {""}
        assert 0 <= r.found.score <= 1


def test_named_licenses():
    for text, labels in {
        "Licensed under the Apache License, Version 2.0": "apache-2.0", "SPDX-License-Identifier: BSD-3-Clause": "bsd-3-clause",
        "under the GNU Lesser General Public License, version 3": "gpl,lgpl-3.0", "CC BY-SA 4.0": "cc-by,cc-by-sa", "a fair price for the boost": "",
        "Permission is hereby granted, free of charge, to any person obtaining a copy": "mit",
    }.items():
        assert license_rules.detect(text)["labels"] == labels, text


def test_product_names_are_not_licenses():
    for text, labels in {
        "Python 2.0 was released in 2000": "", "Apache 2.4 and PHP 3.0": "", "driver license fair": "", "a driving license intel": "",
        "License: Fair": "fair", '{"license": "MIT"}': "mit", "licensed as Apache-2.0": "apache-2.0", "MPL 2.0": "mpl-2.0",
    }.items():
        assert license_rules.detect(text)["labels"] == labels, text


def test_keywords_lose_no_detection():
    for rule in license_rules.RULES:
        text, before = rule.expression.pattern.decode().removeprefix("(?<![^ ])").removesuffix("(?![^ ])"), ""
        text = text.removeprefix("(?:").removesuffix(")")
        if text.endswith(")") and "under (?:the )?" in text:
            text = text[text.index("(?:gnu )?(?:") + 12:-1]
        while text != before:  # without its optional and alternative parts
            before, text = text, re.sub(r"\((?:\?:)?[^()]*\)\??", "|", text)
        assert rule.keyword.decode() in re.sub(r".\?", "|", text), rule


def test_contained_detections_are_suppressed():
    rng = random.Random(9)
    for _ in range(200):
        found = [(rng.randrange(3), s := rng.randrange(20), s + rng.randrange(1, 9), i) for i in range(12)]
        kept = license_rules.unsuppressed(found)
        for f in found:
            above = [g for g in found if g != f and g[0] >= f[0] and g[1] <= f[1] and g[2] >= f[2]
                     and (g[0] > f[0] or g[1:3] != f[1:3] or g[3] < f[3])]
            assert (f in kept) == (not above)
