"""License detection by ordered signature rules.

A text becomes a line of lower-case words. Keywords decide which of the rules run at all. Rules
have priorities: notices and tags that grant a license come before mere names. A detection that
lies inside another one of the same or a higher priority is suppressed, so "lesser general
public license version 3" does not also count as the general one. Three base phrases are always
reported, whatever surrounds them.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import tables
from tripflow.llm.license_signatures import LICENSES, NOTICES

BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
# Names of products as well as of licenses: with a version alone they may mean either.
_PRODUCTS = frozenset("aladdin apache artistic bittorrent bzip2 elastic frameworx php python ruby zope".split())
_NEAR = 60
_LICENSE_WORD = re.compile(rb"(?<![^ ])(?:un)?licen[cs]\w*(?![^ ])")
_LICENSE_FIELD = re.compile(r"licen[cs]e[\"'\]]?\s*[:=]", re.I)

_WORDS = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


@dataclass(frozen=True)
class Rule:
    """An expression over the words of a text, run only where ``keyword`` occurs."""

    label: str
    keyword: bytes
    expression: re.Pattern
    priority: int
    score: float
    # "field": only where the text has a license field; "near": only near a word about licenses.
    needs: str = ""

    def holds(self, match: re.Match, text: str) -> bool:
        if self.needs == "field":
            return _LICENSE_FIELD.search(text) is not None
        return not self.needs or _LICENSE_WORD.search(match.string[max(0, match.start() - _NEAR):match.end() + _NEAR]) is not None


def _rule(label: str, keyword: str, expression: str, priority: int, score: float, needs: str = "") -> Rule:
    return Rule(label, keyword.encode(), re.compile(f"(?<![^ ])(?:{expression})(?![^ ])".encode()), priority, score, needs)


def _rules() -> list[Rule]:
    grant = r"(?:licen[cs]ed|released|distributed|available|published) under (?:the )?(?:terms of )?(?:the )?(?:gnu )?"
    out = [_rule(label, word, text, 3, 1.0) for label, word, text in NOTICES]
    for label, word, name, tag in LICENSES:
        out.append(_rule(label, word, f"{grant}(?:{name})", 3, 1.0))
        out.append(_rule(label, "spdx", rf"spdx license identifier (?:{tag.removeprefix('license ')})", 3, 1.0))
        out.append(_rule(label, word, name, 2, 0.8))
        needs = "field" if tag.startswith("license ") else "near" if tag.split(" ")[0] in _PRODUCTS else ""
        out.append(_rule(label, re.search("[a-z0-9]{2,}", tag)[0], tag, 1, 0.6, needs))
    return out


RULES = _rules()
_BY_KEYWORD: dict[bytes, list[Rule]] = {}
for _r in RULES:
    _BY_KEYWORD.setdefault(_r.keyword, []).append(_r)


def unsuppressed(found: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
    """The detections ``(priority, start, end, rule)`` that lie in no other of at least their priority.

    Of equal intervals of one priority the first rule stays.
    """
    kept, starts, reach = [], [], []
    for priority in sorted({f[0] for f in found}, reverse=True):
        end_so_far = -1
        for f in sorted((f for f in found if f[0] == priority), key=lambda f: (f[1], -f[2], f[3])):
            above = bisect_right(starts, f[1]) - 1
            if f[2] > end_so_far and (above < 0 or reach[above] < f[2]):
                kept.append(f)
            end_so_far = max(end_so_far, f[2])
        spans = sorted((f[1], f[2]) for f in kept)
        starts, reach = [s for s, _ in spans], []
        for _, end in spans:
            reach.append(max(end, reach[-1] if reach else end))
    return kept


def detect(text: str | None) -> dict:
    """Licenses of one text; a null or empty text has no words and no detections."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_WORDS).split()
    line = b" ".join(words)
    base, labels, score, first, last, count = set(), set(), 0.0, None, None, 0
    padded = None
    for phrase, label in BASE_PHRASES.items():
        needle = phrase.encode()
        if needle in line:
            padded = padded or b" " + line + b" "
            at = padded.find(b" " + needle + b" ")
            while at >= 0:
                word = padded.count(b" ", 0, at)
                first = word if first is None else min(first, word)
                last = word if last is None else max(last, word)
                count, score = count + 1, max(score, 0.6)
                base.add(label)
                at = padded.find(b" " + needle + b" ", at + 1)
    found = []
    for keyword, rules in _BY_KEYWORD.items():
        if keyword in line:
            for number, rule in enumerate(rules):
                found += [(rule.priority, *m.span(), rule.label, rule.score, number) for m in rule.expression.finditer(line) if rule.holds(m, text)]
    for *_, (label, sure, _) in unsuppressed([(p, s, e, (label, sure, n)) for p, s, e, label, sure, n in found]):
        labels.add(label)
        score = max(score, sure)
    return {"n_words": len(words), "n_base": count, "first_word": first, "last_word": last,
            "base_labels": ",".join(sorted(base)), "labels": ",".join(sorted(base | labels)), "score": score}


_SCHEMA = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


def licenses(text: Column | str = "text") -> Column:
    """Detections of a text column as a struct."""
    kind = pa.struct([("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
                      ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64())])

    @F.arrow_udf(_SCHEMA)
    def column(texts: pa.Array) -> pa.Array:
        return pa.array([detect(t.as_py()) for t in texts], kind)

    return column(text)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and labels of every document."""
    docs = tables.read(spark, folder, "documents", "doc_id", "text")
    return docs.select("doc_id", licenses().alias("found")).select("doc_id", "found.*")
