"""Personal data in texts, by weak supervision.

Patterns propose spans; four labelers then vote for or against each one: its form (check digits,
number ranges), a gazetteer, the words before it, and the characters that touch it. Nothing is
labelled by hand. Expectation-maximisation estimates from the agreement of the votes how reliable
each labeler is, and a logistic classifier learns the resulting beliefs. It decides about spans
of the kinds ``name``, ``ssn`` and ``iban``; well-formed mail addresses, IP addresses, card numbers
and international phone numbers are always reported. All texts vote: only counts of the vote
patterns, of which there are at most ``7 * 3**4``, reach the driver.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import tables

ALWAYS = ("email", "ip", "card", "phone")
KINDS = (*ALWAYS, "name", "ssn", "iban")
ROUNDS = 50

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# No match can start inside a run of digits that a match does not start with.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_SSN = re.compile(r"(?<![0-9-])([0-9]{3})-([0-9]{2})-([0-9]{4})(?![0-9-])")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")

# Letters of the alphabets with capitals; accents may follow their letter as marks of their own.
_CAPITAL = "".join(c for c in map(chr, range(0x2000)) if c.isupper())
_SMALL = "".join(c for c in map(chr, range(0x2000)) if c.islower()) + "\u0300-\u036f"
_PART = rf"[{_CAPITAL}][\u0300-\u036f]*[{_SMALL}]+"
# Also Müller-Lüdenscheidt, O'Brien and McDonald.
_WORD = rf"(?:[{_CAPITAL}]['’])?{_PART}(?:-?{_PART})*"
_SURNAME = rf"(?: [{_CAPITAL}]\.)? (?:(?:de|del|der|den|du|la|las|le|los|van|von|zu) ){{0,3}}{_WORD}"
_TITLE = r"(?:Mr|Mrs|Ms|Miss|Dr|Prof|Herrn?|Frau|M\.|Mme|Mlle|Monsieur|Madame|Mademoiselle|Sra?|Srta|Señor(?:a|ita)?|Don|Doña)\.?"
# Where a name or title can begin; the patterns for names are tried only there.
_BEGIN = re.compile(rf"[{_CAPITAL}](?<!\w\w)")
_TITLED = re.compile(rf"{_TITLE}(?: {_TITLE})* {_WORD}(?:{_SURNAME}){{0,2}}(?!\w)")
# Words that introduce a person, in English, German, French and Spanish, and words that follow them but begin no name.
_INTRODUCTION = r"""name(?: is| ist|:)|named|dear|regards|sincerely|signed|(?:written|posted) by|interview with|i am|i['’]m
|ich bin|hei(?:ß|ss)en?|hei(?:ß|ss)t|namens|lieber?|gr(?:ü|ue)(?:ß|ss)en?|je suis|[ms]['’]appelle|nom(?: est|:)|nommée?|cher|chère|cordialement
|(?:me|se) llam[oa]|nombre(?: es|:)|soy|estimad[oa]|querid[oa]|saludos|atentamente""".replace("\n", "")
_NO_NAME = "Sir|Madam|Customer|Hiring|Support|Sales|Team|Editor|Valued|Damen|Kunden|Kundin|Clients?|Clientes?|The|Der|Die|Das|Le|La|Les|El|Los|Las"
_INTRODUCED = re.compile(rf"(?!(?:{_NO_NAME})(?!\w)){_WORD}(?:{_SURNAME}){{1,2}}(?!\w)")
_INTRODUCES = re.compile(rf"(?<!\w)(?:{_INTRODUCTION})[,:]?\s+\Z", re.I)

# Frequent given names of many countries, without those that are also common words or places.
GIVEN_NAMES = """James Mary Robert Patricia John Jennifer Michael Linda David Elizabeth William Barbara
Richard Susan Joseph Jessica Thomas Sarah Charles Karen Christopher Daniel Matthew Anthony Emily Laura
Donald Nancy Steven Lisa Paul Sandra Andrew Ashley Kevin Kimberly Brian Donna Edward Michelle Ronald Amanda
Timothy Melissa Jason Deborah Jeffrey Stephanie Ryan Rebecca Gary Sharon Nicholas Cynthia Eric Kathleen Barack
Hans Peter Klaus Wolfgang Ursula Monika Petra Sabine Andreas Stefan Angela Olaf Helmut Heike Jens Katrin Uwe
Jürgen Günter Jörg Thorsten Anna Martin Julia Markus Claudia
Jean Pierre Michel Philippe Marie Nathalie Isabelle Sylvie Catherine François Emmanuel Nicolas Sophie Julien
Jose Antonio Manuel Francisco Carmen Josefa Isabel Dolores Pilar José María Jesús Ángel Pedro Pablo Javier
Miguel Carlos Luis Juan Ana Lucía Marta Sofía Diego Fernando João Paulo Luiz
Giovanni Giuseppe Marco Francesca Giulia Alessandro Sven Lars Erik Ingrid Jan Pieter Katarzyna Piotr Agnieszka
Vladimir Sergei Dmitri Olga Natalia Ivan Svetlana Elena Mehmet Mustafa Ayşe Fatma Emre
Ahmed Mohammed Mohamed Muhammad Ali Hassan Omar Fatima Aisha Ibrahim Youssef Khalid
Rahul Priya Amit Sanjay Anil Sunita Rajesh Wei Ming Xiaoming Hiroshi Takashi Yuki Kenji Minh Nguyen
Kwame Chinedu Oluwaseun Amina""".split()
_NAMED = re.compile(rf"(?:{'|'.join(GIVEN_NAMES)})(?:{_SURNAME}){{1,2}}(?<=\w\w\w)(?!\w)")
_LISTED = {
    "email": re.compile(r"\.(?:com|org|net|edu|gov|de|fr|es|uk|io)$", re.I),
    "card": re.compile(r"^(?:4|5[1-5]|2[2-7]|3[47]|6)"),
    "phone": re.compile(r"^\+(?:1|7|2[07]|3[0-9]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])"),
    "name": re.compile(rf"\b(?:{'|'.join(GIVEN_NAMES)})\b"),
    "iban": re.compile(r"^(?:AT|BE|CH|DE|ES|FR|GB|IE|IT|LU|NL|PL|PT)"),
}
_BEFORE = {
    "email": re.compile(r"e-?mail|contact|write|reach|mailto", re.I),
    "ip": re.compile(r"\bip\b|address|host|server|client", re.I),
    "card": re.compile(r"card|visa|credit|payment|charge", re.I),
    "phone": re.compile(r"phone|call|tel\b|tel\.|mobile|fax|contact", re.I),
    "name": re.compile(rf"name|dear|contact|by|from|regards|{_INTRODUCTION}", re.I),
    "ssn": re.compile(r"ssn|social|security|tax", re.I),
    "iban": re.compile(r"iban|account|bank|transfer", re.I),
}
_CONTEXT = 40


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2])
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _mod97(iban: str) -> bool:
    code = iban.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def _name(text: str, start: int) -> re.Match | None:
    """The name that begins at a place, by its title, its given name or the words before it."""
    found = _TITLED.match(text, start) or _NAMED.match(text, start)
    if found is None and (full := _INTRODUCED.match(text, start)) and _INTRODUCES.search(text[max(0, start - _CONTEXT):start]):
        found = full
    return found


def proposals(text: str) -> Iterator[tuple[str, int, int, bool]]:
    """Kind, start, end and well-formedness of all spans that the patterns propose."""
    for start, end in _emails(text):
        yield "email", start, end, True
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        yield "ip", *m.span(), all(len(p) <= 3 and int(p or 0) <= 255 for p in parts)
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := _digits(m[0])) <= 19:
            yield "card", *m.span(), _luhn(digits)
    for m in _PHONE.finditer(text):
        yield "phone", *m.span(), 9 <= len(_digits(m[0])) <= 15
    taken = 0
    for at in _BEGIN.finditer(text):
        start = at.start()
        if start >= taken and (m := _name(text, start)):
            taken = m.end()
            yield "name", *m.span(), True
    for m in _SSN.finditer(text):
        yield "ssn", *m.span(), m[1] not in ("000", "666") and m[1] < "900" and m[2] != "00" and m[3] != "0000"
    for m in _IBAN.finditer(text):
        yield "iban", *m.span(), _mod97(m[0])


def votes(text: str, kind: str, start: int, end: int, formed: bool) -> tuple[int, int, int, int]:
    """What the labelers say of a span: 1 for, -1 against, 0 nothing.

    Most names are not in the short list of given names, so a missing one says nothing.
    """
    listed = _LISTED.get(kind)
    touching = text[max(0, start - 1):start] + text[end:end + 1]
    return (1 if formed else -1,
            0 if listed is None else 1 if listed.search(text[start:end]) else 0 if kind == "name" else -1,
            1 if _BEFORE[kind].search(text[max(0, start - _CONTEXT):start]) else 0,
            -1 if any(c.isalnum() or c in "_/=" for c in touching) else 1)


@dataclass
class SpanClassifier:
    """Probability that a span of a kind with given votes is personal data."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(len(KINDS) + 8))

    @staticmethod
    def features(kind: str, vote: tuple[int, ...]) -> np.ndarray:
        x = np.zeros(len(KINDS) + 8)
        x[KINDS.index(kind)] = 1
        for i, v in enumerate(vote):
            x[len(KINDS) + 2 * i + (v < 0)] = abs(v)
        return x

    def probability(self, kind: str, vote: tuple[int, ...]) -> float:
        return float(1 / (1 + np.exp(-self.features(kind, vote) @ self.weights)))


def reliabilities(patterns: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote patterns.

    Returns each pattern's probability to be personal data, and a table of the probability of
    each vote (-1, 0, 1) by truth and labeler. It starts from labelers that are mostly right.
    """
    chance = np.tile(np.array([[0.5, 0.3, 0.2], [0.15, 0.3, 0.55]])[:, None, :], (1, patterns.shape[1], 1))
    share = 0.5
    columns = np.arange(patterns.shape[1])
    belief = np.full(len(patterns), 0.5)
    for _ in range(ROUNDS):
        odds = [np.log(p) + np.log(chance[truth, columns, patterns + 1]).sum(axis=1) for truth, p in ((0, 1 - share), (1, share))]
        belief = 1 / (1 + np.exp(np.clip(odds[0] - odds[1], -50, 50)))
        share = float(np.clip((belief * counts).sum() / counts.sum(), 0.05, 0.95))
        for truth, weight in ((0, (1 - belief) * counts), (1, belief * counts)):
            for v in range(3):
                # Prior votes keep an unused labeler near its start.
                prior = 5 * (0.5, 0.3, 0.2)[v if truth == 0 else 2 - v]
                chance[truth, :, v] = ((patterns + 1 == v) * weight[:, None]).sum(axis=0) + prior
            chance[truth] /= chance[truth].sum(axis=1, keepdims=True)
    return belief, chance


def train(found: Counter) -> SpanClassifier:
    """Fit the classifier to counts of ``(kind, votes)``; without any it knows nothing (0.5)."""
    if not found:
        return SpanClassifier()
    keys = sorted(found)
    counts = np.array([found[k] for k in keys], float)
    belief, _ = reliabilities(np.array([v for _, v in keys]), counts)
    x = np.array([SpanClassifier.features(*k) for k in keys])
    weights, share = np.zeros(x.shape[1]), np.sqrt(counts) / np.sqrt(counts).sum()
    for _ in range(2000):
        weights += 2.0 * (x.T @ (share * (belief - 1 / (1 + np.exp(-x @ weights)))) - 1e-4 * weights)
    return SpanClassifier(weights)


def learn(docs: DataFrame) -> SpanClassifier:
    """Count the vote patterns of all texts and train on them."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        for batch in rows:
            for text in batch.column(0):
                if text := text.as_py():
                    found.update((p[0], votes(text, *p)) for p in proposals(text))
        yield pa.RecordBatch.from_pydict({"kind": pa.array([k for k, _ in found], pa.string()),
                                          "votes": pa.array([v for _, v in found], pa.list_(pa.int32())),
                                          "n": pa.array(list(found.values()), pa.int64())})

    patterns = docs.select("text").mapInArrow(batches, "kind string, votes array<int>, n long")
    return train(Counter({(r.kind, tuple(r.votes)): r.n for r in patterns.groupBy("kind", "votes").agg(F.sum("n").alias("n")).collect()}))


def find(text: str | None, model: SpanClassifier) -> list[tuple[str, int, int]]:
    """Kind, start and end (code points, end exclusive) of the personal data in a text."""
    out = []
    for kind, start, end, formed in proposals(text or ""):
        if formed and (kind in ALWAYS or model.probability(kind, votes(text, kind, start, end, formed)) > 0.5):
            out.append((kind, start, end))
    return out


def spans(spark: SparkSession, model: SpanClassifier, text: Column | str = "text") -> Column:
    """Spans of a text column as an array of ``kind``, ``start``, ``end``; empty for null texts."""
    shared = spark.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    @F.arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def column(texts: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(("kind", "start", "end"), s)) for s in find(t.as_py(), shared.value)] for t in texts], kind)

    return column(text)


def redact(text: str | None, model: SpanClassifier) -> str | None:
    """The text with its personal data replaced by names of the kinds, such as ``[EMAIL]``."""
    if not text:
        return text
    out, done = [], 0
    for kind, start, end in sorted(find(text, model), key=lambda s: (s[1], -s[2])):
        if start >= done:
            out += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join(out) + text[done:]


def _of_kind(found: str, kind: str) -> Column:
    return F.filter(found, lambda s: s.kind == kind)


def _listing(found: str, kinds: tuple[str, ...]) -> Column:
    parts = [F.transform(_of_kind(found, k), lambda s: F.concat_ws(":", s.kind, s.start, s.end)) for k in kinds]
    return F.array_join(F.concat(*parts), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts, a digest of the well-formed spans, and all spans."""
    docs = tables.read(spark, folder, "documents", "doc_id", "text")
    found = docs.select("doc_id", spans(spark, learn(docs)).alias("found"))
    counts = [F.size(_of_kind("found", k)).cast("long").alias(f"n_{k}") for k in ALWAYS]
    return found.select("doc_id", *counts, F.sha2(_listing("found", ALWAYS), 256).alias("base_sha256"),
                        _listing("found", KINDS).alias("spans"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with personal data replaced in ``text``; ``n_chars`` follows the new text."""
    shared = spark.sparkContext.broadcast(learn(docs))

    @F.arrow_udf("string")
    def redacted(texts: pa.Array) -> pa.Array:
        return pa.array([redact(t.as_py(), shared.value) for t in texts], pa.string())

    new = docs.withColumn("text", redacted("text"))
    if "n_chars" in docs.columns:
        new = new.withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), F.length("text")).cast(docs.schema["n_chars"].dataType))
    return new
