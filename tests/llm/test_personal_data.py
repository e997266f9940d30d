import random
import re
from collections import Counter

import numpy as np

from tests.llm.helpers import documents
from tripflow.llm import personal_data as personal

# The texts, numbers and names in this file are made up for the tests.


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    out = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    for kind, pattern, least, most in (("card", r"[0-9]([\x20-]?[0-9])+", 13, 19), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 9, 15)):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if least <= len(digits) <= most and (kind == "phone" or luhn(digits)):
                out.append((kind, *m.span()))
    return out


def test_wellformed_spans_match_plain_patterns():
    rng = random.Random(10)
    parts = ["a", "é", "@", "@b.c", ".", "..", "-", " ", "+", "+49", "(0)", "1.2.3.4", "255", "256", "4111 1111 1111 1111", "4521940886194967", "7", "12"]
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(25)))
        assert [s for s in personal.find(text, personal.SpanClassifier()) if s[0] in personal.ALWAYS] == plain_spans(text), text


def test_long_runs_take_linear_time():
    for unit in ("a", "1", "1.", "@", "a@", "+1 ", "A"):
        personal.find(unit * 300_000, personal.SpanClassifier())


def test_votes_reveal_reliable_labelers():
    rng, found = np.random.default_rng(11), Counter()
    for _ in range(4000):
        truth = rng.random() < 0.6
        found[tuple(int(v if rng.random() < right else -v) for v, right in zip([1 if truth else -1] * 4, (0.95, 0.9, 0.9, 0.55)))] += 1
    patterns = np.array(sorted(found))
    belief, chance = personal.reliabilities(patterns, np.array([found[tuple(p)] for p in patterns], float))
    assert chance[1, 0, 2] > 0.9 and chance[1, 3, 2] < 0.65
    assert belief[(patterns == 1).all(axis=1)][0] > 0.95 and belief[(patterns == -1).all(axis=1)][0] < 0.05


def test_documents_are_redacted(spark):
    rows = [(1, "Write to ann.lee@example.org or call +1 202 555 0147."), (2, None), (3, ""), (4, "Nothing here, only 12 words."),
            (1, "My name is Maria Lopez, IBAN: DE89 3704 0044 0532 0130 00")] + [(i, f"Dear Mr. Peter Huber, contact Dr. Anna Berg {i}") for i in range(9, 40)]
    docs = documents(spark, rows, spans="clash")
    got = personal.redact_personal_data(spark, docs, "").collect()
    assert got[0].text == "Write to [EMAIL] or call [PHONE]." and got[0].n_chars == len(got[0].text)
    assert [r.text for r in got[1:4]] == [t for _, t in rows[1:4]]
    assert "DE89" not in got[4].text and docs.columns == list(got[0].asDict())
    assert personal.redact_personal_data(spark, docs.limit(0), "").count() == 0


def test_names_of_all_languages_are_redacted(spark):
    texts = {"Gestern kam Hans Müller an.": "Gestern kam [NAME] an.", "Ask Dr. Jürgen Müller.": "Ask [NAME].",
             "Hier, Pierre Lefèvre est parti.": "Hier, [NAME] est parti.", "Frau Prof. Özlem Yıldız-Groß lehrt hier.": "[NAME] lehrt hier.",
             "Le rapport de Mme Élodie Gauthier est ici.": "Le rapport de [NAME] est ici.", "Habla la Sra. Núñez hoy.": "Habla la [NAME] hoy.",
             "Mein Name ist Thorsten Jäger.": "Mein Name ist [NAME].", "Je m'appelle Océane Lefèvre, bonjour.": "Je m'appelle [NAME], bonjour.",
             "Me llamo Íñigo de la Peña García.": "Me llamo [NAME].", "Kind regards,\nSiobhán O'Brien": "Kind regards,\n[NAME]",
             "Angela Merkel and Barack Obama met.": "[NAME] and [NAME] met.", "Please contact Ahmed Hassan today.": "Please contact [NAME] today.",
             "Priya Sharma, Wei Zhang und Ayşe Yılmaz kamen.": "[NAME], [NAME] und [NAME] kamen.",
             "Dear Customer Service, the New York office is closed.": "Dear Customer Service, the New York office is closed.",
             "Das Buch heißt Der Prozess.": "Das Buch heißt Der Prozess.",
             "Der Deutsche Bundestag tagt in Berlin Mitte.": "Der Deutsche Bundestag tagt in Berlin Mitte."}
    docs = documents(spark, list(enumerate(texts)))
    assert [r.text for r in personal.redact_personal_data(spark, docs, "").orderBy("doc_id").collect()] == list(texts.values())


def test_names_are_found_among_other_kinds():
    texts = [f"Host {i % 250}.7.7.{i % 300}, card 4111 1111 1111 {1000 + i}, mail a{i}@example.org" for i in range(600)]
    model = personal.train(Counter((p[0], personal.votes(t, *p)) for t in texts for p in personal.proposals(t)))
    for text in ("Dr. Jürgen Müller", "Hans Müller", "Mein Name ist Thorsten Jäger", "Mme Gauthier"):
        assert [s[0] for s in personal.find(text, model)] == ["name"], text
