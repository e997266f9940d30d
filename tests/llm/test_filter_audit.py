import random
from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F

from tripflow.llm import filter_audit


def fails(doc, text, texts):
    text = text or ""
    words = text.translate(str.maketrans("\t\n\v\f\r", "     ")).split(" ")
    words = [w for w in words if w]
    return {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text),
        "D": any(c in "#$%&*|" for c in text),
        "E": doc is not None and any(i is not None and i < doc and (t or "") == text for i, t in texts),
    }


def expected(rows, labels):
    texts = [(d, t) for d, t, _ in rows]
    found = [(lang or "", {f for f, bad in fails(d, t, texts).items() if bad}, labels.get(d, (0, 0))) for d, t, lang in rows]
    out, shapley = [], Counter()
    for part in {p for p, _, _ in found}:
        for order in map("".join, permutations("ABCDE")):
            left = [(bad, label) for p, bad, label in found if p == part]
            for step, own in enumerate(order, 1):
                gone = [x for x in left if own in x[0]]
                left = [x for x in left if own not in x[0]]
                all_fails = [bad for p, bad, _ in found if p == part and own in bad]
                shapley[part, own] += len(gone)
                out.append((part, order, step, len(left), len(gone), len(all_fails) - len(gone), sum(b == {own} for b in all_fails),
                            sum(x[1][0] == 1 for x in gone), sum(x[1][1] == 1 for x in gone)))
    return {(*row, shapley[row[0], row[1][row[2] - 1]]) for row in out}


def test_every_order_matches_plain_filtering(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)] + ["BIG", "LOUD", "été", "a b", "x#", "|"]
    texts = [rng.choice(" \n\t").join(rng.choices(vocabulary[:rng.choice((60, 406))], k=rng.choice((5, 99, 100, 130)))) for _ in range(60)]
    texts += [None, "", " ", "ÀÉ", "ABC", "word " * 30000]
    rows = [(i * 3, rng.choice(texts), rng.choice(("en", "de", None))) for i in range(150)]
    rows += [(None, texts[0], "en"), (0, rows[0][1], rows[0][2]), (900, texts[0], "")]
    labels = {i * 3: (rng.randint(0, 1), rng.randint(0, 1)) for i in range(0, 150, 2)}
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumns({"part": F.lit(1), "good": F.lit("x")})
    marks = spark.createDataFrame([(i, *m) for i, m in labels.items()] + [(None, 1, None)], "doc_id long, quality int, toxic int")
    got = filter_audit.audit(filter_audit.document_failures(docs, marks)).collect()
    assert len(got) == 3 * 600 and set(map(tuple, got)) == expected(rows, labels)
    assert filter_audit.audit(filter_audit.document_failures(docs.limit(0), marks)).count() == 0


def test_merge_of_lists():
    rng = random.Random(1)
    for _ in range(200):
        lists = [sorted(rng.sample(range(300), rng.choice((0, 1, 5, 200, 300)))) for _ in range(4)]
        want = Counter(sum(1 << k for k, ids in enumerate(map(set, lists)) if i in ids) for i in set().union(*lists))
        assert filter_audit.merge_lists(lists) == want
