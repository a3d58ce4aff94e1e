"""Spelling variants against comparing all words.  All texts are made up for these tests."""

import random
import re
from collections import Counter

from tickstream.llm.spelling import spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    at = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def by_comparing_all(texts):
    words = Counter()
    for text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            words["".join(c.lower() if c.isascii() else c for c in run)] += 1
    words = {w: n for w, n in words.items() if len(w) >= 6 and n >= 5}
    forms, near = {}, {}
    for w, n in words.items():
        near[w] = [v for v in words if one_edit(w, v)]
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        forms[w] = best if best and words[best] >= 5 * n else None
    found = []
    for w, n in words.items():
        root = w
        while forms[root]:
            root = forms[root]
        found.append((w, forms[w], root, n, len(near[w]), words.get(forms[w])))
    return sorted(found, key=str)


def test_variants_equal_those_found_by_comparing_all(spark):
    draw = random.Random(4)
    texts = [None, "", "× 中文 12", "hashed-中hashed"]
    for _ in range(60):
        word = "".join(draw.choices("abé", k=draw.randint(5, 9)))
        for size in (400, 70, 12, 5):  # chains of ever rarer variants
            texts.append(f"{word.capitalize()} , " * size)
            at = draw.randrange(len(word))
            word = draw.choice([word[:at] + word[at + 1 :], word[:at] + draw.choice("abcé") + word[at:], word[:at] + "c" + word[at + 1 :]])
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    found = [tuple(r) for r in spelling_variants(docs).collect()]
    expected = by_comparing_all(texts)
    assert sorted(found, key=str) == expected
    assert any(form and root != form for _, form, root, *_ in expected)


def test_no_texts_have_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).collect() == []
