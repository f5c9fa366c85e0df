"""Spelling variants against brute force over all pairs of words."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from loam.llm import spelling


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    start = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    return a[start + (len(a) >= len(b)):] == b[start + (len(b) >= len(a)):]


def test_pivots_are_the_lightest_disjoint_pairs():
    rng = np.random.default_rng(2)
    for _ in range(300):
        places = sorted(rng.choice(12, size=rng.integers(3, 7), replace=False).tolist())
        pairs = [(p, int(rng.integers(1, 9))) for p in places]
        found = dict(pairs)
        want = min(a[1] + b[1] for a, b in combinations(pairs, 2) if b[0] - a[0] >= 2)
        one, two = spelling.disjoint_pivots(pairs)
        assert two - one >= 2 and found[one] + found[two] == want


@pytest.mark.parametrize("letters", ["ab", "abcdé漢"])
def test_groups_of_random_words(spark, letters):
    # few letters, so that words repeat their pairs and have many near words
    rng = np.random.default_rng(len(letters))
    words = Counter()
    for _ in range(500):
        word = "".join(rng.choice(list(letters), size=rng.integers(3, 10)))
        words[word] += int(rng.choice([1, 2, 4, 5, 6, 30, 200]))
    words |= {"colour": 900, "color": 100, "colours": 150, "colourss": 20, "colourxss": 5}
    words |= {"stoneworker"[:11 - i]: 3125 // 5**i for i in range(5)}
    rows = [(w, i) for w, n in words.items() for i in range(n)] + [(None, 1)]
    found = spelling.group_variants(spark.createDataFrame(rows, "word string, n int").repartition(3)).collect()
    kept = {w: n for w, n in words.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in kept if one_edit(w, v)] for w in kept}
    best = {w: min(near[w], key=lambda v: (-kept[v], v), default=None) for w in kept}
    form = {w: v if v and kept[v] >= 5 * kept[w] else None for w, v in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word
    assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in found} == {
        w: (kept[w], len(near[w]), form[w], kept.get(form[w]), root(w)) for w in kept}
    assert len(found) == len(kept)


def test_words_of_documents(spark):
    docs = spark.createDataFrame([(1, "ÉCOLE école x-Ray\n× 漢Word"), (2, None), (3, ""), (None, "A a")], "doc_id long, text string")
    found = [(r.doc_id, r.word) for r in spelling.document_words(docs).collect()]
    assert found == [(1, "École"), (1, "école"), (1, "x"), (1, "ray"), (1, "×"), (1, "word"),
                     (None, "a"), (None, "a")]
    assert spelling.group_variants(spelling.document_words(docs)).count() == 0
