from collections import Counter

import numpy as np

from cumulus.llm.spelling import group_variants, word_occurrences


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def by_hand(words, shortest, least, times):
    n = {w: c for w, c in Counter(words).items() if w is not None and len(w) >= shortest and c >= least}
    near = {w: sorted((-n[v], v) for v in n if one_edit_apart(w, v)) for w in n}
    form = {w: near[w][0][1] if near[w] and -near[w][0][0] >= times * n[w] else None for w in n}

    def root(w):
        return root(form[w]) if form[w] else w
    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def test_equals_every_pair_of_words(spark):
    random = np.random.default_rng(8)
    words = ["".join(random.choice(list("abé"), random.integers(2, 9))) for _ in range(1200)]
    words += ["letters"] * 300 + ["leters"] * 25 + ["leterz"] * 2 + ["aaaaaaaa"] * 40 + ["aaaaaaa"] * 3 + [None, ""] + ["z" * 300] * 3 + ["z" * 299] * 2
    df = spark.createDataFrame([(w, 1) for w in words], "word string, n int").repartition(4)
    for shortest, least, times in ((2, 2, 10), (5, 1, 3)):
        got = {tuple(r) for r in group_variants(df, shortest=shortest, least_count=least, times=times).collect()}
        assert got == by_hand(words, shortest, least, times)


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Été Abc-d9e"), (2, None), (3, "")], "doc_id long, text string")
    assert [tuple(r) for r in word_occurrences(docs, "doc_id", "text").collect()] == [(1, "Été"), (1, "abc"), (1, "d"), (1, "e")]
    assert [tuple(r) for r in word_occurrences(docs, "doc_id", "text", 2).collect()] == [(1, "Été"), (1, "abc")]
    assert group_variants(word_occurrences(docs.limit(0), "doc_id", "text")).collect() == []
