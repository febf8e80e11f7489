"""Phrases against a brute-force count, on made-up texts with odd rows."""

import random
import re
from collections import Counter

import pytest

from feedscope.llm import phrases

ODD = [(None, "en"), ("", "en"), (" \t. ,;\n", None), ("Das ist gut, das ist gut", None), ("a " * 3000, "en"), ("x", "xx"),
       ("New York. New York, new\tyork! \x0b new york city \x1f", "en")]


def _texts():
    rng = random.Random(3)
    names = ["New York City", "los angeles", "for the first time", "the first", "Été chaud", "a b a b"]
    out = list(ODD)
    for i in range(300):
        words = [rng.choice(names) if rng.random() < 0.3 else rng.choice("abcdefgh") * rng.randint(1, 2) for _ in range(40)]
        out.append(("".join(w + rng.choice([" ", " ", "  ", "\t", ", ", "\n", ": "]) for w in words), rng.choice(["en", "fr", None])))
    return out


def brute_force(texts, least, top):
    counts = {}
    for text, lang in texts:
        own = counts.setdefault(lang or "und", Counter())
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", low):
            words = re.findall("[^ \t]+", piece)
            own[()] += len(words)
            own.update(tuple(words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        good = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {q[i:i + n] for q, b in good.items() for n in range(2, len(q)) for i in range(len(q) - n + 1) if 100 * b >= 80 * f[q[i:i + n]]}
        rows = []
        for p, a in good.items():
            if p not in covered:
                score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, n + 1, p.decode(), -a, left, right, f[()], -s) for n, (s, a, p, left, right) in enumerate(sorted(rows)[:top])]
    return sorted(out)


@pytest.mark.parametrize("limits", [{}, {"MOST_KNOWN": 0}, {"MOST_PAIRS": 0, "MOST_TOGETHER": 50}])
def test_equals_brute_force(spark, limits, monkeypatch):
    for name, value in limits.items():
        monkeypatch.setattr(phrases, name, value)
    texts = _texts()
    df = spark.createDataFrame([(t, lang, 1, "p") for t, lang in texts], "text string, lang string, n int, phrase string").repartition(3)
    for least, top in ((5, 2000), (12, 7)):
        got = sorted(map(tuple, phrases.mine_phrases(df, least, top).collect()))
        assert len(got) > 20 and got == brute_force(texts, least, top)
    assert phrases.mine_phrases(df.where("false")).count() == 0
