"""Near-duplicates, embeddings and secrets against brute force, on small made-up rows."""

import hashlib
import random
import re

import numpy as np

from feedscope.llm import embeddings, minhash, secrets

WORD = re.compile("[^\x20\x09-\x0D]+")


def _components(items, linked):
    """Smallest reachable item of each, by comparing all pairs."""
    low = {i: i for i in items}
    changed = True
    while changed:
        changed = False
        for a in items:
            for b in items:
                if low[a] < low[b] and linked(a, b):
                    low[b], changed = low[a], True
    return low


def _documents(rng):
    """Made-up texts: a large family of edited copies, exact copies, and unrelated ones."""
    words = [f"w{i}" for i in range(400)]
    base = [rng.choice(words) for _ in range(120)]
    texts = []
    for _ in range(90):
        t = list(base)
        for _ in range(rng.randrange(16)):
            t[rng.randrange(len(t))] = rng.choice(words)
        texts.append(" ".join(t))
    texts += [texts[0]] * 5 + [texts[1].upper()]
    texts += [" ".join(rng.choice(words) for _ in range(rng.randrange(1, 60))) for _ in range(40)]
    return [*texts, "one", "One", "", None, " \t\n"]


def test_near_duplicates_match_brute_force(spark):
    docs = dict(enumerate(_documents(random.Random(4))))
    sets = {}
    for i, text in docs.items():
        w = WORD.findall((text or "").lower())
        sets[i] = set(zip(w, w[1:])) if len(w) > 1 else {tuple(w)} if w else set()
    want = _components(list(docs), lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]))
    df = spark.createDataFrame([(i, t, "x") for i, t in docs.items()], "doc_id long, text string, rep string")
    got = {r.doc_id: r for r in minhash.near_duplicates(df, shingle_words=2).collect()}
    assert {i: r.component_id for i, r in got.items()} == want
    assert all(r.n_shingles == len(sets[i]) and r.kept == (r.component_id == i) for i, r in got.items())


def test_near_copies_that_meet_another_component_once_are_linked(spark):
    docs = spark.createDataFrame([(1, "x y z"), (2, "a b c d"), (3, "a b c d")], "doc_id long, text string")
    placed = spark.createDataFrame([(7, i, 1, i) for i in (1, 2, 3)], "key long, rep long, lead long, component long")
    links = minhash._links_between_components(placed, docs, 2, 80).collect()
    assert {frozenset(r) for r in links} == {frozenset((2, 3))}


def test_near_duplicates_of_odd_tables(spark):
    schema = "doc_id long, text string"
    assert minhash.near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, "a b"), (1, "a b"), (None, "a b"), (2, "a b")]
    got = sorted(map(tuple, minhash.near_duplicates(spark.createDataFrame(rows, schema)).collect()), key=str)
    assert got == [(1, 1, 1, True), (1, 1, 1, True), (2, 1, 1, False), (None, 1, None, True)]


def test_embedding_links_match_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    x = np.vstack([centres[rng.integers(12, size=150)] + rng.normal(scale=0.05, size=(150, 16)), rng.normal(size=(50, 16))])
    x[7] = x[3]
    rows = [(i, [float(v) for v in r]) for i, r in enumerate(x)]
    odd = [(200, None), (201, []), (202, [0.0] * 16), (203, [float("nan")] * 16), (204, [None] * 16), (205, [1.0])]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.95) & ~np.eye(len(x), dtype=bool)
    got = {r.vec_id: r for r in embeddings.near_duplicate_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    found = sum(got[i].n_links for i in range(200))
    assert 0.97 * near.sum() <= found <= near.sum() and all(got[i].n_links <= near[i].sum() for i in range(200))
    want = _components(list(range(200)), lambda a, b: near[a, b])
    assert {i: got[i].component_id for i in range(200)} == want
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i, _ in odd)


# Invented credentials for the test; none is real.
SECRET_TEXTS = [
    None, "", "é😀 Password : 'abc123456' AKIA" + "Z9" * 9 + " x" + "a1" * 13, "secret=token:abcdefgh token=short",
    "api_key=\"ABCDEF\" APIKEY = qwertyuiop\ntoken=" + "0f" * 20, ("f0" * 14 + " ") * 700, "AKIAAKIA" + "B" * 15,
    "-----BEGIN RSA PRIVATE KEY-----",
]


def test_secrets_match_plain_regular_expressions(spark):
    patterns = (("assign", r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
                 lambda m: len(m[2]) >= 6), ("access", "AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
                ("hex", "[0-9a-f]+", lambda m: len(m[0]) >= 24))
    df = spark.createDataFrame(list(enumerate(SECRET_TEXTS)), "doc_id long, text string")
    for r in secrets.secret_report(df).collect():
        spans = [(m.start(), n, kind, m.end()) for n, (kind, p, ok) in enumerate(patterns)
                 for m in re.finditer(p, SECRET_TEXTS[r.doc_id] or "") if ok(m)]
        listed = ",".join(f"{k}:{a}:{b}" for a, _, k, b in sorted(spans))
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(s[1] == n for s in spans) for n in range(3)]
    assert secrets.secret_report(df).where("doc_id = 7").first().spans == "private_key:0:31"
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(df).collect()}
    assert masked[0] is None and "abc123456" not in masked[2] and "AKIA" not in masked[2] and masked[2].startswith("é😀")


def test_no_part_of_a_private_key_is_left(spark):
    # Made-up keys: random base64, in the forms that keys are found in.
    rng = random.Random(8)
    body = ["".join(rng.choices("ABCXYZabcxyz0189+/", k=n)) for n in (64, 64, 64, 22)]
    body[1] = "0f" * 16 + body[1][32:]  # fits another rule too
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    sealed = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,00FF00FF00FF00FF", ""]
    keys = [form for lines in ([begin, *body], [begin, *sealed, *body]) for tail in ([end], [])
            for form in ("\n".join(lines + tail), "\r\n".join(lines + tail), "\n  > ".join(lines + tail), "\\n".join(lines + tail))]
    texts = [f"before\nsecret: {key}\nall of this stays\n" for key in keys]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in secrets.mask_secrets(df).collect():
        assert r.text == "before\nsecret: [secret]\nall of this stays\n"
    for r in secrets.secret_report(df).collect():
        assert f"private_key:15:{15 + len(keys[r.doc_id])}" in r.spans.split(",")
    two = f"{begin}\n{body[0]}\nwords between\n{begin}\n{body[0]}\n{end} and after"
    assert secrets.mask_secrets(spark.createDataFrame([(1, two)], df.schema)).first().text == (
        "[secret]\nwords between\n[secret] and after")
    long = f"{begin}\n" + "a-b " * 200_000
    assert secrets.mask_secrets(spark.createDataFrame([(1, long)], df.schema)).first().text.startswith("[secret]\na-b ")


def test_trigram_queries():
    assert secrets.trigram_query("AKIA[A-Z0-9]{16,}") == [[frozenset({"aki", "kia"})]]
    assert secrets.trigram_query("[0-9a-f]{24,}") == []
    assert secrets.trigram_query("(?:cat|dog)[0-9]+") == [[frozenset({"cat"}), frozenset({"dog"})]]
