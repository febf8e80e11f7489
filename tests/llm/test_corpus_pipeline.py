"""Stages of the corpus pipeline on small made-up tables."""

import os
import random
from collections import Counter

from tokenizers import Tokenizer

import corpus_pipeline
from feedscope.llm.packing import TOKENIZER_FILE


def test_unlabelled_texts_stay(spark):
    rows = [(1, "some words", None), (2, "123 ...", None), (3, None, None), (4, "Ça va", None), (None, "without id", "fr")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    assert sorted(map(tuple, got), key=str) == sorted([rows[0], rows[3], rows[4]], key=str)


def test_texts_that_share_an_id_are_told_apart(spark):
    copied, other, third = (" ".join(f"{w}{i}" for i in range(40)) for w in "abc")
    rows = [(1, copied), (2, copied + " end"), (2, other), (3, third), (3, third), (None, copied)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert len(got) == 4 and {(2, other), (3, third), (None, copied)} < set(got)
    plain = spark.createDataFrame([rows[1], rows[0], rows[3]], docs.schema)
    assert {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, plain, "").collect()} == {1, 3}


SCHEMA = "doc_id long, text string, lang string, source string"


def test_secrets_are_hidden_and_all_documents_stay(spark):
    # The credential is invented for the test.
    rows = [(1, "password = hunter2hunter2 ok", "en", "a"), (2, "plain words", None, "a"), (3, None, None, None), (None, "", "en", "b"), (2, "plain words", None, "a")]
    got = corpus_pipeline.hide_secrets(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert got.columns == ["doc_id", "text", "lang", "source"]
    got = sorted(map(tuple, got.collect()), key=str)
    assert "hunter2" not in str(got)
    assert [r for r in got if r[0] != 1] == sorted(rows[1:], key=str)


def test_mixture_repeats_rows_to_meet_weights(spark):
    rows = [(i, f"{i} " + "w " * 9, None, "ab"[i % 2]) for i in range(200)] + [(500, None, None, "a"), (501, "", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = [tuple(r) for r in corpus_pipeline.mix_to_weights(spark, docs, "").collect()]
    assert set(mixed) <= set(rows)
    times = Counter(r for r in mixed if r[1])
    words = Counter()
    for row, n in times.items():
        assert n <= 3
        words[row[3]] += 10 * n
    # 2000 words shared 5 to 2
    assert abs(words["a"] - 2000 * 5 / 7) <= 20 and abs(words["b"] - 2000 * 2 / 7) <= 20
    assert corpus_pipeline.mix_to_weights(spark, docs.where("false"), "").count() == 0


def test_all_stages(spark, scratch_dir):
    rng = random.Random(6)
    texts = [" ".join(rng.choices([f"word{i}" for i in range(500)], k=200)) for _ in range(12)]
    # The credential is invented for the test.
    texts += [texts[0] + " end", texts[1], "api_key: abcdef0123456789 " + texts[2][:300], "12345", None]
    rows = [(i, t, None, "a") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch_dir}/documents.parquet")
    pieces = corpus_pipeline.run(spark, scratch_dir).collect()
    # Near and exact copies, texts without letters and null texts are gone; one source takes each of the others once.
    assert {r.doc_id for r in pieces} == {*range(12), 14}
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    lengths = Counter()
    for r in pieces:
        lengths[r.doc_id] += r.length
    assert all(lengths[i] == len(tokenizer.encode(texts[i], add_special_tokens=False).ids) + 1 for i in range(12))
    filled = {}
    for r in pieces:
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in filled.values():
        ends = [0] + [a + n for a, n in sorted(parts)]
        assert [a for a, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 4096
