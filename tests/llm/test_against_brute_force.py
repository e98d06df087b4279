"""Operators against plain Python over a whole small documents table that holds nulls and copies."""

import hashlib
import os
import re
import zlib
from itertools import combinations

import numpy as np
import pytest

from vidpulse.llm import decontamination, language, mixing, neighbours, repeats, secrets, similarity, tokens, toxicity

BLANK = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def docs(spark, odd):
    return {row["doc_id"]: row["text"] for row in spark.read.parquet(f"{odd}/documents.parquet").collect()}


def by_id(df):
    rows = {row[0]: tuple(row)[1:] for row in df.collect()}
    return rows


def test_benchmark_passages(spark, odd, docs):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for row in spark.read.parquet(f"{odd}/benchmark.parquet").collect():
        words = word.findall(lower(row["text"]))
        n = min(10, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            windows.setdefault(tuple(words[i:i + n]), set()).add(row["item_id"])
    expected = {}
    for doc_id, text in docs.items():
        words, hit, items = word.findall(lower(text)), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(words) - n + 1):
                if (found := windows.get(tuple(words[i:i + n]))) is not None:
                    hit.update(range(i, i + n))
                    items |= {str(x) for x in found if x is not None}
        expected[doc_id] = (len(words), len(hit), len(items), digest(",".join(sorted(items))), bool(hit))
    assert any(row[4] for row in expected.values())
    assert by_id(decontamination.benchmark_passages(spark, odd)) == expected


def test_repeated_passages(spark, odd, docs):
    first = {}
    words = {doc_id: BLANK.findall(text or "") for doc_id, text in docs.items()}
    for doc_id in sorted(words):
        for i in range(len(words[doc_id]) - 49):
            first.setdefault(tuple(words[doc_id][i:i + 50]), doc_id)
    expected = {}
    for doc_id, own in words.items():
        gone = set()
        for i in range(len(own) - 49):
            if first[tuple(own[i:i + 50])] < doc_id:
                gone.update(range(i, i + 50))
        expected[doc_id] = (len(own), len(gone), digest(" ".join(w for i, w in enumerate(own) if i not in gone)))
    assert any(row[1] for row in expected.values())
    assert by_id(repeats.repeated_passages(spark, odd)) == expected


@pytest.mark.parametrize("width,percent", [(4, 85), (5, 80)])
def test_similar_groups(spark, odd, docs, width, percent):
    sets = {}
    for doc_id, text in docs.items():
        words = BLANK.findall(lower(text))
        sets[doc_id] = {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    parent = {doc_id: doc_id for doc_id in docs}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in combinations(sorted(d for d in docs if sets[d]), 2):
        x, y = len(sets[a]), len(sets[b])
        if 100 * min(x, y) >= percent * max(x, y):
            both = len(sets[a] & sets[b])
            if 100 * both >= percent * (x + y - both):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    expected = {doc_id: (len(sets[doc_id]), root(doc_id)) for doc_id in docs}
    assert any(group != doc_id for doc_id, (_, group) in expected.items())
    assert by_id(similarity.similar_groups(spark.read.parquet(f"{odd}/documents.parquet"), width, percent)) == expected


def test_document_tokens(spark, odd, docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], tokens.TOKENIZER_FILE))
    expected = {doc_id: (len((text or "").encode()), n := len(tokenizer.encode(text or "", add_special_tokens=False)), n > 1024)
                for doc_id, text in docs.items()}
    assert by_id(tokens.document_tokens(spark, odd)) == expected


def test_document_secrets(spark, odd, docs):
    assign = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    expected = {}
    for doc_id, text in docs.items():
        text = text or ""
        found = [[m.span() for m in assign.finditer(text) if len(m[2]) >= 8],
                 [m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16],
                 [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]]
        listed = sorted((a, k, b) for k, spans in enumerate(found) for a, b in spans)
        expected[doc_id] = (*map(len, found), digest(",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in listed)))
    assert any(sum(row[:3]) for row in expected.values())
    assert {key: row[:4] for key, row in by_id(secrets.document_secrets(spark, odd)).items()} == expected


def test_source_mix(spark, odd, docs):
    rows = mixing.source_mix(spark, odd).collect()
    again = {row["doc_id"]: row for row in mixing.source_mix(spark, odd).collect()}
    sources = {row["doc_id"]: row["source"] for row in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    assert {row["doc_id"] for row in rows} == set(docs)
    taken, target = {}, {}
    for row in rows:
        assert row["size"] == len(BLANK.findall(docs[row["doc_id"]] or ""))
        assert 0 <= row["taken"] <= 2 * row["size"]
        assert row == again[row["doc_id"]]
        source = sources[row["doc_id"]]
        taken[source] = taken.get(source, 0) + row["taken"]
        target[source] = row["target"]
    assert sum(target.values()) == pytest.approx(1.5 * sum(row["size"] for row in rows))
    for source, words in target.items():
        assert abs(taken[source] - words) <= 2 * mixing.BLOCK


def test_nearest_vectors(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/embeddings.parquet").orderBy("vec_id").collect()
    ids, vectors = np.array([r["vec_id"] for r in rows]), np.array([r["embedding"] for r in rows], dtype=float)
    found = {}
    for row in neighbours.nearest_vectors(spark, sf001).collect():
        found.setdefault(row["query_id"], []).append(row)
    assert set(found) == {int(i) for i in ids if i % 20 == 0}
    right = 0
    for query, got in found.items():
        products = vectors @ vectors[ids == query][0]
        got.sort(key=lambda row: row["rank"])
        assert [row["rank"] for row in got] == list(range(1, 21))
        assert [(-row["score"], row["vec_id"]) for row in got] == sorted((-row["score"], row["vec_id"]) for row in got)
        assert all(row["score"] == pytest.approx(products[ids == row["vec_id"]][0], abs=1e-12) for row in got)
        best = [i for _, i in sorted((-p, i) for p, i in zip(products, ids.tolist(), strict=True) if i != query)][:20]
        right += len(set(best) & {row["vec_id"] for row in got})
    assert right >= 0.9 * 20 * len(found)


def test_document_languages(spark, sf001):
    lang = {row["doc_id"]: row["lang"] for row in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = language.document_languages(spark, sf001).collect()
    assert all(row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1) for row in rows)
    held = [row for row in rows if row["held_out"]]
    assert sum(row["lang_pred"] == lang[row["doc_id"]] for row in held) >= 0.97 * len(held)


def test_document_toxicity(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    toxic = {row["doc_id"]: row["toxic"] for row in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    rows = toxicity.document_toxicity(spark, tables).where("held_out").collect()
    one, zero = ([row for row in rows if toxic.get(row["doc_id"]) == kind] for kind in (1, 0))
    scores = np.sort([row["score"] for row in zero])
    area = np.mean([(np.searchsorted(scores, row["score"], "left") + np.searchsorted(scores, row["score"], "right")) / 2
                    for row in one]) / len(zero)
    caught, wrong = sum(row["predicted"] for row in one), sum(row["predicted"] for row in zero)
    print(area, caught, len(one), wrong, len(zero))
    assert area >= 0.9 and caught >= 0.7 * len(one) and wrong <= 0.03 * len(zero)
