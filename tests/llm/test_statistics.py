"""Quality rules, phrases and whitening against plain-Python versions on small made-up rows, odd ones included."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from freedocks.llm import phrases, quality_rules, queries, whitening

DOCS = "doc_id long, text string, lang string, source string, n long, w1 int, distance string"
WORDS = ["new", "york", "city", "of", "The", "río", "a.", "b,", "x\x1cy", "\x00", "Zürich", "d e"]


def made_up_rows():
    """Random words with fixed phrases, junk, copies, and null, blank, short and long texts."""
    rng = random.Random(5)

    def text(n):
        return "".join(rng.choice([*WORDS, "New York City", "río Ebro"]) + rng.choice([" ", " ", " ", "\t", "  ", "\n", ": "]) for _ in range(n))

    texts = [text(rng.randrange(1, 90)) for _ in range(150)]
    junk = ["$$$ *** ||| " * 30, "same line here\n" * 40, "A A A A A A A A A A A A", text(5000)]
    texts = [*texts, *texts[:5], *junk, None, "", " \n\t", "one"]
    return [(i, t, rng.choice(["en", "es", None]), rng.choice(["s", "s", "s", "t", None]), 1, 2, "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


def counts_of(text):
    words = [w for w in re.split("[\x20\x09-\x0d]+", text or "") if w]
    places = {}
    for i in range(len(words) - 4):
        places.setdefault(tuple(words[i : i + 5]), []).append(i)
    repeated = {j for at in places.values() if len(at) > 1 for i in at for j in range(i, i + 5)}
    lines = [line for line in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", line)]
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def test_rules_count_and_reject(docs, rows):
    found = {r["doc_id"]: r for r in quality_rules.judge_documents(docs).collect()}
    assert len(found) == len(rows)
    for doc_id, text, *_ in rows:
        assert tuple(found[doc_id])[1:7] == counts_of(text), doc_id
        assert not (found[doc_id]["kept"] and found[doc_id]["base_failed"])


def test_rules_find_the_unusual_documents_of_a_source(spark):
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefgh", k=rng.randrange(2, 9))) for _ in range(3000)]
    texts = [" ".join(rng.choices(words, k=rng.randrange(60, 400))) for _ in range(400)]
    odd = [re.sub(" ", " ### ", t) for t in texts[:20]] + [t.upper() for t in texts[20:40]]
    rows = [(i, t, "en", "s", 1, 2, "x") for i, t in enumerate([*texts[40:], *odd])]
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.judge_documents(spark.createDataFrame(rows, DOCS)).collect()}
    assert sum(kept[i] for i in range(360)) >= 355
    assert not any(kept[i] for i in range(360, 400))


def phrases_of(rows, length, least, top):
    counts, words = Counter(), Counter()
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = [w for w in re.split("[ \t]+", piece) if w]
            words[lang or "und"] += len(found)
            counts.update((lang or "und", *found[i : i + k]) for k in range(1, length + 1) for i in range(len(found) - k + 1))
    result = []
    for lang in words:
        scored = []
        longer = [(p[1:], n) for p, n in counts.items() if p[0] == lang and len(p) > 3 and n >= least]
        for (of, *phrase), a in counts.items():
            if of != lang or len(phrase) < 2 or a < least:
                continue
            if any(100 * n >= 50 * a and len(p) > len(phrase) and any(list(p[i : i + len(phrase)]) == phrase for i in range(len(p))) for p, n in longer):
                continue
            cuts = [(counts[(lang, *phrase[:k])], counts[(lang, *phrase[k:])]) for k in range(1, len(phrase))]
            score, _, left, right = min((1_000_000 * a * a // (left * right), k, left, right) for k, (left, right) in enumerate(cuts))
            scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return sorted(result)


@pytest.mark.parametrize(("length", "least", "top"), [(3, 10, 2000), (2, 2, 7), (4, 3, 50)])
def test_phrases_equal_those_counted_one_by_one(docs, rows, length, least, top):
    found = phrases.collocations(docs, length, least, top)
    assert sorted(map(tuple, found.collect())) == phrases_of(rows, length, least, top)


def test_windows_passed_on_in_parts_count_the_same(docs, rows, monkeypatch):
    texts = docs.selectExpr("coalesce(lang, 'und') lang", "text")
    whole = sorted(map(str, phrases.phrase_counts(texts, 3, 2).collect()))
    monkeypatch.setattr(phrases, "PART_BYTES", 300)
    monkeypatch.setattr(phrases, "HELD", 100)
    assert sorted(map(str, phrases.phrase_counts(texts, 3, 2).collect())) == whole


@pytest.mark.parametrize("by_count", [False, True])
def test_whitening_equals_one_matrix(spark, by_count):
    rng = np.random.default_rng(2)
    x = np.floor(rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * 40).astype(int) + 1_000_000
    x = np.concatenate([x, x[:50], np.repeat(x[:1], 200, 0)])
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)] + [(900, None, "x"), (901, [1, None, 1, 1, 1, 1], "x"), (902, [], "x"), (0, x[0].tolist(), "y")]
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id long, vector array<long>, n string").repartition(4), 4, by_count).collect()
    assert sorted(r["vec_id"] for r in found) == sorted([0, *range(len(x))])
    fitted = np.array([r[1] for r in rows if r[0] < 900], float) if by_count else np.unique(x, axis=0).astype(float)
    values, directions = np.linalg.eigh(np.cov(fitted.T, bias=True))
    projection = (directions / np.sqrt(values))[:, ::-1][:, :4]
    got = {r["vec_id"]: r for r in found}
    want = (x - fitted.mean(0)) @ projection
    signs = np.sign(np.array([got[7]["whitened"]]) * want[7])
    assert np.allclose(np.array([got[i]["whitened"] for i in range(len(x))]), want * signs, atol=1e-8)
    n, total = len(fitted), fitted.sum(0).astype(int).tolist()
    for i in (0, 5, 299):
        row = got[i]
        assert row["n"] == n and row["deviation"] == sum((n * int(v) - s) ** 2 for v, s in zip(x[i], total, strict=True))
        assert np.allclose(row["explained"], values[::-1][:4] / values.sum()) and row["identity_error"] < 1e-9


def test_whitening_of_vectors_that_do_not_vary(spark):
    same = spark.createDataFrame([(i, [3, 4]) for i in range(5)], "vec_id long, vector array<long>")
    assert [(r["n"], r["deviation"], r["whitened"]) for r in whitening.whiten(same).collect()] == [(1, 0, [])] * 5
    assert whitening.whiten(same.where("vec_id < 0")).count() == 0


def test_empty_tables(spark, docs):
    none = docs.where("doc_id < 0")
    assert quality_rules.judge_documents(none).count() == 0
    assert phrases.collocations(none).count() == 0


def test_whitened_embeddings(spark, data_root):
    found = queries.whitened_vectors(spark, f"{data_root}/odd")
    assert found.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    vectors = {r["vec_id"]: r["embedding"] for r in spark.read.parquet(f"{data_root}/odd/embeddings.parquet").collect()}
    usable = {i for i, v in vectors.items() if v is not None and all(c is not None and np.isfinite(c) for c in v)}
    rows = found.collect()
    assert {r["vec_id"] for r in rows} == usable and {r["component"] for r in rows} == set(range(1, 17))
    assert rows[0]["identity_error"] < 1e-4
