"""Each operator against a brute-force version on small made-up rows, odd ones included."""

import hashlib
import os
import random
from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from freedocks.llm import chat, decontaminate, near_duplicates, personal_data, quality, queries, repeats, shards, token_store, vector_search
from freedocks.llm.chunk_codec import encode_documents
from freedocks.llm.suffix_order import suffix_order

SCHEMA = "doc_id long, text string, ids string, shard string, signature int"
WORDS = ["the", "Élan", "of", "sun,", "rivers", "Don't", "4th", "été.", "blue", "stone", "walks", "naïve", "over", "under", "7", "house!!"]


def made_up_texts():
    """Random word salad with copies, near copies, shared passages, and null, blank, short and long texts."""
    rng = random.Random(3)
    def text(n): return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "x%d" % rng.randrange(50)]) for _ in range(n))
    texts = [text(rng.randrange(1, 120)) for _ in range(40)]
    passage = text(30)
    texts += [text(20) + " " + passage + "\n" + text(10) for _ in range(8)]
    for original in texts[:10]:
        words = original.split(" ")
        words[len(words) // 2] = "changed"
        texts += [original, " ".join(words)]
    return [*texts, None, "", " \n", "one", "é" * 60, "<|endoftext|> a\x1cb\x00c", text(6000)]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", None, 1) for i, t in enumerate(texts)], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_suffixes_come_in_order():
    rng = random.Random(1)
    for _ in range(2000):
        text = [rng.randrange(rng.choice([1, 2, 3])) for _ in range(rng.randrange(14))]
        assert suffix_order(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_encoding_equals_the_tokenizer(docs, texts, tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    rows = encode_documents(docs, tokenizer_file, decode=True).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        assert row["decoded"] == tokenizer.decode(ids, skip_special_tokens=False)


def test_token_store_gives_back_ids_by_key(spark, docs, texts, tokenizer_file, scratch):
    more = docs.union(spark.createDataFrame([(None, "no key", "", "", 0), (0, texts[0], "", "", 0)], SCHEMA))
    token_store.write_token_store(more, f"{scratch}/store", tokenizer_file, 1)
    keys = spark.range(-2, len(texts) + 2).withColumnRenamed("id", "key")
    rows = {r["key"]: r for r in token_store.read_token_store(spark, f"{scratch}/store", keys).collect()}
    tokenizer = Tokenizer.from_file(tokenizer_file)
    assert sorted(rows) == list(range(len(texts)))
    for i, text in enumerate(texts):
        assert np.frombuffer(rows[i]["ids"], "<u4").tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    assert rows[0]["start"] == 0 and rows[2]["start"] == rows[1]["start"] + rows[1]["n_tokens"]


def test_perfect_hash_has_a_slot_for_each_key():
    keys = np.random.default_rng(0).choice(10**9, 5000, replace=False)
    hashed = token_store.PerfectHash.unpacked(*token_store.PerfectHash.of(keys).packed())
    assert sorted(hashed.slots(keys)) == list(range(5000))


def test_repeated_passages_go_from_later_documents(docs, texts, monkeypatch):
    data = [(t or "").encode() for t in texts]
    first = {}
    for i, text in enumerate(data):
        for at in range(len(text) - 49):
            first.setdefault(text[at : at + 50], i)
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 20_000)
    for row in repeats.without_repeats(docs).collect():
        text = data[row["doc_id"]]
        gone = set()
        for at in range(len(text) - 49):
            if first[text[at : at + 50]] < row["doc_id"]:
                gone.update(range(at, at + 50))
        assert (row["n_bytes"], row["n_removed"]) == (len(text), len(gone))
        assert bytes(row["kept"]) == bytes(b for at, b in enumerate(text) if at not in gone)


def test_near_duplicates_equal_all_pairs(docs, texts):
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(texts)))
    for _ in root:
        for a, left in enumerate(sets):
            for b in range(a):
                if left and 100 * len(left & sets[b]) >= 75 * len(left | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == {i: (len(sets[i]), root[i]) for i in range(len(texts))}


def test_benchmark_windows_are_found_and_cut(spark, docs, texts):
    items = [(1, " ".join((texts[0] or "").split()[:14])), (2, "changed"), (3, None), (4, "!!"), (5, texts[42][30:200]), (5, texts[42][30:200])]
    windows = defaultdict(set)
    for name, text in items:
        words = decontaminate.words_of(text)
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows[tuple(words[i : i + size])].add(str(name))
    table = spark.createDataFrame(items, "item_id long, text string")
    for most_words in (decontaminate.AUTOMATON_WORDS, 5):
        found = decontaminate.find_benchmark_text(docs, table, most_words=most_words).withColumnRenamed("text", "whole")
        cut = decontaminate.find_benchmark_text(docs, table, most_words=most_words, cut=True).select("doc_id", "text")
        for row in found.join(cut, "doc_id").collect():
            words, hit, names = decontaminate.words_of(row["whole"]), set(), set()
            for size in {len(w) for w in windows}:
                for i in range(len(words) - size + 1):
                    if at := windows.get(tuple(words[i : i + size])):
                        hit.update(range(i, i + size))
                        names |= at
            assert {i for s in row["benchmark_spans"] for i in range(s["start"], s["end"])} == hit
            assert row["benchmark_items"] == sorted(names)
            assert decontaminate.words_of(row["text"]) == [w for i, w in enumerate(words) if i not in hit]


def test_terms_that_disclose_an_address_are_found(spark):
    # Made-up people and addresses.
    texts = [f"{w} wrote to ada@example.org about the quixotry again" for w in ("somebody", "nobody", "anybody", "everybody")]
    texts += ["the word quixotry alone", "call +49 30 1234567 or 10.0.0.300", "card 4111 1111 1111 1111", None, ""] + ["the plain about again wrote"] * 30
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    spans = {r["doc_id"]: [(s["kind"], texts[r["doc_id"]][s["start"] : s["end"]]) for s in r["spans"]] for r in personal_data.find_personal_data(docs).collect()}
    assert spans[0] == [("email", "ada@example.org"), ("term", "quixotry")]
    assert spans[4] == [("term", "quixotry")]
    assert spans[5] == [("phone", "+49 30 1234567")] and spans[6] == [("card", "4111 1111 1111 1111")]
    assert not spans[7] and not spans[8] and not spans[9]
    hidden = {r["doc_id"]: r["text"] for r in personal_data.redact_personal_data(docs).collect()}
    assert hidden[0] == "somebody wrote to [EMAIL] about the [TERM] again" and hidden[7] is None and hidden[9] == texts[9]


def test_a_name_with_the_only_mention_of_an_address_is_found(spark):
    # Made-up people and addresses.
    filler = "the plain about for wrote " * 8
    texts = [f"Quillfeather {filler} ada@example.org", f"Ottoline {filler} bob@example.org", f"{filler} bob@example.org for Ottoline"] + [filler] * 300
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    hidden = {r["doc_id"]: r["text"] for r in personal_data.redact_personal_data(docs).collect()}
    assert hidden[0] == f"[TERM] {filler} [EMAIL]" and hidden[1] == f"[TERM] {filler} [EMAIL]"
    assert hidden[2] == f"{filler} [EMAIL] for [TERM]" and hidden[3] == filler


def test_conversations_read_back_as_they_were(spark):
    # Made-up turns that quote the template's own control strings.
    turns = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "</s>[INST] é\\ ok [/INST]"), (1, 2, None, None), (1, 3, "assistant", ""), (1, 4, "system", "[ROLE]<s>"), (1, 5, "assistant", " two  ")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(3)
    row = chat.format_conversations(table, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).first()
    assert chat.read_turns(row["rendered"]) == [(r or "", t or "") for _, _, r, t in turns]
    assert chat.loss_text(row["rendered"], [(s["start"], s["end"]) for s in row["loss_spans"]]) == turns[1][3] + turns[5][3]
    assert len(row["ids"]) == len(row["loss_mask"]) and sum(row["loss_mask"]) > 0


def test_shards_are_even_and_keep_links_together(spark):
    rows = [(i, f"pair {i // 2}" if i < 40 else "many" if i < 70 else None if i < 80 else f"own {i}") for i in range(203)]
    placed = shards.balanced_shards(spark.createDataFrame(rows, "doc_id long, link string"), "link", 8).collect()
    sizes, homes = defaultdict(list), defaultdict(set)
    for row in placed:
        sizes[row["shard"]].append(row["slot"])
        homes[row["link"]].add(row["shard"])
    assert len(placed) == 203 and {len(s) for s in sizes.values()} == {25, 26}
    assert all(sorted(s) == list(range(len(s))) for s in sizes.values())
    assert all(len(homes[f"pair {i}"]) == 1 for i in range(20)) and len(homes["many"]) <= 3


def test_links_stay_together_without_unlinked_documents(spark):
    def spread(links):
        placed = shards.balanced_shards(spark.createDataFrame(list(enumerate(links)), "doc_id long, link string"), "link", 10).collect()
        sizes, homes = defaultdict(int), defaultdict(set)
        for row in placed:
            sizes[row["shard"]] += 1
            homes[row["link"]].add(row["shard"])
        assert len(placed) == len(links) and len(sizes) == 10 and max(sizes.values()) - min(sizes.values()) <= 1
        return homes

    assert all(len(at) == 1 for at in spread([f"pair {i // 2}" for i in range(1000)]).values())
    assert sum(len(at) > 1 for at in spread([f"three {i // 3}" for i in range(1002)]).values()) <= 9
    mixed = spread(["many"] * 330 + [f"pair {i // 2}" for i in range(330)] + [f"own {i}" for i in range(343)])
    assert len(mixed.pop("many")) == 4 and all(len(at) == 1 for at in mixed.values())


def test_quality_is_learnt(spark):
    rng = random.Random(5)
    def text(i): return " ".join(rng.choice(WORDS) + ("&&&" if i % 4 == 0 else "") for _ in range(40))
    docs = spark.createDataFrame([(i, text(i)) for i in range(240)] + [(240, None), (241, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(120)] + [(5000, None), (None, 1)], "doc_id long, quality int")
    scores = {r["doc_id"]: r["quality_score"] for r in quality.score_documents(docs, quality.train(docs, labels)).collect()}
    assert np.mean([(scores[i] >= 0.5) == (i % 4 != 0) for i in range(120, 240)]) > 0.95
    assert 0 <= scores[240] == scores[241] <= 1


def test_top_products_equal_all_products(spark):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-9, 9, (300, 6)).astype(float).tolist()
    rows = [(i, v) for i, v in enumerate(vectors)] + [(300, None), (301, [1.0, None]), (302, [float("nan")] * 6), (303, [float("inf")] * 6), (304, [3.0])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = vector_search.top_products(table, table["vec_id"] % 50 == 0, 4).collect()
    usable = {i: np.array(v) if len(v) == 6 else np.array([*v, 0, 0, 0, 0, 0]) for i, v in rows if i < 300 or i == 304}
    expected = []
    for query in range(0, 300, 50):
        best = sorted((-int(usable[query] @ v), i) for i, v in usable.items() if i != query)[:4]
        expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(tuple(r) for r in found) == expected


def test_empty_tables_give_empty_results(spark, docs, tokenizer_file, scratch):
    none = docs.limit(0)
    assert near_duplicates.near_duplicates(none).count() == repeats.without_repeats(none).count() == 0
    assert encode_documents(none, tokenizer_file).count() == personal_data.find_personal_data(none).count() == 0
    assert shards.balanced_shards(none, "text", 4).count() == 0
    token_store.write_token_store(none, f"{scratch}/none", tokenizer_file, 1)
    assert token_store.read_token_store(spark, f"{scratch}/none", spark.range(3).withColumnRenamed("id", "key")).count() == 0


def test_samples_lose_no_similar_sets():
    random = np.random.default_rng(3)
    for size in (1, 5, 100, 3000):
        one = np.unique(random.integers(0, 2**63, size, dtype=np.uint64))
        others = [np.union1d(one[int(random.integers(0, size // 4 + 1)) :], random.integers(0, 2**63, int(random.integers(0, size // 5 + 1)), dtype=np.uint64)) for _ in range(200)]
        shared = np.array([len(np.intersect1d(one, other)) for other in others])
        sizes = np.array([max(1, len(other)) for other in others])
        similar = 100 * shared >= near_duplicates.PERCENT * (size + sizes - shared)
        found = near_duplicates.alike(near_duplicates.sample(one).tobytes(), size, [near_duplicates.sample(other).tobytes() for other in others], sizes)
        assert similar.any() and not (similar & ~found).any()
        if size == 100:
            assert (similar == found).all()


def test_similar_documents_keep_meeting_however_often_nodes_branch():
    random = np.random.default_rng(5)
    one = random.integers(0, 256, (500, near_duplicates.HASHES), dtype=np.uint8)
    equal = random.random(one.shape).argsort(1) < 0.75 * near_duplicates.HASHES
    signatures = np.stack([one, np.where(equal, one, one + np.uint8(1))], 1).reshape(-1, near_duplicates.HASHES)
    ids, roots = np.repeat(np.arange(1000), near_duplicates.TREES), np.tile(near_duplicates._ROOTS, 1000)
    rows, nodes = near_duplicates.branches(roots, signatures[ids])
    members = pd.DataFrame({"id": ids[rows], "node": nodes.view(np.int64)})
    for _ in range(8):
        members = members.drop_duplicates().assign(pair=lambda m: m["id"] // 2)
        members = members[members.duplicated(["pair", "node"], keep=False)]
        columns = [pa.array(members["id"]), pa.array(members["id"]), pa.array(members["node"]), pa.array([signatures[i].tobytes() for i in members["id"]])]
        batch = next(near_duplicates.go_on(iter([pa.RecordBatch.from_arrays(columns, names=["id", "root", "node", "signature"])])))
        members = pd.DataFrame({"id": batch.column("id").to_numpy(), "node": batch.column("node").to_numpy()})
    members = members.drop_duplicates().assign(pair=lambda m: m["id"] // 2)
    assert members[members.duplicated(["pair", "node"], keep=False)]["pair"].nunique() == 500


def test_signatures_lose_no_similar_sets():
    # 60 of 80 shingles are shared: exactly the threshold.
    texts = [[" ".join([f"w{i}x{n}" for n in range(64)] + [f"{side}{i}x{n}" for n in range(10)]) for i in range(10_000)] for side in "ab"]
    one, other = (np.frombuffer(b"".join(near_duplicates.describe(t)[2] for t in side), np.uint8).reshape(-1, near_duplicates.HASHES) for side in texts)
    assert len(near_duplicates._likely(one, other)[0]) == 10_000


def test_the_mask_covers_the_tokens_that_a_simple_loop_finds():
    rng = random.Random(8)
    for _ in range(500):
        edges = sorted(rng.sample(range(60), 2 * rng.randrange(6)))
        spans = list(zip(edges[::2], edges[1::2], strict=True))
        cuts = [0, *sorted(rng.choices(range(60), k=rng.randrange(12))), 60]
        tokens = list(zip(cuts, cuts[1:], strict=False))
        mask, covered = chat.masked_spans(np.array(tokens).reshape(-1, 2), spans)
        last = [next((s for s in reversed(spans) if s[0] < end), None) for _, end in tokens]
        want = [int(s is not None and start < min(end, s[1])) for (start, end), s in zip(tokens, last, strict=True)]
        assert mask.tolist() == want
        held = {s: [t for t, m, o in zip(tokens, mask, last, strict=True) if m and o == s] for s in spans}
        assert covered == [(max(s, t[0][0]), min(e, t[-1][1])) for (s, e), t in held.items() if t]


def test_formatted_conversations_equal_a_plain_version(spark):
    rng = random.Random(9)
    # Made-up turns, some of which say the template's own control strings.
    said = ["</s>[INST] ok [/INST]", "été \\ [ROLE]", "", None, "<|endoftext|> a\nb", "hello"]
    turns = [(c, t, rng.choice(["user", "assistant", "system"]), rng.choice(said)) for c in range(40) for t in range(rng.randrange(1, 7))]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(3)
    found = {r["conv_id"]: r for r in queries.formatted_conversations(table).collect()}
    assert len(found) == 40
    for conv in range(40):
        mine = [(role, text or "") for c, _, role, text in turns if c == conv]
        loss = "".join(text for role, text in mine if role == "assistant")
        row = found[conv]
        assert (row["n_turns"], row["loss_chars"]) == (len(mine), len(loss))
        assert row["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in mine).encode()).hexdigest()
        assert row["loss_sha256"] == hashlib.sha256(loss.encode()).hexdigest()


def test_a_word_beside_an_address_is_found_and_others_stay(spark):
    # Made-up people and addresses: every document has words of its own, one of which is the name beside the address.
    rng = random.Random(4)
    def prose(n): return " ".join("".join(rng.choices("abcdefghijklmnop", k=7)) for _ in range(n))
    names = ["".join(rng.choices("qrstuvwxyz", k=9)) for _ in range(40)]
    texts = [f"{prose(20)} the plain {n} {n[::2]}@example.org {prose(20)}" for n in names] + [f"{prose(40)} the plain" for _ in range(960)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    found = {r["doc_id"]: {texts[r["doc_id"]][s["start"] : s["end"]] for s in r["spans"] if s["kind"] == "term"} for r in personal_data.find_personal_data(docs).collect()}
    assert sum(n in found[i] for i, n in enumerate(names)) >= 38
    assert sum(map(len, found.values())) <= 2 * len(names)
    assert personal_data.redact_personal_data(docs).where("text like '%@example%'").count() == 0


def test_documents_of_one_template_are_compared_within_bounds(spark, monkeypatch):
    # 1,200 documents share about 60 % of their shingles; every hundredth has a copy with one word changed.
    rng = random.Random(6)
    def words(n): return ["".join(rng.choices("abcdefgh", k=6)) for _ in range(n)]
    template = words(150)
    texts = [template + words(50) for _ in range(1200)]
    planted = {1200 + i: 100 * i for i in range(12)}
    texts += [[*texts[i][:190], "changed", *texts[i][191:]] for i in planted.values()]
    monkeypatch.setattr(near_duplicates, "LEAF", 64)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(8)
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == {i: planted.get(i, i) for i in range(len(texts))}


def test_parts_of_readings_hold_every_shared_window():
    rng = random.Random(2)
    gram = b"a gram of 20 bytes.."
    for _ in range(300):
        # Readings of one gram with few different bytes around it.
        readings = {}
        for _ in range(6):
            before, after = (bytes(rng.choices(b"xy", [9, 1], k=rng.randrange(31))) for _ in range(2))
            if len(before) + len(after) >= 30:
                readings[before + gram + after] = len(before)
        parts = repeats.comparable(readings)
        windows = [(r, i, r[i : i + 50]) for r, at in readings.items() for i in range(max(0, at - 30), min(at, len(r) - 50) + 1)]
        for reading, start, window in windows:
            if any(window == other and reading != r for r, _, other in windows):
                low, high = parts[reading]
                assert low <= start and start + 50 <= high


def test_smallest_ids_of_nodes_take_one_shuffle_of_the_members(spark, capsys):
    members = spark.createDataFrame([(3, 1), (5, 1), (9, 1), (5, 2), (9, 2), (7, 3)], "id long, node long")
    pairs = near_duplicates.centre_pairs(members)
    assert {tuple(r) for r in pairs.collect()} == {(3, 5), (3, 9), (5, 9)}
    capsys.readouterr()
    near_duplicates.centre_pairs(members).explain()
    assert capsys.readouterr().out.count("hashpartitioning(node") == 1


def test_candidate_texts_are_not_written_to_the_shared_folder(spark, monkeypatch):
    written, store = [], near_duplicates.stored
    monkeypatch.setattr(near_duplicates, "stored", lambda table, purpose: written.extend(table.columns) or store(table, purpose))
    text = " ".join(f"word{i}" for i in range(40))
    texts = spark.createDataFrame([(1, text), (1, text), (2, text + " end"), (3, "other words")], "id long, text string")
    pairs = spark.createDataFrame([(1, 2), (1, 3)], "a long, b long")
    assert [tuple(r) for r in near_duplicates.confirmed(pairs, texts).collect()] == [(1, 2)]
    assert "text" not in written
