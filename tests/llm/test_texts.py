"""Text operators against brute-force versions on small texts made up for the tests."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from sirenflow.llm import chunks, fingerprints, language, packing, quality_rules, repeated_text, subwords

COLUMNS = "doc_id long, text string, id string, at int, kept string, hash string"


def _words(rng, n, letters="abcde"):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(1, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    passage, long = _words(rng, 60), _words(rng, 4000)
    rows = [(1, passage), (2, _words(rng, 30) + passage + _words(rng, 9)), (3, passage), (4, None), (5, ""),
            (6, "ab"), (7, passage[:49]), (8, passage[:50]), (9, long), (10, long[:9000] + " new words " + long[9000:]),
            (11, "é" * 80), (12, "x" + "é" * 80), (13, "a" * 300), (14, "12 ! 34"), (15, "A b\nA b\n\nC\tD"),
            (3, passage), (None, passage), (16, (_words(rng, 12) + " ") * 5)]
    return rows + [(20 + k, _words(rng, rng.randint(0, 200))) for k in range(30)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", k, "y", "z") for k, (i, t) in enumerate(texts)], COLUMNS)


def _no_repeats(texts):
    order = lambda i: 2 ** 63 - 1 if i is None else i
    first = {}
    for i, t in sorted(texts, key=lambda r: order(r[0])):
        b = (t or "").encode()
        for k in range(len(b) - 49):
            first.setdefault(b[k:k + 50], order(i))
    out = Counter()
    for i, t in texts:
        b = (t or "").encode()
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - 49):
            if first[b[k:k + 50]] < order(i):
                gone[k:k + 50] = True
        spans = int((np.diff(np.concatenate(([0], gone.astype(int)))) == 1).sum())
        out[i, len(b), int(gone.sum()), spans, bytes(np.frombuffer(b, np.uint8)[~gone])] += 1
    return out


def test_repeated_strings(docs, texts):
    got = repeated_text.remove_repeats(docs, others=["id", "at"])
    assert Counter(tuple(r)[:4] + (bytes(r.kept),) for r in got.collect()) == _no_repeats(texts)
    assert repeated_text.remove_repeats(docs.limit(0)).collect() == []


def test_a_difference_cover_has_every_distance():
    cover = repeated_text.COVER
    assert {(a - b) % repeated_text.PERIOD for a in cover for b in cover} == set(range(repeated_text.PERIOD))


def test_repeated_passages_go_in_spite_of_an_insertion(docs, texts):
    got = {r.doc_id: r for r in chunks.remove_repeated_chunks(docs).collect()}
    by_id = dict(texts)
    assert got[1].text == by_id[1] and got[9].text == by_id[9]
    assert got[3].text == "" and got[4].n_bytes == 0
    assert "new words" in got[10].text and len(got[10].text) < 400
    assert all(got[i].n_removed == 0 for i in range(20, 50))
    assert chunks.remove_repeated_chunks(docs.limit(0)).collect() == []


def test_short_documents_go_if_one_earlier_document_has_all_their_chunks(spark):
    rng = random.Random(8)
    made_up = [_words(rng, 20, "abcdefghij")[:n] for n in range(1, 60)]
    made_up += [t[:99] for t in (_words(rng, 40, "abcdefghij") for _ in range(60))]
    long = _words(rng, 400, "abcdefghij")
    edges = chunks.cuts(long.encode())
    inside = next(long[a:c] for a, c in zip(edges, edges[2:])
                  if c - a < 100 and len(chunks.cuts(long[a:c].encode())) == 3)
    three = next(long[a:d] for a, d in zip(edges[9:], edges[12:])
                 if d - a < 100 and len(chunks.cuts(long[a:d].encode())) == 4)[:-1] + "?"
    two = three[:chunks.cuts(three.encode())[2]]
    rows = [(-2, two), (-1, three), (0, long), *((k + 1, t) for k, t in enumerate(made_up)), *((k + 1001, t) for k, t in enumerate(made_up)),
            (3000, inside), (3001, made_up[-1] + "?")]
    got = {r.doc_id: r.text for r in chunks.remove_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert any(len(chunks.cuts(t.encode())) > 2 for t in made_up)
    assert all(got[k + 1] == t and got[k + 1001] == "" for k, t in enumerate(made_up))
    assert got[-2] == two and got[-1] == three
    assert got[0] == long and got[3000] == "" and got[3001] == made_up[-1] + "?"


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies(docs, texts):
    got = fingerprints.near_copies(docs).collect()
    fp = {t: _fingerprint(t) for _, t in texts}
    assert Counter((r.doc_id, r.fingerprint) for r in got) == Counter((i, f"{fp[t]:016x}") for i, t in texts)
    values, reach = sorted(set(fp.values())), {}
    for v in values:
        near = {w for w in values if (v ^ w).bit_count() <= 3}
        joined = near.union(*(reach[w] for w in near if w in reach))
        reach.update(dict.fromkeys(joined, joined))
    smallest = {v: min(i for i, t in texts if i is not None and fp[t] in reach[v]) for v in values}
    assert {(r.fingerprint, r.component_id) for r in got} == {(f"{v:016x}", s) for v, s in smallest.items()}


def test_long_lists_of_fingerprints_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "PART", 10)
    rng = random.Random(5)
    values = {rng.getrandbits(62) & ~0xFFFF | k for k in rng.sample(range(1 << 16), 3)}
    base = rng.getrandbits(62)
    values |= {base ^ sum(1 << b for b in rng.sample(range(64 - 2), 2)) for _ in range(150)}
    df = spark.createDataFrame([(v,) for v in values], "fp long")
    links = [(r.a, r.b) for r in fingerprints.near_fingerprints(df).collect()]
    assert all((a ^ b).bit_count() <= 62 for a, b in links)

    def groups(pairs):
        root = {v: v for v in values}
        find = lambda v: v if root[v] == v else find(root[v])
        for a, b in pairs:
            root[find(a)] = find(b)
        return Counter(Counter(map(find, values)).values())
    assert groups(links) == groups([(a, b) for a in values for b in values if (a ^ b).bit_count() <= 3])


def _measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
    covered = {k + j for k in range(len(words) - 7) if windows[tuple(words[k:k + 8])] > 1 for j in range(8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
            len(lines) - len(set(lines)), len(covered))


def test_quality_measures(docs, texts):
    got = quality_rules.judge(docs, [], "doc_id").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert Counter(map(tuple, got)) == Counter((i, *_measures(t)) for i, t in texts)


def test_rules_are_learned_and_spare_good_documents(spark):
    rng = random.Random(9)
    rows = [(k, _words(rng, 60) if k % 4 else _words(rng, 60).replace(" ", " ## "), int(k % 4 > 0), "c") for k in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int, bad string").withColumn(
        "_id", F.lit(1)).withColumn("fold", F.lit("f"))
    labels = df.where("doc_id < 200").select("doc_id", "quality")
    rules = quality_rules.learn_from_labels(df, labels)
    kept = quality_rules.judge(df, rules, "doc_id").where("doc_id >= 200 and kept").select("doc_id").collect()
    assert {r.doc_id for r in kept} == {k for k in range(200, 400) if k % 4}
    assert quality_rules.learn_from_labels(df, labels.limit(0)) == []


def test_language_of_held_out_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = language.learn_languages(docs.where("doc_id % 4 != 0"), per_language=60)
    held = docs.where("doc_id % 4 = 0").select("lang", language.predicted_language(model).alias("p"))
    assert held.agg(F.avg((F.col("lang") == F.col("p.lang")).cast("int"))).first()[0] > 0.95
    assert model.predict("12 !") == ("und", 0.0, 0.0) and model.predict("")[0] == "und"
    assert language.learn_languages(docs.limit(0)).predict("word") == ("und", 0.0, 0.0)


@pytest.fixture(scope="module")
def vocabularies():
    return os.environ["TOKENIZER_DIR"]


def test_encoding_equals_the_library(spark, docs, texts, vocabularies):
    from tokenizers import Tokenizer
    path = os.path.join(vocabularies, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    odd = ["<|endoftext|>It's x² <|startoftext|>", "ΟΔΟΣ İ 日本語 e\u0301 🙂🙂", "hahahahahaha aaaaaaaaa"]
    coder = subwords.PairEncoder(path)
    for text, (ids, decoded) in zip(odd, coder.encode(odd)):
        want = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want
        assert decoded == library.decode(want, skip_special_tokens=False)
    got = subwords.encode_and_decode(docs, path).collect()
    want = [(i, library.encode(t or "", add_special_tokens=False).ids) for i, t in texts]
    assert Counter((r.doc_id, r.n_tokens, bytes(r.ids)) for r in got) == Counter(
        (i, len(x), np.array(x, "<u4").tobytes()) for i, x in want)


def test_every_plain_character_splits_words_as_the_library_does(vocabularies):
    from tokenizers import Tokenizer

    path = os.path.join(vocabularies, "word_bpe_49k.json")
    library, coder = Tokenizer.from_file(path), subwords.PairEncoder(path)
    plain = [c for c in map(chr, range(0x2100)) if not subwords.UNUSUAL.search(c)]
    made_up = [t for c in plain for t in (c, f"a{c}b", f"A{c}{c}B 1{c}2", f"{c} '{c}!{c}s", f"it'{c} {c}'s")]
    made_up += ["a\x1cb", "AZƏRBAYCAN"]
    for text, (ids, _) in zip(made_up, coder.encode(made_up)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def _sequences_are_whole(rows):
    filled = {}
    for r in rows:
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in filled.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024
    return len(filled)


def test_packing(spark, docs, texts, vocabularies):
    from tokenizers import Tokenizer
    path = os.path.join(vocabularies, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = packing.pack(packing.token_pieces(docs, path)).collect()
    _sequences_are_whole(rows)
    parts = {}
    for r in sorted((r for r in rows if r.doc_id not in (3, None)), key=lambda r: (r.doc_id, r.piece)):
        parts[r.doc_id] = parts.get(r.doc_id, b"") + bytes(r.ids)
    assert parts == {i: np.array(library.encode(t or "", add_special_tokens=False).ids + [2], "<u4").tobytes()
                     for i, t in texts if i not in (3, None)}
    assert sum(r.doc_id == 3 for r in rows) == 2 * len({r.piece for r in rows if r.doc_id == 3})


def test_packing_comes_close_to_the_bound():
    rng = random.Random(1)
    for lengths in ([rng.randint(1, 1024) for _ in range(5000)], [rng.randint(250, 420) for _ in range(5000)]):
        places, sequences = packing.plan_places(Counter(lengths))
        assert sum(p[2] for p in places) == 5000
        assert sequences <= 1.05 * sum(lengths) / 1024
    assert packing.plan_places({}) == ([], 0)
