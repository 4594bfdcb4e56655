"""Vector codes, line quality and texts for filling in the middle, against plain versions on rows made up for the tests."""

import hashlib
import itertools
import random
import re

import numpy as np
from pyspark.sql import functions as F

from sirenflow.llm import fill_in_middle, line_quality, vector_codes


def _plain_codes(vectors, parts, entries, rounds):
    whole = np.floor(vectors * 4096).astype(np.int64).reshape(len(vectors), parts, -1)
    books = whole[:entries].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        away = ((whole[:, :, None] - books[None]) ** 2).sum(axis=3)
        near = away.argmin(axis=2)
        if turn < rounds:
            for p, e in itertools.product(range(parts), range(books.shape[1])):
                mine = whole[near[:, p] == e, p]
                if len(mine):
                    books[p, e] = mine.sum(axis=0) // len(mine)
    return books, ["".join(f"{c:02x}" for c in row) for row in near], away.min(axis=2).sum(axis=1)


def test_vector_codes_equal_plain_rounds(spark):
    rng = np.random.default_rng(3)
    x = np.concatenate((rng.standard_normal((700, 16)), np.repeat(rng.standard_normal((5, 16)), 60, axis=0)))
    x[3], x[9] = x[4], -x[8]
    rows = [(k, v.tolist(), None if k % 7 == 0 else f"l{k % 3}", "c") for k, v in enumerate(x)]
    odd = [(-1, None, "l1", "c"), (-2, [float("nan")] * 16, "l1", "c"), (-3, [None] + [0.0] * 15, "l1", "c"),
           (-4, [float("inf")] * 16, None, "c"), (-5, [], None, "c"), (-6, [1.0] * 8, "l1", "c")]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label string, code string")
    table, books = vector_codes.encode(df.repartition(5))
    got = {r.vec_id: r for r in table.collect()}
    want, codes, error = _plain_codes(x, 8, 16, 6)
    assert (books == want).all() and sorted(got) == list(range(len(x)))
    labels = np.array([str(r[2]) for r in rows])
    for k, r in got.items():
        assert (r.code, r.error) == (codes[k], error[k])
        assert r.label_error == error[labels == labels[k]].sum()


def test_vector_codes_of_few_equal_and_no_vectors(spark):
    schema = "vec_id long, embedding array<float>, label int"
    same = spark.createDataFrame([(k % 3, [0.5] * 8, None) for k in range(20)], schema)
    table, books = vector_codes.encode(same)
    assert {tuple(r)[1:] for r in table.collect()} == {("00" * 8, 0, 0)} and books.shape == (8, 16, 1)
    two, _ = vector_codes.encode(same.limit(2))
    assert two.count() == 2
    table, books = vector_codes.encode(same.limit(0))
    assert table.collect() == [] and vector_codes.digest(books) == hashlib.sha256(b"").hexdigest()


def test_trees_spare_comparisons_of_gathered_points():
    rng = np.random.default_rng(2)
    middle = rng.integers(-4000, 4000, (16, 8))
    points = np.repeat(middle, 500, axis=0) + rng.integers(-50, 50, (8000, 8))
    near, sums, counts, compared = vector_codes.assign(vector_codes.Tree(points, 8), vector_codes.Tree(middle, 1))
    assert compared < 0.01 * 8000 * 16
    assert (counts == 500).all() and (sums == points.reshape(16, 500, 8).sum(axis=1)).all()


def test_marginals_equal_the_sum_over_all_line_states():
    lines = line_quality.lines_of(["a b\nC!!\n\n| d\ne e", "x", "", "q\nw"])
    w = np.random.default_rng(1).normal(size=lines.features.shape[1] + 4)
    got, pair = line_quality.marginals(lines, w)
    unary, step = lines.features @ w[:-4], w[-4:].reshape(2, 2)
    for a, b in zip(lines.first, [*lines.first[1:], len(unary)]):
        total, good, both = 0.0, np.zeros(b - a), np.zeros((b - a, 2, 2))
        for s in itertools.product((0, 1), repeat=b - a):
            p = np.exp(np.dot(unary[a:b], s) + sum(step[x, y] for x, y in zip(s, s[1:])))
            total, good = total + p, good + p * np.array(s)
            for k in range(1, b - a):
                both[k, s[k - 1], s[k]] += p
        assert np.allclose(good / total, got[a:b, 1]) and np.allclose(both / total, pair[a:b])


def test_bad_lines_tell_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    model = line_quality.learn_quality(docs, labels.where(~held))
    rows = docs.join(labels, "doc_id").where(held).select("quality", line_quality.quality_score(model).alias("s")).collect()
    good, bad = ([r.s for r in rows if r.quality == q] for q in (1, 0))
    assert len(bad) > 5 and np.mean([g > b for g in good for b in bad]) > 0.97
    assert np.mean([(r.s >= 0.3) == r.quality for r in rows]) > 0.95


def test_quality_of_odd_rows(spark):
    rng = random.Random(4)
    text = lambda mark: "\n".join(" ".join("ab" * rng.randint(1, 3) + mark for _ in range(8)) for _ in range(4))
    rows = [(k, text("" if k % 3 else "##"), int(k % 3 > 0), "s") for k in range(90)]
    rows += [(None, "a", 1, "s"), (90, None, 0, "s"), (91, "", 1, "s"), (91, "", 0, "s"), (92, "x y\n" * 60_000, 1, "s")]
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int, good string")
    model = line_quality.learn_quality(df, df.select("doc_id", "quality"))
    got = df.select("doc_id", "quality", line_quality.quality_score(model).alias("score")).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    assert min(r.score for r in got[:90] if r.quality) > max(r.score for r in got[:90] if not r.quality)
    unlearned = line_quality.learn_quality(df, df.select("doc_id", "quality").limit(0))
    assert len({r[0] for r in df.select(line_quality.quality_score(unlearned)).collect()}) == 1
    assert df.limit(0).select(line_quality.quality_score(model)).collect() == []


def test_rearranged_texts_are_cut_at_lines_and_come_back(spark):
    rng = random.Random(6)
    texts = ["", None, "a", "\n", "\n\n\n", "a\nb", "é\r\nx\n", "has <P> inside", "<<S\n>P>\n<\nM>", "l\n" * 50_000]
    texts += ["".join(rng.choice("a\n<PSM>") for _ in range(rng.randint(1, 40))) for _ in range(150)]
    rows = [(k, t, "x") for k, t in enumerate(texts)] + [(None, "a\nb\n", "x"), (5, "a\nb", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, output string")
    got = fill_in_middle.fill_in_middle(df).withColumn("back", fill_in_middle.restored(F.col("output"), F.col("form")))
    forms = set()
    for (key, text, _), r in zip(rows, got.collect()):
        text = text or ""
        units = re.findall(r"[^\n]*\n|[^\n]+", text)
        name = hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()
        a, b, _, order = (int(name[k:k + 8], 16) for k in range(0, 32, 8))
        low, high = sorted((a % (len(units) + 1), b % (len(units) + 1)))
        prefix, middle, suffix = ("".join(x) for x in (units[:low], units[low:high], units[high:]))
        want = ("spm", f"<S>{suffix}<P>{prefix}<M>{middle}") if order % 100 < 50 else (
            "psm", f"<P>{prefix}<S>{suffix}<M>{middle}")
        sizes = len(prefix), len(middle)
        if not text or re.search("<[PSM]>", text):
            want, sizes = ("plain", text), (None, None)
        assert (r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output, r.back) == (
            key, len(units), want[0], *sizes, want[1], text)
        forms.add(r.form)
    assert forms == {"plain", "psm", "spm"}
    assert {r.form for r in fill_in_middle.fill_in_middle(df, percent=0).collect()} == {"plain"}
    assert fill_in_middle.fill_in_middle(df.limit(0)).collect() == []
