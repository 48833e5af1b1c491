"""Manifest, shared lines and collocations against brute-force versions. All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline.llm import line_runs, merkle, phrases

DOCS = "doc_id bigint, source string, lang string, n_chars bigint, text string, tree string, at string, hash string"
LOWER = {i: i + 32 for i in range(65, 91)}


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(*values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """Root of ``nodes`` and for each the runs on its way up, as ``(nodes of the run, place)``."""
    ways, spots = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + 16] for i in range(0, len(nodes), 16)]
        for way, i in zip(ways, spots):
            way.append((runs[i // 16], i % 16))
        spots, nodes = [i // 16 for i in spots], [digest("".join(r)) for r in runs]
    return nodes[0], ways


@pytest.mark.parametrize("sizes", [[(None, 1)], [("a", 17), (None, 3), ("b", 1)], [("z", 4113), ("", 20), (None, 2), ("é", 16)],
                                   [(f"s{i}", 1 + i % 3) for i in range(20)]])
def test_manifest_matches_brute_force(spark, sizes):
    rng, rows = random.Random(1), []
    for source, n in sizes:
        rows += [(source, None if i % 7 == 3 else f"Text {i} é") for i in range(n)]
    rng.shuffle(rows)
    rows = [(i, s, "en" if i % 2 else None, i, t, "x", "y", "z") for i, (s, t) in enumerate(rows)]
    found = F.when(F.col("doc_id") % 5 == 0, F.lower("text")).otherwise(F.col("text"))
    got = {r.doc_id: r for r in merkle.prove_documents(spark.createDataFrame(rows, DOCS).repartition(3), found).collect()}
    assert len(got) == len(rows)
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    subtrees = [tree([leaf(*row[:5]) for row in groups[s]]) for s in names]
    root, tops = tree([s for s, _ in subtrees])
    for name, (subroot, ways), top in zip(names, subtrees, tops):
        for row, way in zip(groups[name], ways):
            r, path = got[row[0]], way + top
            assert (r.leaf, r.subroot, r.root) == (leaf(*row[:5]), subroot, root)
            assert r.proof_sha256 == digest("".join(x for run, i in path for x in run[:i] + run[i + 1:]))
            text = row[4] if row[0] % 5 else row[4] and row[4].lower()
            node = leaf(*row[:4], text)
            for run, i in path:
                node = digest("".join([*run[:i], node, *run[i + 1:]]))
            assert r.folded_root == node and r.verified == (text == row[4])


def test_manifest_of_odd_tables(spark):
    assert merkle.prove_documents(spark.createDataFrame([], DOCS)).count() == 0
    rows = [(None,) * 8, (None,) * 8, (4, "a", None, None, "x" * 1_000_000, None, None, None), (4, "a", None, None, "", None, None, None)]
    got = merkle.prove_documents(spark.createDataFrame(rows, DOCS)).collect()
    assert len(got) == 4 and all(r.verified for r in got) and len({r.root for r in got}) == 1


def without_shared_lines(rows):
    keys = {i: [x.strip(" \t\n\x0b\x0c\r").translate(LOWER) for x in (t or "").split("\n")] for i, t in rows}
    held = defaultdict(set)
    for i, own in keys.items():
        for k in own:
            held[k].add(i)
    out = {}
    for i, t in rows:
        lines = (t or "").split("\n")
        kept = [x for x, k in zip(lines, keys[i]) if len(k) < 20 or len(held[k]) < 3 or max(held[k]) == i]
        out[i] = len(lines), len(lines) - len(kept), "\n".join(kept)
    return out


def test_shared_lines_match_brute_force(spark):
    rng = random.Random(2)
    pool = [f"{'Line' if i % 2 else 'ligne é'} number {i} of the pool {i * i}" for i in range(40)] + ["short", "", " ", "é" * 19, "É" * 20]
    rows = [(i * 3, "\n".join(rng.choice([" ", "\t", ""]) + rng.choice([str.upper, str.lower, str])(rng.choice(pool))
                              for _ in range(rng.randint(0, 9)))) for i in range(90)]
    common = "the one line that every page of the site holds"
    rows += [(1000 + i, f"own {i}\n{common}\n{common.upper()}\n") for i in range(60)] + [(5000, None), (5001, ""), (5002, "\n" * 3000 + common)]
    docs = spark.createDataFrame([(i, "s", "l", 1, t, "x", "y", "z") for i, t in rows], DOCS).repartition(3)
    want = without_shared_lines(rows)
    for batches in (1, 8):
        got = {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in line_runs.drop_shared_lines(docs, batches=batches).collect()}
        assert got == want


def test_shared_lines_of_odd_tables(spark):
    assert line_runs.drop_shared_lines(spark.createDataFrame([], DOCS)).count() == 0
    line = "a line of more than twenty characters"
    rows = [(i, None, None, None, line, None, None, None) for i in (None, 1, 2, 2)]
    got = sorted((r.doc_id, r.text) for r in line_runs.drop_shared_lines(spark.createDataFrame(rows, DOCS)).collect())
    assert got == [(1, ""), (2, line), (2, line)]


def test_runs_merge_by_levels(spark):
    runs = line_runs.LineRuns(spark)
    for i in range(9):
        batch = spark.createDataFrame([(j, j, j) for j in range(i * 5, i * 5 + 10)], "hash bigint, check bigint, doc_id bigint")
        runs.add(runs.unseen(batch))
    assert [len(level) for level in runs.levels] == [1, 2]
    assert sorted(r.hash for r in runs.lines().collect()) == list(range(50))


def brute_collocations(rows, least, most):
    f, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            w = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(w)
            for k in range(1, 5):
                f[lang or "und"].update(" ".join(w[i:i + k]) for i in range(len(w) - k + 1))
    out = []
    for lang, counts in f.items():
        found = {p: a for p, a in counts.items() if a >= least and " " in p}
        covered = set()
        for p, a in found.items():
            w = p.split(" ")
            covered |= {x for size in range(2, len(w)) for i in range(len(w) - size + 1)
                        if 100 * a >= 80 * counts[x := " ".join(w[i:i + size])]}
        best = []
        for p, a in found.items():
            w = p.split(" ")
            cuts = [(counts[" ".join(w[:k])], counts[" ".join(w[k:])]) for k in range(1, len(w))]
            score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(cuts))
            if p not in covered:
                best.append((-score, -a, p.encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, x, y, total[lang], -s) for i, (s, a, p, x, y) in enumerate(sorted(best)[:most])]
    return sorted(out)


def test_collocations_match_brute_force(spark):
    rng = random.Random(3)
    known = [f"w{i}" for i in range(30)] + ["É", "a\xa0b", "New", "York"]
    fixed = ["new York City hall", "the white house", "in spite of", "É a\xa0b"]
    rows = [(rng.choice(["en", "fr", None]), "".join(rng.choice([*fixed, *known]) + rng.choice([" ", " ", "  ", "\t", ", ", "\n", ".", " "])
                                                     for _ in range(rng.randint(0, 200)))) for _ in range(150)]
    rows += [("en", None), ("de", ""), ("xx", "..."), ("yy", "again and " * 5000)]
    docs = spark.createDataFrame([(i, "s", lang, 1, t, "x", "y", "z") for i, (lang, t) in enumerate(rows)], DOCS).repartition(3)
    for most in (2000, 7):
        assert sorted(map(tuple, phrases.collocations(docs, most=most).collect())) == brute_collocations(rows, 30, most)
    assert phrases.collocations(spark.createDataFrame([], DOCS)).count() == 0


def test_chunks_end_at_marks(monkeypatch):
    monkeypatch.setattr(phrases, "CHUNK_BYTES", 10)
    text = b"one two three four five six.a.b eight.nine"
    got = [[vocabulary[c] if c != phrases.NONE else "." for c in codes] for codes, vocabulary, _ in phrases._encoded([text])]
    assert got == [["one", "two", "three", "four", "five", "six"], ["a", ".", "b", "eight", ".", "nine"]]


def test_full_tiles_count_like_sorted_pairs():
    rng = np.random.default_rng(4)
    codes = np.minimum(rng.geometric(0.003, 600_000), 9000).astype(np.uint32)
    codes[rng.integers(0, len(codes), 5000)] = phrases.NONE
    first, second, counts, places = phrases.rank_pairs(codes)
    pairs = list(zip(codes[:-1].tolist(), codes[1:].tolist()))
    assert dict(zip(zip(first.tolist(), second.tolist()), counts.tolist())) == Counter(p for p in pairs if phrases.NONE not in p)
    assert (np.diff(counts) <= 0).all()
    assert all(phrases.NONE in p if at == phrases.NONE else (first[at], second[at]) == p for p, at in zip(pairs, places))
