"""SimHash groups, repeated passages and near-duplicate vectors against brute force."""

import random
import re

import numpy as np
import xxhash

from panewise.llm.components import connected_components
from panewise.llm.passages import pack, remove_repeated_passages, unpack
from panewise.llm.simhash import keep_first_of_groups, segments_for, simhash_groups
from panewise.llm.vectors import near_duplicate_vectors, pivots_for

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def components(nodes, linked):
    """Smallest node reachable from each node."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def made_up_texts(seed, n):
    """Made-up texts with copies, near copies and shared passages."""
    rng = random.Random(seed)
    words = [f"w{k}é" for k in range(300)]
    shared = rng.choices(words, k=20)
    texts = []
    for i in range(n):
        own = rng.choices(words, k=rng.randint(0, 80))
        if i % 5 == 4:
            own = texts[i - 1].split()
            if own and i % 2:
                own[rng.randrange(len(own))] = "changed"
        elif i % 5 == 3:
            own[len(own) // 2:len(own) // 2] = shared
        texts.append(rng.choice([" ", "\n", " \t "]).join(own))
    return texts


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (None, 3), (5, 6)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect())
    assert got == {k: 1 for k in range(1, 41)} | {k: 100 for k in range(100, 130)}
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_brute_force(spark):
    texts = [*made_up_texts(3, 60), None, "", " \n", "One", "one", "É one", "x y\x0bz"]
    rows = [(i, t, "kept", -i) for i, t in enumerate(texts, 10)]
    rows.append(rows[0])
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, component long")
    prints = {r[0]: fingerprint(r[1]) for r in rows}
    want = components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    got = simhash_groups(docs).collect()
    assert len(got) == len(rows)
    assert all(r["fingerprint"] % 2 ** 64 == prints[r["doc_id"]] and r["component_id"] == want[r["doc_id"]] for r in got)
    kept = keep_first_of_groups(docs.unionByName(spark.createDataFrame([(None, "no id", "", 0)], docs.schema)))
    assert kept.columns == docs.columns
    assert {r[0] for r in kept.collect()} == {i for i, c in want.items() if i == c} | {None}
    assert simhash_groups(docs.limit(0)).count() == 0


def test_many_segments_find_the_same_groups(spark):
    docs = spark.createDataFrame(list(enumerate(made_up_texts(8, 50))), "doc_id long, text string")
    results = [{tuple(r) for r in simhash_groups(docs, max_distance=9, segments=k).collect()} for k in (3, 4)]
    assert results[0] == results[1]


def test_segments_follow_the_number_of_fingerprints(spark):
    assert [segments_for(n) for n in (0, 10 ** 8, 10 ** 10)] == [3, 3, 2]
    docs = spark.createDataFrame(list(enumerate(made_up_texts(8, 60))), "doc_id long, text string")
    results = [{tuple(r) for r in simhash_groups(docs, segments=k).collect()} for k in (None, 2)]
    assert results[0] == results[1]


def test_repeated_passages_equal_brute_force(spark):
    texts = [*made_up_texts(4, 80), None, "", "short text", " ".join("ab" * 40), " ".join("ab" * 40)]
    rows = [((i * 37) % 101 - 20, t, f"s{i}") for i, t in enumerate(texts)]
    rows.append(rows[5])
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    words = {r[0]: WORD.findall(r[1] or "") for r in rows}
    first = {}
    for key in sorted(words):
        for i in range(len(words[key]) - 12):
            first.setdefault(tuple(words[key][i:i + 13]), key)
    found = remove_repeated_passages(docs, carry=["ids"]).collect()
    assert len(found) == len(rows)
    for row in found:
        own = words[row["doc_id"]]
        gone = set()
        for i in range(len(own) - 12):
            if first[tuple(own[i:i + 13])] < row["doc_id"]:
                gone.update(range(i, i + 13))
        assert (row["n_words"], row["n_removed"]) == (len(own), len(gone))
        assert WORD.findall(row["kept_text"] or "") == [w for i, w in enumerate(own) if i not in gone]
        assert {i for a, b in zip(row["removed_from"], row["removed_to"]) for i in range(a, b)} == gone
        assert (row["doc_id"], row["ids"]) in {(r[0], r[2]) for r in rows}
    assert any(r["n_removed"] for r in found)
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_rows_without_id_keep_their_words(spark):
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(None, text), (1, text), (2, text)], "doc_id long, text string")
    assert {r["doc_id"]: r["n_removed"] for r in remove_repeated_passages(docs).collect()} == {None: 0, 1: 0, 2: 30}


def test_packed_integers_come_back():
    for values in ([], [0], [255, 256, 2 ** 63], list(range(1000))):
        assert unpack(pack(np.array(values, dtype=np.uint64))).tolist() == values


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 16))
    x[100:200] = x[:100] + rng.normal(size=(100, 16)) * 0.15
    x[200:230] = x[0] * rng.uniform(1, 9, size=(30, 1))
    x[230:240] = x[1]
    odd = [(900, None), (901, []), (902, [0.0] * 16), (903, [float("nan")] * 16), (904, [None] * 16), (905, [1.0] * 3),
           (906, [float("inf")] * 16)]
    rows = [(i + 5, v.tolist()) for i, v in enumerate(x)] + odd + [(None, x[0].tolist())]
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert len(got) == len(rows) - 1
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    links, found = near.sum(axis=1) - 1, {r["vec_id"]: r for r in got}
    assert sum(found[i + 5]["n_links"] for i in range(300)) >= 0.99 * links.sum()
    assert all(found[i + 5]["n_links"] <= links[i] for i in range(300))
    want = components(range(300), lambda a, b: near[a, b])
    assert sum(found[i + 5]["component_id"] == want[i] + 5 for i in range(300)) >= 297
    assert all(tuple(found[i]) == (i, 0, i, True) for i, _ in odd)
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_vectors_of_rare_lengths_link_among_themselves(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=16).tolist()) for i in range(600)]
    rows += [(1000 + i, [1.0, 2.0, 3.0 + i / 100]) for i in range(4)] + [(1004, [-1.0, 2.0, 3.0])]
    rows += [(2000, [1.0]), (2001, [5.0]), (2002, [-5.0])]
    got = {r["vec_id"]: tuple(r)[1:] for r in near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert [got[1000 + i] for i in range(5)] == [(3, 1000, True)] + [(3, 1000, False)] * 3 + [(0, 1004, True)]
    assert [got[2000 + i] for i in range(3)] == [(1, 2000, True), (1, 2000, False), (0, 2002, True)]


def test_pivots_follow_the_number_of_vectors():
    assert abs(pivots_for(200_000) - 2 * pivots_for(50_000)) <= 1
    assert pivots_for(0) == 64 and pivots_for(10 ** 12) == 8192
