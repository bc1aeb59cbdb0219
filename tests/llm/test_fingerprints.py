"""SimHash fingerprints and their components against all pairs of small invented texts."""

import random

import pytest
import xxhash

from cadenza.llm import fingerprints

SCHEMA = "doc_id bigint, text string, fingerprint string"


def invented():
    rng = random.Random(4)
    words = [f"Word{k}" for k in range(90)]
    rows = []
    for group in range(12):
        base = rng.choices(words, k=rng.choice([3, 30, 300]))
        for _ in range(rng.randint(1, 12)):
            copy = list(base)
            copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append((len(rows), "\n".join(copy)))
    rows += [(900, None), (901, ""), (902, " \t"), (903, rows[0][1].upper()), (904, "É é"), (905, " ".join(rng.choices(words, k=9000)))]
    rows += [(None, rows[3][1]), (None, "nobody else writes this"), rows[4], rows[4]]
    return [(*r, "old") for r in rows]


def fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    shingles = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("part", [3, 4_000])
def test_components_match_all_pairs(spark, part):
    rows = invented()
    bits = [fingerprint(t) for _, t, _ in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (bits[i] ^ bits[j]).bit_count() <= 4 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in set(group)}
    want = sorted((str(r[0]), b, str(least[g])) for r, b, g in zip(rows, bits, group))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = fingerprints.similar_fingerprints(docs, part=part).collect()
    assert sorted((str(r["doc_id"]), r["fingerprint"] % 2**64, str(r["component_id"])) for r in found) == want


def test_no_documents_give_no_rows(spark):
    assert fingerprints.similar_fingerprints(spark.createDataFrame([], SCHEMA)).count() == 0


def test_tree_finds_what_a_scan_finds():
    rng = random.Random(1)
    values = [rng.getrandbits(64) - 2**63 for _ in range(30)]
    values += [v ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)) for v in values for _ in range(5)]
    tree = fingerprints.HammingTree()
    for v in values:
        tree.add(v)
    for v in values:
        near = {tree.values[k] for k in tree.within(v, 3)}
        assert near == {u for u in values if fingerprints.distance_of(u, v) <= 3}
