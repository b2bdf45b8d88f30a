import random
from itertools import combinations

import pytest
import xxhash

from regulars.llm import simhash
from regulars.llm.components import connected_components
from regulars.llm.line_dedup import drop_boilerplate

SCHEMA = "doc_id long, text string, component_id string, fingerprint int"


def smallest_reachable(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_masks_miss_no_pair(distance):
    masks = simhash.covering_masks(distance)
    assert len(masks) == 2 ** (distance + 1) - 1
    for bits in combinations(range(0, 64, 3 if distance == 3 else 1), distance):
        flipped = sum(1 << b for b in bits)
        assert any(not m & flipped for m in masks)


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_links_reach_what_all_pairs_reach(spark, distance):
    rng = random.Random(distance)
    prints = {rng.getrandbits(64) for _ in range(10)}
    for _ in range(300):  # walks away from the seeds, in steps of one to four bits
        prints.add(rng.choice(sorted(prints)) ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 5))))
    ids = {p: i for i, p in enumerate(rng.sample(sorted(prints), len(prints)))}
    near = [(ids[a], ids[b]) for a, b in combinations(ids, 2) if (a ^ b).bit_count() <= distance]
    table = spark.createDataFrame([(i, simhash._signed(p)) for p, i in ids.items()], "id long, fingerprint long")
    links = [tuple(r) for r in simhash.near_links(table, distance).collect()]
    assert smallest_reachable(ids.values(), links) == smallest_reachable(ids.values(), near)


def test_fingerprint_is_a_majority_of_shingle_hashes():
    text = "The  quick\tBROWN fox\njumps Éa over"
    words = ["the", "quick", "brown", "fox", "jumps", "Éa", "over"]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(5)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 5)
    assert simhash.fingerprint(text) == expected
    assert simhash.fingerprint("One two") == xxhash.xxh64_intdigest("one two", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


def test_groups_and_the_documents_kept(spark):
    base = " ".join(f"w{i}" for i in range(4000))
    rows = [(5, base, "x", 1), (2, base, "x", 1), (9, base + " more", None, 1), (7, None, "x", 1), (8, "", "x", 1), (4, "quite another text", "x", 1), (4, "quite another text", "x", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(docs).collect()}
    assert found == {5: 2, 2: 2, 9: 2, 7: 7, 8: 7, 4: 4}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 4, 4, 7]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_chains_stars_and_copies(spark):
    rng = random.Random(1)
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 260)]
    other = [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    links = chain + star + other + star[:5] + [(None, 3), (500, 500)]
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    real = [(a, b) for a, b in links if a is not None and a != b]
    assert found == smallest_reachable({n for link in real for n in link}, real)


def test_lines_of_many_sites_stay_once(spark):
    common, rare = "this line stands on every site", "this line stands on two sites"
    rows = [(i, f"own words of document number {i}\n {common}\nshort line", f"s{i % 12}", i) for i in range(40)]
    rows += [(50, rare, "s1", 0), (51, rare, "s2", 0), (52, None, "s1", 0), (53, common + "\n" + common, None, 0), (54, "", "s1", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, at int")
    out = {r["doc_id"]: r for r in drop_boilerplate(docs, min_sites=12, removed="gone").collect()}
    assert len(out) == len(rows)
    assert out[0]["text"] == rows[0][1] and out[0]["gone"] == 0
    assert all(out[i]["text"] == f"own words of document number {i}" for i in range(1, 40))
    assert (out[50]["text"], out[51]["text"], out[52]["text"], out[53]["text"], out[54]["text"]) == (rare, rare, None, "", "")
    assert out[53]["gone"] == 2 and out[1]["at"] == 1
    assert drop_boilerplate(docs.limit(0)).columns == docs.columns


def test_removed_lines_equal_a_plain_count_of_sites(spark):
    rng = random.Random(8)
    menu = ["", " ", *(f"line {i}" for i in range(30)), "  line 3\t", "LINE 4"]
    weights = [1.0 / (i + 1) for i in range(len(menu))]
    rows = [(i, "\n".join(rng.choices(menu, weights, k=rng.randrange(1, 6))), rng.choice([None, "", *(f"s{k}" for k in range(15))]), i) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _cut long")
    sites, first = {}, {}
    for i, text, site, _ in rows:
        for line in map(str.strip, text.split("\n")):
            sites.setdefault(line, set()).add(site)
            first.setdefault(line, i)
    common = {line for line, where in sites.items() if line and len(where) >= 10}
    expected = {i: "\n".join(x for x in text.split("\n") if x.strip() not in common or first[x.strip()] == i) for i, text, _, _ in rows}
    out = drop_boilerplate(docs.repartition(4), min_sites=10)
    assert 3 < len(common) < 30 and out.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in out.collect()} == expected


@pytest.mark.parametrize("sites, removed", [(9, 0), (10, 1), (11, 1), (40, 1)])
def test_threshold_is_exact_near_it(spark, sites, removed):
    rows = [(i, "one two three four five six", f"site {i % sites}") for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    out = drop_boilerplate(docs, min_sites=10, removed="gone").where("doc_id > 0")
    assert {r["gone"] for r in out.collect()} == {removed}


def test_short_lines_are_judged_by_sites_alone(spark):
    rows = [(i, f"text {i}\n\n All rights reserved.\nShare\n \nend {i}", f"site {i}") for i in range(10)]
    rows += [(20 + i, "Read more", f"site {i}") for i in range(9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    out = {r["doc_id"]: r["text"] for r in drop_boilerplate(docs, min_sites=10).collect()}
    assert out[0] == rows[0][1]
    assert all(out[i] == f"text {i}\n\n \nend {i}" for i in range(1, 10))
    assert all(out[20 + i] == "Read more" for i in range(9))
