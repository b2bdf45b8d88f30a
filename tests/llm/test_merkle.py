"""The manifest against trees built in plain Python."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from regulars.llm import merkle

FIELDS = merkle.FIELDS


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(row):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(digests):
    """The root over some digests, and for each the siblings on its way up."""
    paths, groups = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        runs = range(0, len(digests), 8)
        for a in runs:
            for j in range(a, min(a + 8, len(digests))):
                for i in groups[j]:
                    paths[i].append(("".join(digests[a:j]), "".join(digests[j + 1 : a + 8])))
        groups = [sum(groups[a : a + 8], []) for a in runs]
        digests = [sha(*digests[a : a + 8]) for a in runs]
    return digests[0], paths


def manifest(rows):
    """Digest, subroot, root and path of each row."""
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    order = {lang: sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for lang in langs}
    built = {lang: tree([leaf(r) for r in order[lang]]) for lang in langs}
    root, tops = tree([built[lang][0] for lang in langs])
    return sorted((leaf(r), built[lang][0], root, path + tops[k]) for k, lang in enumerate(langs) for r, path in zip(order[lang], built[lang][1]))


def found(proofs):
    return sorted((r["leaf"], r["subroot"], r["root"], [tuple(s) for s in r["path"]]) for r in proofs.collect())


def documents(spark, rows):
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, source string, lang string, n_chars long, text string, digest string, height int")
    return table.repartition(4)


@pytest.mark.parametrize("langs", [["en"], ["en", None, "", "é", "ß", "z"], [f"l{i}" for i in range(70)]])
def test_every_proof_leads_to_the_root(spark, tmp_path, langs):
    rng = random.Random(len(langs))
    rows = [(i * 3, rng.choice(["a", None]), rng.choices(langs, [200] + [1] * (len(langs) - 1))[0], i, rng.choice(["Text é", "", None])) for i in range(600)]
    rows += [rows[5], rows[5], (None, None, "alone", None, None), (None, "a", "en", None, None), (15, "b", rows[5][2], 1, "same id")]
    merkle.write_manifest(documents(spark, rows), str(tmp_path / "m"))
    proofs = merkle.prove(spark, str(tmp_path / "m"))
    expected = manifest(rows)
    assert found(proofs) == expected
    assert proofs.where(merkle.fold("leaf") != F.col("root")).count() == 0
    asked = found(merkle.prove(spark, str(tmp_path / "m"), F.col("key").isin(15, 300)))
    assert asked == [e for e in expected if e[0] in {leaf(r) for r in rows if r[0] in (15, 300)}]


@pytest.mark.parametrize("n", [0, 1, 2, 8, 9, 64, 65])
def test_sizes_around_full_trees(spark, tmp_path, n):
    rows = [(i, "s", None, 0, "t") for i in range(n)]
    merkle.write_manifest(documents(spark, rows), str(tmp_path / "m"))
    assert found(merkle.prove(spark, str(tmp_path / "m"))) == (manifest(rows) if n else [])


def test_changed_documents_do_not_fold_to_the_root(spark, tmp_path):
    docs = documents(spark, [(i, "s", "en", 5, "Hello" if i % 2 else "hello") for i in range(100)])
    now = merkle.leaf_digest([F.lower("text") if f == "text" else F.col(f) for f in FIELDS])
    merkle.write_manifest(docs.withColumn("now", now), str(tmp_path / "m"), keep=("now",))
    same = merkle.prove(spark, str(tmp_path / "m")).select("key", (merkle.fold("now") == F.col("root")).alias("same"))
    assert {r["key"]: r["same"] for r in same.collect()} == {i: i % 2 == 0 for i in range(100)}
