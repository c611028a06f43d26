"""The dataset manifest against a tree built row by row."""

import hashlib

import pytest
from pyspark.sql import functions as F

from farebox.llm.manifest import dataset_manifest, folded_root, leaf_hash

SCHEMA = "key long, part string, note string, more int"


def _hash(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def _leaf(*values) -> str:
    return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _tree(level: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root and every leaf's siblings."""
    paths, at = [[] for _ in level], list(range(len(level)))
    while len(level) > 1:
        for path, i in zip(paths, at, strict=True):
            path.append(("".join(level[i - i % 16 : i]), "".join(level[i + 1 : i - i % 16 + 16])))
        level, at = [_hash(*level[i : i + 16]) for i in range(0, len(level), 16)], [i // 16 for i in at]
    return level[0], paths


def _by_hand(rows: list[tuple]) -> list[tuple]:
    parts = {}
    for key, part, note, _ in rows:
        parts.setdefault(part, []).append((key, _leaf(key, part, note)))
    order = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    trees = {p: _tree([leaf for _, leaf in sorted(parts[p], key=lambda r: (r[0] is not None, r[0] or 0, r[1]))]) for p in order}
    root, above = _tree([trees[p][0] for p in order])
    found = []
    for part, higher in zip(order, above, strict=True):
        ordered = sorted(parts[part], key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
        found += [(key, part, leaf, trees[part][0], root, path + higher) for (key, leaf), path in zip(ordered, trees[part][1], strict=True)]
    return sorted(found, key=repr)


@pytest.mark.parametrize("sizes", [{"only": 1}, {"only": 16}, {"only": 17, None: 1, "": 2}, {"big": 4200, "é": 257, "z": 256}, {f"p{i}": 1 for i in range(300)}])
def test_manifest_equals_a_tree_built_row_by_row(spark, sizes):
    rows = [(i * 7 % 100_003, part, None if i % 5 == 0 else f"ñ{i % 3}" * (i % 4), i) for part, n in sizes.items() for i in range(n)]
    rows += [(None, "only", "", 0), (3, "only", "x", 1), (3, "only", "x", 2)]  # a missing key, and one row twice but for a column that isn't hashed
    found = dataset_manifest(spark.createDataFrame(rows, SCHEMA).repartition(5), ["key", "part", "note"], "part", "key")
    got = [(r["key"], r["part"], r["leaf"], r["subroot"], r["root"], [tuple(s) for s in r["path"]]) for r in found.collect()]
    assert sorted(got, key=repr) == _by_hand(rows)


def test_only_the_listed_row_folds_to_the_root(spark):
    rows = spark.createDataFrame([(i, "ab"[i % 2], f"Note {i}", i) for i in range(40)], SCHEMA)
    changed = leaf_hash(F.col("key"), F.col("part"), F.lower("note"))
    found = dataset_manifest(rows, ["key", "part", "note"], "part", "key", changed)
    proved = found.select(*(folded_root(F.col(c), F.col("path")) == F.col("root") for c in ("leaf", "also"))).collect()
    assert [tuple(r) for r in proved] == [(True, False)] * 40


def test_an_empty_dataset_has_no_rows(spark):
    assert dataset_manifest(spark.createDataFrame([], SCHEMA), ["key", "note"], "part", "key").count() == 0
