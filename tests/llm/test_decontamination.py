"""Benchmark passages against a comparison of every window, on words made up for the test."""

import random

import pytest

from farebox.llm import decontamination


def _agree(a: list[str], b: list[str], most: int) -> bool:
    return len(a) == len(b) and sum(x != y for x, y in zip(a, b, strict=True)) <= most


def _holds(text: list[str], item: list[str]) -> bool:
    """Items below 8 words occur whole, below 13 with one word replaced, and of longer ones any 13 words with two."""
    size, most = (13, 2) if len(item) >= 13 else (len(item), int(len(item) >= 8))
    parts = [item[i : i + size] for i in range(len(item) - size + 1)]
    return any(_agree(text[i : i + size], part, most) for i in range(len(text) - size + 1) for part in parts)


@pytest.mark.parametrize("seed", range(3))
def test_leaks_equal_a_comparison_of_every_window(spark, seed):
    dice = random.Random(seed)
    words = [f"w{i}" for i in range(2000)]
    items = [dice.choices(words, k=n) for n in (1, 2, 5, 7, 8, 8, 9, 12, 13, 14, 40)]
    texts = []
    for item in items:
        for changes in range(4):
            passage = item[:]
            for place in dice.sample(range(len(item)), min(changes, len(item))):
                passage[place] = "other"
            texts.append(dice.choices(words, k=dice.randint(0, 9)) + passage + dice.choices(words, k=dice.randint(0, 9)))
    texts += [item[: len(item) // 2] for item in items]
    docs = spark.createDataFrame([(i, " ".join(t), "x") for i, t in enumerate(texts)] + [(-1, None, "x")], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(99, None), (98, " ")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): (r["first_word"], r["last_word"]) for r in decontamination.benchmark_passages(docs, benchmark).collect()}
    assert set(found) == {(i, j) for i, t in enumerate(texts) for j, item in enumerate(items) if _holds(t, item)}
    assert all(0 <= first <= last < len(texts[i]) for (i, _), (first, last) in found.items())


def test_an_empty_benchmark_is_found_nowhere(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    assert decontamination.benchmark_passages(docs, docs.selectExpr("doc_id as item_id", "text").limit(0)).isEmpty()
