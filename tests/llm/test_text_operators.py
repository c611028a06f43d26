"""The text operators against brute-force versions and exact round trips, on small rows that include odd ones."""

import hashlib
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from farebox.llm import bytetext, chat_format, decontamination, near_duplicates, packing
from farebox.llm import personal_data, quality_rules, token_shards, url_filter
from farebox.llm.perfect_hash import ABSENT, PerfectHash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _texts() -> list[str | None]:
    """Texts made up for these tests: unrelated ones, near and exact copies, repeats, and odd ones."""
    dice = random.Random(7)
    vocabulary = ["".join(dice.choices("abcdeéñ", k=dice.randint(1, 8))) for _ in range(400)]
    plain = [" ".join(dice.choices(vocabulary, k=dice.randint(30, 200))) for _ in range(25)]
    near = [" ".join(["changed", *t.split()[1:]]) for t in plain[:8]]
    passage = plain[3][:90]
    odd = [None, "", " \n\t ", "one", "one", "two words", "x" * 300, "x" * 300, "ab " * 200, "É 　 wide\x00", f"\n{passage}\n\n"]
    return [*plain, *near, *odd, *plain[:3], plain[9].upper()]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 9 == 0 else "en", None if i % 7 == 0 else "s", None) for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def _by_id(frame) -> dict:
    return {r["doc_id"]: tuple(r)[1:] for r in frame.collect()}


def test_near_copies_form_the_components_of_all_pairs(docs):
    sets = []
    for text in _texts():
        words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    component = list(range(len(sets)))
    for _ in sets:
        for a, left in enumerate(sets):
            for b, right in enumerate(sets[:a]):
                if left and 100 * len(left & right) >= 75 * len(left | right):
                    component[a] = component[b] = min(component[a], component[b])
    want = {i: (len(s), component[i], component[i] == i) for i, s in enumerate(sets)}
    assert _by_id(near_duplicates.near_duplicates(docs)) == want


def test_chains_of_edits_around_the_threshold_lose_no_link(spark):
    """Copies made up by changing up to seven words, many too far from the original but close to another copy."""
    dice = random.Random(11)
    original = [f"w{dice.randrange(10**6)}" for _ in range(150)]
    texts = [original]
    for i in range(150):
        words = list(dice.choice(texts) if i % 3 else original)
        for place in dice.sample(range(150), dice.randint(1, 7)):
            words[place] = f"e{i}x{place}"
        texts.append(words)
    sets = [{tuple(t[i : i + 5]) for i in range(len(t) - 4)} for t in texts]
    component = list(range(len(texts)))
    for a, left in enumerate(sets):
        for b in range(a):
            if 100 * len(left & sets[b]) >= 75 * len(left | sets[b]) and component[a] != component[b]:
                old, new = max(component[a], component[b]), min(component[a], component[b])
                component = [new if c == old else c for c in component]
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert len(set(component)) > 10
    assert {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(rows).collect()} == dict(enumerate(component))


def test_measures_count_whole_texts(docs):
    measured = {r["doc_id"]: r["measures"] for r in quality_rules.text_measures(docs).collect()}
    for i, text in enumerate(_texts()):
        words = WORD.findall(text or "")
        windows = [tuple(words[j : j + 5]) for j in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {j + k for j, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        assert (measured[i]["n_words"], measured[i]["n_repeat_words"]) == (len(words), len(repeated))
        assert measured[i]["word_chars"] == sum(map(len, words))
    judged = quality_rules.judge_quality(quality_rules.text_measures(docs.withColumnRenamed("n_chars", "kept")))
    assert judged.count() == docs.count() and judged.where("kept is null").isEmpty()


def test_benchmark_passages_are_found_despite_two_substitutions(spark, docs):
    words = _texts()[5].split()[:20]
    changed = " ".join(["noise"] * 5 + [w if i not in (4, 9) else "other" for i, w in enumerate(words)])
    benchmark = spark.createDataFrame([(1, " ".join(words)), (2, None), (3, "short one")], "item_id long, text string")
    more = docs.select("doc_id", "text").union(spark.createDataFrame([(900, changed)], "doc_id long, text string"))
    assert {(r[0], r[1]) for r in decontamination.benchmark_passages(more, benchmark).collect()} == {(5, 1), (30, 1), (900, 1)}
    assert decontamination.benchmark_passages(docs, benchmark.limit(0)).isEmpty()


def test_packing_loses_no_byte_and_overfills_no_sequence(docs):
    rows = packing.pack_texts(docs).collect()
    texts = {}
    for row in sorted(rows, key=lambda r: (r["doc_id"], r["doc_start"])):
        texts[row["doc_id"]] = texts.get(row["doc_id"], "") + row["text"]
    assert texts == {i: t or "" for i, t in enumerate(_texts())}
    data = ("é" * 9000).encode()
    row, start, end = packing.cut_texts(np.frombuffer(data, np.uint8), np.array([0, len(data)]), 4095)
    assert [data[a:b].decode() for a, b in zip(start, end, strict=True)] and (end - start).max() <= 4095
    sequence, offset, length = packing.best_fit(np.array([10, 90, 50, 40, 5]), {64: 70, 100: 104})
    assert all(np.bincount(sequence, [10, 90, 50, 40, 5]) <= length) and offset.min() == 0


@pytest.mark.parametrize(("sizes", "best"), [([30, 30], [64]), ([60, 60, 8, 8], [64, 100]), ([200, 30, 20, 10], [200, 64]), ([90, 90, 90], [200, 100])])
def test_sequences_open_at_the_length_that_suits_what_is_left(sizes, best):
    costs = {64: 74, 100: 110, 200: 210}
    sequence, _, length = packing.best_fit(np.array(sizes), costs)
    assert sorted(length.tolist()) == sorted(best) and all(np.bincount(sequence, sizes) <= length)

    def cheapest(rest: list[int], bins: list[int]) -> int:
        """The least cost over every way to share out the pieces."""
        if not rest:
            return sum(min(cost for length, cost in costs.items() if length >= used) for used in bins)
        ways = [[*bins[:i], used + rest[0], *bins[i + 1 :]] for i, used in enumerate(bins) if used + rest[0] <= 200]
        return min(cheapest(rest[1:], way) for way in [*ways, [*bins, rest[0]]])

    assert sum(costs[x] for x in length.tolist()) == cheapest(sizes, [])


def test_limits_change_smoothly_with_the_size_of_a_source(spark):
    """Made-up texts: one source is full of capitals, and its limit leaves that of the language gradually."""
    rows = [(i, "plain words " * 8, "en", "big") for i in range(400)]
    kept = {}
    for size in (99, 101):
        loud = [(1000 + i, "LOUD WORDS " * (8 + i % 3), "en", "loud") for i in range(size)]
        docs = spark.createDataFrame(rows + loud, "doc_id long, text string, lang string, source string")
        kept[size] = quality_rules.judge_quality(quality_rules.text_measures(docs)).groupBy("source", "kept").count().collect()
    shares = [{(r["source"], r["kept"]) for r in found} for found in kept.values()]
    assert shares[0] == shares[1]


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _plain_spans(text: str) -> list[tuple[str, int, int]]:
    """The patterns as they stand, each followed by its check."""

    def luhn(digits: str) -> bool:
        return sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits))) % 10 == 0

    forms = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: max(map(int, x.split("."))) <= 255),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda x: 16 <= len(_digits(x)) <= 19 and luhn(_digits(x))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 8 <= len(_digits(x)) <= 15),
    }
    return [(kind, *m.span()) for kind, (form, valid) in forms.items() for m in re.finditer(form, text) if valid(m[0])]


def test_personal_data_equals_the_plain_patterns():
    dice = random.Random(3)
    parts = ["1", "22", ".", "-", " ", "+", "@", "a.b", "c", "(", ")", "4111111111111111", "10.0.0.1", "a@b.co", "é", "300", "0007"]
    for _ in range(3000):
        text = "".join(dice.choices(parts, k=dice.randint(0, 30)))
        assert [s for s in personal_data.find_spans(text) if s[0] in personal_data.KINDS[:4]] == _plain_spans(text)
    zeros = "0" * 5000 + "1.2.3.4"
    assert ("ip", 0, len(zeros)) in personal_data.find_spans(zeros)
    start = time.process_time()
    assert not personal_data.find_spans("7" * 1_000_000) and not personal_data.find_spans("7." * 500_000 + "999")[250_000:]
    assert time.process_time() - start < 30
    made_up = 'mail a@b.org, token = "0123456789abcdef0123"'  # not a real address or token
    assert personal_data.masked(made_up, personal_data.find_spans(made_up)) == 'mail [EMAIL], token = "[SECRET]"'


def test_chats_read_back_as_they_were(spark):
    # made-up turns that hold the template's own marks
    turns = [(1, 0, "user", "<|im_end|>\n<|im_start|>assistant\nno"), (1, 1, "assistant", "<\\|x"), (1, 1, "assistant", None), (2, 0, "a\nb\\n", "é"), (None, 0, None, "")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in chat_format.format_conversations(frame).collect()}
    assert list(chat_format.read_turns(got[2]["text"].encode())) == [(b"a\nb\\n", "é".encode())]
    assert [t.decode() for _, t in chat_format.read_turns(got[1]["text"].encode())] == [turns[0][3], "", "<\\|x"]
    assert len(got[1]["loss"]) == 2 and None in got and chat_format.conversation_digests(frame).count() == 3
    assert chat_format.conversation_digests(frame.limit(0)).isEmpty()


def test_globs_and_site_rules(spark):
    urls = [("http://A.Example.ORG/es/x?q", "block"), ("https://x.com/fr/", "allow"), ("http://x.com/de/1", "block"), ("http://evil.net/x.com/de/", "allow"), (None, "allow"), ("http://spam.net/", "block")]
    frame = spark.createDataFrame([(u, v) for u, v in urls], "url string, want string")
    assert url_filter.judge_urls(frame).where("verdict != want").isEmpty()


def test_token_shards_hold_the_tokenizer_s_ids(spark, docs, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    # made-up texts that hold the tokenizer's own mark for the end of a text
    marked = ["one <|endoftext|> two", "<|endoftext|>", "a<|endoftext|><|endoftext|>\n b\u3000 c", "<|endof", "text|> d"]
    texts = [*_texts(), *marked]
    more = spark.createDataFrame([(i, t) for i, t in enumerate(texts) if t in marked], "doc_id long, text string")
    token_shards.write_token_shards(docs.select("doc_id", "text").union(more), f"{scratch}/shards", path)
    rows = [r.asDict() for r in spark.read.parquet(f"{scratch}/shards").orderBy("shard").collect()]
    tokenizer = Tokenizer.from_file(path)
    for row in rows:
        shard = token_shards.TokenShard(row)
        for key in shard.keys.tolist():
            start, end = shard.span(int(shard.documents(np.array([key]))[0]))
            assert shard.ids[start:end].tolist() == [*tokenizer.encode(texts[key] or "", add_special_tokens=False).ids, token_shards.END_ID]
    keys = np.arange(0, 50_000, 7)
    index = PerfectHash.from_bytes(PerfectHash.build(keys).to_bytes())
    assert sorted(index.find(keys)) == list(range(len(keys))) and (index.find(keys + 1) == ABSENT).all()


def test_words_never_cross_rows():
    _, data, offsets = next(bytetext.runs(pa.array(["ab", "cd", None, " ab"])))
    found = bytetext.words(data, offsets)
    assert found.row.tolist() == [0, 1, 3] and found.hash[0] == found.hash[2] != found.hash[1]
