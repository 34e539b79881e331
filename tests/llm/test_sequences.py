"""Prefix tries, byte-pair streams and periodic runs against plain versions, on made-up texts."""

import hashlib
import os
import random
import re
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from landledger.llm import byte_pairs, periodic_runs
from landledger.llm.prefix_trie import prefix_trie
from landledger.llm.tree_totals import subtree_totals


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as file:
        return file.read()


def test_streamed_tokens_equal_the_library(tokenizer):
    library, pairs = Tokenizer.from_str(tokenizer), byte_pairs.BytePairs(tokenizer)
    random.seed(3)
    parts = ["'s", "'ll", " ", "  ", "\n", "the", "ing", "é", "漢字", "1", "!!", "<|endoftext|>", "<|end", "\xa0", "🙂", "\x1c"]
    texts = ["".join(random.choices(parts, k=random.randint(0, 30))) for _ in range(3000)]
    long = ["x" * 200_000, "a.b'c" * 40_000, " " * 150_000 + "z", "漢" * 60_000, "".join(random.choices("etaoin", k=150_000)), "th" * 40_000 + " end"]
    for text in texts + long:
        ids = [i for block in pairs.encode(text) for i in block]
        assert ids == library.encode(text, add_special_tokens=False).ids
        assert "".join(pairs.decode([i] for i in ids)) == text


def test_texts_encoded_together_equal_the_library(tokenizer):
    library, pairs = Tokenizer.from_str(tokenizer), byte_pairs.BytePairs(tokenizer)
    random.seed(8)
    parts = ["'s", "'ll", "'", " ", "  ", "\n", "\t", "the", "ing", "aaaa", "é", "漢字", "½", "1", "!!", "<|endoftext|>", "\xa0", "🙂", "\x1c", "\0", "w" * 300]
    texts = [None, "", *("".join(random.choices(parts, k=random.randint(0, 30))) for _ in range(5000)), "one two's " * 9000]
    for text, blocks in zip(texts, pairs.encode_each(texts), strict=True):
        assert [i for block in blocks for i in block] == library.encode(text or "", add_special_tokens=False).ids


def test_a_word_is_merged_once_for_all_texts(tokenizer, monkeypatch):
    pairs, merged = byte_pairs.BytePairs(tokenizer), []
    together = pairs._merged_together
    monkeypatch.setattr(pairs, "_merged_together", lambda data, lengths: merged.append(len(lengths)) or together(data, lengths))
    monkeypatch.setattr(pairs, "_merged", lambda data: pytest.fail("merged a word by itself"))
    for _ in range(2):
        assert len(list(pairs.encode_each(["some words and some more"] * 50))) == 50
    assert merged == [6]  # "some", " words", " and", " some", " more" and the line feed between texts


def test_tokens_are_final_after_the_lookahead():
    merges = [(b"a", b"b"), (b"c", b"a"), (b"b", b"c")]
    assert byte_pairs.sufficient_lookahead([]) == 0
    assert byte_pairs.sufficient_lookahead(merges) == 3  # a "b" after "bca" leaves "c" to the first "b"
    with pytest.raises(ValueError):
        byte_pairs.sufficient_lookahead([(b"ab", b"c")])


def test_round_trips_of_odd_rows(spark, tokenizer):
    docs = spark.createDataFrame([(1, None, 0), (2, "", 0), (2, "Ça <|endoftext|> ira", 0), (None, " a b", 0)], "doc_id long, text string, n_tokens int")
    rows = {(r["doc_id"], r["n_tokens"]): r for r in byte_pairs.digest_round_trip(docs, tokenizer).collect()}
    ids = Tokenizer.from_str(tokenizer).encode("Ça <|endoftext|> ira", add_special_tokens=False).ids
    assert rows[2, len(ids)]["ids_sha256"] == sha(",".join(map(str, ids))) and rows[2, len(ids)]["decoded_sha256"] == sha("Ça <|endoftext|> ira")
    assert rows[1, 0]["ids_sha256"] == rows[2, 0]["decoded_sha256"] == sha("") and (None, 2) in rows
    back = byte_pairs.decode_ids(byte_pairs.encode_texts(docs, tokenizer), tokenizer).collect()
    assert [r["decoded"] for r in back] == ["", "", "Ça <|endoftext|> ira", " a b"]
    assert byte_pairs.digest_round_trip(docs.limit(0), tokenizer).count() == 0


def plain_runs(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i - start + q >= max(6, 4 * q):
                found.setdefault((start, i - start + q), q)
            i += 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_a_plain_search(spark):
    random.seed(4)
    texts = [None, "", " \n", "a", "A a " * 9, "x " * 5, "x " * 6, "ab c " * 20_000, "a b c d e f g h " * 3 + "a b c d e f g h"]
    for _ in range(1500):
        words = random.choices("aBcdefghijklmnopqrstuvwxyz"[:random.choice([1, 2, 3, 26])], k=random.choice([5, 20, 60, 200]))
        for _ in range(random.randint(0, 3)):
            at, q = random.randint(0, len(words)), random.randint(1, 25)
            words[at:at] = (words[at:at + q] * 7)[:random.randint(0, 6 * q)]
        texts.append("".join(w + random.choice([" ", "\n", "\t "]) for w in words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in periodic_runs.collapse_runs(docs).collect()}
    for i, text in enumerate(texts):
        if i == 7:
            assert got[i]["collapsed"] == "ab c" and got[i]["length"] == 40_000
            continue
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words)
        dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
        assert got[i]["runs_sha256"] == sha("".join(f"{s},{n},{q}\n" for s, n, q in runs)), text
        assert got[i]["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in dropped)
        best = max(runs, key=lambda r: (r[1], -r[0], -r[2]), default=(None,) * 3)
        assert (got[i]["start"], got[i]["length"], got[i]["period"]) == best
    assert periodic_runs.digest_runs(docs.limit(0)).count() == 0


def test_totals_of_a_long_chain_and_a_wide_star(spark):
    chain = [(i, i - 1 if i else None, 1 if i < 299 else 0, i) for i in range(300)]
    star = [(1000, None, 500, 1)] + [(i, 1000, 0, 1) for i in range(1001, 1501)]
    tree = spark.createDataFrame(chain + star, "id long, parent long, n_children long, v long")
    got = {r["id"]: r["v"] for r in subtree_totals(tree, ["v"]).collect()}
    assert got == {i: sum(range(i, 300)) for i in range(300)} | {1000: 501} | dict.fromkeys(range(1001, 1501), 1)


def test_trie_equals_a_plain_one(spark):
    random.seed(6)
    turns, talks = [], {c: [] for c in range(60)}
    for c in range(60):
        for t in range(random.randint(0, 7)):
            talks[c].append((random.choice(["user", None]), random.choice(["hé", "no", None])))
            turns.append((c, t if t else None, *talks[c][-1], "extra"))
    turns += [(99, t, "user", "same", "") for t in range(400)]
    talks[99] = [("user", "same")] * 400
    members = defaultdict(list)
    for c, talk in talks.items():
        for d in range(len(talk) + 1):
            members[tuple((r or "", t or "") for r, t in talk[:d])].append(c)
    want, below = {}, defaultdict(lambda: [0, 0, 0])
    for node in sorted(members, key=len, reverse=True):
        children, leaves, saved = below[node]
        leaves, saved = leaves or 1, saved + (len(members[node]) - 1) * len((node[-1][1] if node else "").encode())
        ends = ",".join(str(c) for c in sorted(members[node]) if len(talks[c]) == len(node))
        want[min(members[node]), len(node)] = (min(members[node[:-1]]) if node else None, len(members[node]), children, leaves, saved, sha(ends))
        if node:
            below[node[:-1]] = [below[node[:-1]][0] + 1, below[node[:-1]][1] + leaves, below[node[:-1]][2] + saved]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, node string")
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    got = {(r["conv_id"], r["depth"]): tuple(r)[2:] for r in prefix_trie(table, ids).collect()}
    assert got == want
    assert prefix_trie(table.limit(0)).count() == 0
