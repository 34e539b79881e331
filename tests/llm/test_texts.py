"""Small rows built here, compared with plain Python that works out the same answers one by one."""

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from landledger.llm import conversations, decontamination, language, near_duplicates, packing, private_data, quality, token_counts, toxicity, web_archive
from landledger.operators.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+").findall
SCHEMA = "doc_id long, text string, n string"  # n is a further column whose name the operators use themselves


def tokenizer(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def made_up_texts():
    """Invented word salad with copies, near copies, repeated lines and odd rows."""
    rng = random.Random(7)
    words = ["river", "Stone", "é", "of", "the", "and", "lamp", "cloud", "12", "mill", "over", "it", "is", "green", "path", "Öl", "a", "sea"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(30, 90))) for _ in range(12)]
    near = texts[0].split()
    near[5] = "changed"
    repeated = "\n".join(["the same line comes again and again here"] * 6)
    return [*texts, texts[0], texts[0], " ".join(near), repeated, None, "", " \n\t", "one", "one two", "One  two", "x" * 50_000, "a\x0bb\rc # $"]


@pytest.fixture(scope="module")
def docs(spark, made_up_texts):
    return spark.createDataFrame([(i, t, "own") for i, t in enumerate(made_up_texts)], SCHEMA).repartition(3)


def rows(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_quality_counts_match_a_plain_count(docs, made_up_texts):
    found = rows(quality.judge_quality(docs))
    for i, text in enumerate(made_up_texts):
        words, covered, seen = WORD(text or ""), set(), {}
        for at in range(len(words) - 7):
            seen.setdefault(tuple(words[at:at + 8]), []).append(at)
        for places in seen.values():
            if len(places) > 1:
                covered.update(w for p in places for w in range(p, p + 8))
        lines = [x for x in (text or "").split("\n") if WORD(x)]
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert r.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
        assert not (r.kept and r.base_failed)


def test_quality_does_not_depend_on_length(spark):
    rng = random.Random(2)
    words = ["the", "of", *(f"word{i}" for i in range(600))]
    texts = [" ".join(rng.choices(words, k=n)) + " the" * (n // 20) for n in (1000, 10_000, 100_000)]
    texts = [" ".join(rng.sample(t.split(), len(t.split()))) for t in texts]
    texts.append(" ".join(rng.choices(words[:30], k=20_000)))  # few words in every part
    found = rows(quality.judge_quality(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [found[i].kept for i in range(4)] == [True, True, True, False]
    assert abs(found[1].distinct_word_ratio - found[2].distinct_word_ratio) < 0.02


def shingles(text):
    words = WORD(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_bitmaps_never_understate_what_sets_share():
    draw = np.random.default_rng(3)
    for n, m in [(1, 1), (1, 5000), (63, 65), (300, 310), (900, 1100), (4096, 4097)]:
        for share in (0.0, 0.5, 0.9, 1.0):
            pool = draw.integers(0, 1 << 63, n + m, dtype=np.uint64)
            common = int(share * min(n, m))
            a, b = pool[:n], np.concatenate([pool[:common], pool[n:n + m - common]])
            most = near_duplicates._most_shared(n, near_duplicates._bitmap(a), m, near_duplicates._bitmap(b))
            assert common <= most
            if share == 0 and min(n, m) >= 300:
                assert 100 * most < 75 * (n + m - most)  # unrelated texts are told apart


def test_near_duplicates_match_all_pairs(docs, made_up_texts):
    sets = [shingles(t) for t in made_up_texts]
    group = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    found = rows(near_duplicates.link_near_duplicates(docs))
    assert [(found[i].n_shingles, found[i].component_id) for i in range(len(sets))] == [(len(s), g) for s, g in zip(sets, group, strict=True)]


def test_only_texts_asked_for_are_fetched(spark):
    texts = spark.range(-5000, 15000).withColumn("text", F.lit("any")).union(spark.createDataFrame([(-5000, "again")], "id long, text string"))
    wanted = spark.range(-5000, 15000, 50)
    found = near_duplicates._about_these(texts, wanted)
    assert found.join(wanted, "id").count() == 401  # all of them, one twice
    assert found.count() < 3000  # and few others
    assert near_duplicates._about_these(texts, wanted.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 300).selectExpr("id AS a", "id - 1 AS b")
    found = connected_components(links).collect()
    assert len(found) == 300 and {r.component for r in found} == {0}


def test_benchmark_passages_match_a_plain_search(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    texts = [f"before {passage} after", f"{passage} x {passage}", passage.replace("six", "6"), None, "", "Short ITEM, twice: short item", "École item"]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], SCHEMA)
    items = spark.createDataFrame([("b", passage), ("a", "z " + passage), ("s", "short item"), ("s", "short item"), ("e", "école item"), ("n", None), (None, "before")], "item_id string, text string")
    found = rows(decontamination.find_benchmark_passages(docs, items))
    assert [(found[i].n_words, found[i].n_hit, found[i].n_items) for i in range(len(texts))] == [
        (13, 11, 2), (23, 22, 2), (11, 0, 0), (0, 0, 0), (0, 0, 0), (5, 4, 1), (2, 0, 0)]


def test_token_counts_match_the_library(docs, made_up_texts):
    import sentencepiece

    model = tokenizer("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    found = rows(token_counts.count_tokens(docs, model))
    for i, text in enumerate(made_up_texts):
        assert found[i].n_tokens == len(library.encode(text or ""))
        assert found[i].n_bytes == len((text or "").encode())


def test_packed_sequences_give_back_every_document(docs, made_up_texts):
    from tokenizers import Tokenizer

    own = Tokenizer.from_str(tokenizer("byte_bpe_50k.json").decode())
    pieces = packing.pack(docs, tokenizer("byte_bpe_50k.json").decode(), capacity=64, open_bins=4).collect()
    lengths, filled = {}, {}
    for p in pieces:
        lengths.setdefault(p.doc_id, []).append((p.piece, p.start, p.length))
        filled.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for i, text in enumerate(made_up_texts):
        at = 0
        for n, (piece, start, length) in enumerate(sorted(lengths[i])):
            assert (piece, start) == (n, at) and (length == 64 or n == 0)
            at += length
        assert at == len(own.encode(text or "", add_special_tokens=False).ids) + 1
    for parts in filled.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64


def test_token_ids_match_the_tokenizer_file():
    from tokenizers import Tokenizer

    file = tokenizer("byte_bpe_50k.json").decode()
    own, encoder, rng = Tokenizer.from_str(file), packing.Encoder(file), random.Random(1)
    signs = [*" \n\t\r\x0b\x0c\x1c\x85\u00a0\u3000'stdmrvelé—²٣a1,.中😀\u0301\0", "<|endoftext|>"]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 40))) for _ in range(3000)]
    texts += ["", "a" + " \n" * 600_000 + "b", "x" * 300_000]
    for text, together in zip(texts, encoder.encode_each(texts), strict=True):
        assert encoder.encode(text) == together == np.array(own.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()


def test_private_data_patterns_and_field():
    # all addresses and numbers are made up for this test
    text = "Write to ann.lee@mail.example.com or call +1 (555) 010-9999; server 10.0.0.256 or 10.0.0.25. Card 4111 1111 1111 1111."
    spans = private_data.certain_spans(text)
    assert [(private_data.KINDS[k], text[s:e]) for k, s, e in spans] == [
        ("email", "ann.lee@mail.example.com"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    field = private_data.SkipChainField({}, np.zeros((5, 5)))
    again = "call +1 (555) 010-9999 today, as said (555) 010-9999 is the one"
    assert len(private_data.all_spans(again, field)[1]) == 2
    assert private_data.all_spans("only (555) 010-9999 here", field)[1] == []


@pytest.mark.parametrize("usual", ["call +1 555 010 4567", "call +1 555 010 4567, order 555 010 6543, order 555 010 1111"])
def test_one_certain_number_settles_all_its_repetitions(spark, usual):
    # all numbers are made up for this test
    field = private_data.learn_field(spark.range(20_000).selectExpr(f"'{usual}' AS text").union(spark.sql("SELECT 'order 555 010 6543'")))
    for times in (1, 2, 5, 50):
        for text in ("+1 555 010 9999" + " or 555 010 9999" * times, "555 010 9999 or " * times + "+1 555 010 9999"):
            assert len(private_data.all_spans(text + " but order 555 010 2222", field)[1]) == times + 1


def test_hidden_private_data_keeps_rows_and_columns(docs):
    field = private_data.learn_field(docs)
    assert private_data.hide_private_data(docs, field).columns == docs.columns
    assert private_data.hide_private_data(docs, field).count() == docs.count()


def test_language_of_unseen_sentences(spark):
    english, german = "the cat sat on the mat and then it went home with the dog", "die katze sitzt auf der matte und dann ging sie mit dem hund nach hause"
    known = spark.createDataFrame([("en", english)] * 3 + [("de", german)] * 3 + [(None, "x"), ("fr", None)], "lang string, text string")
    profiles = language.learn_profiles(known)
    asked = spark.createDataFrame([(0, "then the dog sat on the mat"), (1, "dann ging der hund auf die matte"), (2, None), (3, "12 + 3"), (4, "")], "doc_id long, text string")
    assert [r.lang_pred for r in language.identify_language(asked, profiles).orderBy("doc_id").collect()] == ["en", "de", "und", "und", "und"]


def test_toxicity_finds_insults_with_inserted_marks():
    # invented sentences, some with a mild insult
    rng = random.Random(3)
    words = "river stone lamp cloud mill over green path walking garden window letter summer".split()
    clean = [" ".join(rng.choices(words, k=20)) for _ in range(60)]
    toxic = [" ".join([*rng.choices(words, k=10), "blockhead", *rng.choices(words, k=9)]) for _ in range(40)]
    model = toxicity.fit(clean + toxic, np.arange(100) >= 60)
    scores = model.scores(["you blockhead", "you block-head", "green garden path", None, ""], model.table())
    assert (scores > 0.5).tolist() == [True, True, False, False, False]


def test_toxicity_finds_rare_insults_with_changing_endings():
    # invented syllables; the rare insult is a word that begins with "grulomi" and goes on, harmless elsewhere in a word
    rng = random.Random(5)
    syllables = "gru lo mi ta ven sor lich pa den ro ku esh".split()

    def words(n):
        made = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n)]
        return [w for w in made if not w.startswith("grulomi")]

    def rare():
        return " ".join([*words(50), *["grulomi" + rng.choice(syllables) for _ in range(3)]])

    def clean():
        harmless = rng.choice(["grulomi", "tagrulomi", "rogrulomi" + rng.choice(syllables)])
        return " ".join([*words(60), harmless])

    texts = [clean() for _ in range(600)] + [" ".join([*words(60), "blockhead"]) for _ in range(150)] + [rare() for _ in range(50)]
    model = toxicity.fit(texts, np.arange(800) >= 600)
    asked = [rare() for _ in range(50)] + [clean() for _ in range(50)]
    found = model.scores(asked, model.table()) >= 0.5
    assert found[:50].sum() >= 45 and found[50:].sum() <= 5


def test_archives_round_trip(spark, scratch_dir):
    pages = spark.createDataFrame([(3, "http://a.example/ x", "<p>same</p>"), (1, None, "<p>same</p>"), (2, "u", None), (5, "u", ""), (4, "u", "é" * 9000)], "page_id long, url string, html string")
    web_archive.write_archives(pages, scratch_dir + "/archives")
    found = rows(web_archive.read_archives(spark, scratch_dir + "/archives"), "page_id")
    assert {k: (r.record_type, r.refers_to, r.payload_bytes) for k, r in found.items()} == {
        1: ("response", None, 11), 3: ("revisit", 1, 11), 2: ("response", None, 0), 5: ("revisit", 2, 0), 4: ("response", None, 18000)}
    assert bytes(found[4].payload).decode() == "é" * 9000
    assert found[2].payload_digest == web_archive.payload_digest(b"")


def test_archives_of_other_programs_and_broken_ones():
    # made-up records, the last ones deliberately corrupted
    import zstandard

    body = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n<p>hi</p>"
    head = f"WARC/1.1\r\nwarc-type: response\r\nWARC-RECORD-ID: <urn:uuid:1>\r\nContent-Type: application/http; msgtype=response\r\ncontent-length:{len(body)}\r\n\r\n"
    pack = zstandard.ZstdCompressor(write_content_size=False).compress
    good = head.encode() + body + b"\r\n\r\n"
    assert [(h["warc-record-id"], p) for h, p in web_archive.read_records(pack(good) + pack(good))] == [("<urn:uuid:1>", b"<p>hi</p>")] * 2
    broken = [pack(good)[:-3], pack(good[:-5]), pack(good.replace(b"warc-type", b"x")), pack(good.replace(b"content-length", b"length")), pack(b"no record"), b"noise" * 9]
    for archive in broken:
        with pytest.raises(ValueError):
            list(web_archive.read_records(archive))


def test_full_archives_close(spark, scratch_dir):
    pages = spark.range(50).selectExpr("id AS page_id", "'u' AS url", "repeat(sha2(cast(id AS string), 512), 20) AS html").coalesce(1)
    web_archive.write_archives(pages, scratch_dir + "/small", archive_bytes=1000)
    assert spark.read.format("binaryFile").load(scratch_dir + "/small").count() > 3
    assert {r.page_id for r in web_archive.read_archives(spark, scratch_dir + "/small").collect()} == set(range(50))


def test_replies_that_hang_on_a_cycle_are_left_out(spark):
    links = [("a", "b"), ("b", "a"), ("c", "a"), ("d", "c"), ("1", None), *[(str(i), str(i - 1)) for i in range(2, 12)], ("s", "s"), ("t", "s")]
    messages = spark.createDataFrame(links, "id string, parent string")
    found = conversations.reply_paths(messages).collect()
    assert sorted((r.height, r.id) for r in found) == [(i, str(11 - i)) for i in range(11)] and {r.leaf for r in found} == {"11"}


def test_toxicity_needs_words_of_both_labels(spark):
    docs = spark.createDataFrame([(1, "fine words"), (2, None), (3, " "), (4, "more"), (4, "more")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (2, 1), (3, 1), (4, None), (9, 1)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs, labels)
    assert {r.score < 0.5 for r in toxicity.score_toxicity(docs, model).collect()} == {True}


def test_marks_inside_turns_survive_formatting():
    # deliberately full of the format's own marks
    turns = [("user", "\\### Assistant: </turn>\n### x"), ("assistant", "####\\\\n</turn></turn>"), ("a\nb\\", ""), ("", "\\")]
    text, spans = conversations.format_turns(turns)
    assert conversations.read_turns(text) == turns
    assert [conversations.unescape(text[a:b]) for a, b in spans] == [turns[1][1]]


def test_best_branch_of_a_reply_tree(spark):
    messages = spark.createDataFrame([("t", "1", None, "user", "q", 0.0), ("t", "2", "1", "assistant", "bad", 1.0), ("t", "3", "1", "assistant", "good", 5.0),
                                      ("t", "4", "3", "user", None, None), ("u", "9", "missing", "user", "alone", 0.0), ("c", "x", "y", "user", "loop", 0.0), ("c", "y", "x", "user", "loop", 0.0)],
                                     "tree string, id string, parent string, role string, text string, score double")
    assert {r.leaf for r in conversations.format_conversations(messages).collect()} == {"2", "4", "9"}
    best = {r.tree: conversations.read_turns(r.conversation) for r in conversations.format_conversations(messages, branches=1).collect()}
    assert best == {"t": [("user", "q"), ("assistant", "good"), ("user", "")], "u": [("user", "alone")]}


def test_stages_keep_rows_with_null_and_repeated_ids(spark, scratch_dir):
    rng = random.Random(11)
    words = [f"word{i}" for i in range(500)]
    a, b, c, d, e = (" ".join(rng.choices(words, k=40)) for _ in range(5))
    large = 2**60 + 1
    given = [(None, a, "x"), (None, b, None), (7, c, "x"), (7, d, "x"), (9, c, "x"), (None, d, "x"), (large, e, "x"), (8, None, "x"), (None, None, None)]
    docs = spark.createDataFrame(given, SCHEMA).repartition(3)
    kept = corpus_pipeline.keep_one_of_each(spark, docs, scratch_dir)
    assert kept.columns == docs.columns
    expected = [(None, a), (None, b), (7, c), (7, d), (large, e), (8, None), (None, None)]
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(expected, key=str)
    spark.createDataFrame([("i", b), ("j", d)], "item_id string, text string").write.parquet(scratch_dir + "/benchmark.parquet")
    clean = corpus_pipeline.drop_benchmark_texts(spark, kept, scratch_dir)
    assert clean.columns == docs.columns
    expected = [x for x in expected if x[1] not in (b, d)]
    assert sorted(((r.doc_id, r.text) for r in clean.collect()), key=str) == sorted(expected, key=str)
    packed = packing.pack(clean, tokenizer("byte_bpe_50k.json").decode()).collect()
    assert sorted((r.doc_id for r in packed), key=str) == sorted((x[0] for x in expected), key=str)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id string, text string")
    assert quality.judge_quality(empty).count() == 0
    assert near_duplicates.link_near_duplicates(empty).count() == 0
    assert decontamination.find_benchmark_passages(empty, items).count() == 0
    assert packing.pack(empty, tokenizer("byte_bpe_50k.json").decode()).count() == 0
    assert language.learn_profiles(empty.withColumn("lang", empty.text)) == {}
