"""Corpus operators with numpy or Arrow inside tasks: round trips, brute force and held-out accuracy.

All texts and pages here are made up for the tests.
"""

import collections
import os
import random
import re
import tempfile
import zlib

import numpy as np
import pyarrow as pa
import pytest

from settlekit.llm import main_text, near_duplicates, quality_classifier, quality_rules, token_files
from settlekit.llm.labelled_pages import labelled_pages

WORDS = [f"{a}{b}" for a in "bcdfghklmnprst" for b in ("ale", "ora", "uni", "est", "ick", "ong")]


def prose(rng, n):
    return " ".join(rng.choices(WORDS, k=n))


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", "clash") for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, bands string")


def test_signatures_estimate_weighted_jaccard():
    rng = np.random.default_rng(0)
    a = rng.integers(0, 2**60, 200).astype(np.uint64)
    one, two = np.concatenate([a, a[:60], a[:60], a[:30]]), np.concatenate([a[30:], a[:90]])
    x, y = collections.Counter(one.tolist()), collections.Counter(two.tolist())
    expected = sum((x & y).values()) / sum((x | y).values())
    signature = near_duplicates.bag_min_hash(np.concatenate([one, two]), np.repeat([0, 1], [len(one), len(two)]), 2, 4096)
    assert abs((signature[0] == signature[1]).mean() - expected) < 0.04


def test_near_duplicate_groups_equal_brute_force(spark):
    rng, texts = random.Random(4), [None, "", "...", "one two", "One, two!", "one three", "", None]
    common = prose(rng, 120)
    for _ in range(12):
        words = prose(rng, 150).split()
        for edits in (0, 0, 1, 2, 4, 9):
            copy = list(words)
            for _ in range(edits):
                copy[rng.randrange(150)] = "edit" + str(rng.random())[2:]
            texts.append(" ".join(copy))
        texts.append(common + " " + prose(rng, 40))  # alike, but below the similarity
    shingle = lambda w: collections.Counter(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4)))
    bags = [shingle("".join(c if c.isalnum() else " " for c in (t or "").lower()).split()) for t in texts]
    group = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if () not in bags[a] and () not in bags[b] and (
                    sum((bags[a] & bags[b]).values()) >= 0.8 * sum((bags[a] | bags[b]).values())):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    docs = documents(spark, texts)
    found = near_duplicates.near_duplicate_groups(docs)
    assert {r.doc_id: r.group_id for r in found.collect()} == dict(enumerate(group))
    kept = near_duplicates.first_of_each_group(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(group)
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0


def test_token_shards_round_trip(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(5)
    texts = [None, "", " ", "a  b", "a \n b", "x\n", "don't  's <|endoftext|>", "é b  c", "a b\t", prose(rng, 5000)]
    texts += [prose(rng, 60) for _ in range(40)]
    out = tempfile.mkdtemp(prefix="tokens-") + "/shards"
    token_files.write_token_shards(documents(spark, texts).repartition(3), out, path)
    found = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_files.token_shard_index(spark, out).collect()}
    tokenizer, start = Tokenizer.from_file(path), 0
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert found[i] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_each_piece_of_a_text_is_encoded_once(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(8)
    parts = ["a", "The", "'", "'s", "'re", " ", "  ", "\n", "\r\n", ".", "-", "5", "é", "ñ", "\u00a0", "\u2003", "\u3000", "“", "中",
             "\u0301", "😀", "\x1c", "²", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(4000)] + [None, ""]
    encoder = token_files.TextEncoder(path)
    monkeypatch.setattr(token_files, "REMEMBERED_PIECES", 500)
    for some in (texts[:1000], texts[1000:3000], texts[3000:]):  # what is remembered is cut down in between
        ids, lengths = encoder.encode(pa.array(some, pa.string()))
        want = encoder.tokenizer.encode_batch([t or "" for t in some], add_special_tokens=False)
        assert [x.tolist() for x in np.split(ids, np.cumsum(lengths)[:-1])] == [e.ids for e in want]
    encoder = token_files.TextEncoder(path)
    encoder.encode(pa.array(["of one, of two. of one\nof two", " one. two, of"]))
    assert set(encoder.known) == {b"of", b" one", b",", b" of", b" two", b".", b"\n"}


def test_words_beyond_ascii_are_only_merged(monkeypatch):
    encoder = token_files.TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    letters, rng = [chr(c) for c in range(0xC0, 0x500) if chr(c).isalpha()], random.Random(9)
    words = letters + ["".join(rng.choices(letters, k=rng.randrange(2, 9))) for _ in range(3000)]
    text = " ".join(words) + "\n" + "\n".join(words)
    whole, split = encoder._whole, []
    monkeypatch.setattr(encoder, "_whole", lambda texts: split.extend(texts) or whole(texts))
    assert encoder.encode(pa.array([text]))[0].tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert split == ["\n"]


def test_pieces_that_recur_stay_remembered(monkeypatch):
    encoder = token_files.TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    monkeypatch.setattr(token_files, "REMEMBERED_PIECES", 3)
    for text in ("one two", "one three four", "five six"):
        encoder.encode(pa.array([text]))
    assert set(encoder.known) == {b"one", b"five", b" six"}


def test_compression_is_exact_and_reads_ranges():
    rng = np.random.default_rng(6)
    ids = np.concatenate([np.tile(rng.integers(0, 50, 40), 60), np.full(999, 7), rng.integers(0, 50, 500)]).astype(np.uint32)
    ends = np.array([0, 0, 1, 1500, 2400, len(ids)])
    symbols, symbol_ends, rules = token_files.compress(ids, ends, 50)
    lengths = token_files.expansion_lengths(rules, 50)
    assert len(symbols) < len(ids) / 2
    assert (token_files.expand(symbols, rules, lengths, 50) == ids).all()
    for a, b, c, d in zip(ends, ends[1:], symbol_ends, symbol_ends[1:]):
        assert (token_files.expand(symbols[c:d], rules, lengths, 50) == ids[a:b]).all()
    assert (token_files.id_range(symbols, rules, lengths, 50, 1234, 2345) == ids[1234:2345]).all()
    assert not len(token_files.compress(ids[:0], np.array([0]), 50)[0])


def test_long_repeats_are_compressed():
    passage = np.random.default_rng(7).permutation(1024).astype(np.uint32)
    ids, ends = np.tile(passage, 20), np.arange(1, 21) * 1024
    symbols, symbol_ends, rules = token_files.compress(ids, ends, 1024)
    lengths = token_files.expansion_lengths(rules, 1024)
    assert len(symbols) <= 40 and lengths.max() > 500
    assert (token_files.expand(symbols, rules, lengths, 1024) == ids).all()


def test_classifier_on_held_out_documents(spark):
    rng = random.Random(7)
    good = [prose(rng, rng.randint(8, 200)).capitalize() + "." for _ in range(300)]
    bad = [" ".join(f"{w}{rng.choice(['***', '$$$'])}" for w in prose(rng, rng.randint(8, 200)).split()) for _ in range(100)]
    docs = documents(spark, good + bad + [None, ""])
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(400)] + [(7777, 1), (400, None)], "doc_id long, quality int")
    model = quality_classifier.train(docs, labels)
    rows = quality_classifier.score_documents(docs, model).collect()
    assert len(rows) == 402 and all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3) for r in rows)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    held_out = [r for r in rows if r.held_out and r.doc_id < 400]
    assert sum(r.predicted == int(r.doc_id < 300) for r in held_out) > 0.97 * len(held_out)
    accepted = quality_classifier.accepted_documents(docs, model)
    assert accepted.columns == docs.columns
    assert {r.doc_id for r in accepted.collect()} == {r.doc_id for r in rows if r.predicted}
    assert quality_classifier.train(docs, labels.limit(0)).scores([np.zeros(0, int)])[0] < 1


def test_quality_rules(spark):
    rng = random.Random(8)
    texts = [None, "", "few words", prose(rng, 300), "a b c d e f a b c d e g h i j", "x\n\nx\n \nx # <b>", prose(rng, 12) + "é z"]
    rows = quality_rules.quality_report(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.n_words for r in rows] == [0, 0, 2, 300, 15, 5, 12]
    assert [r.n_repeat_words for r in rows] == [0, 0, 0, 0, 10, 0, 0]
    assert (rows[5].word_chars, rows[5].n_symbols, rows[5].n_dup_lines) == (7, 3, 1)
    assert [r.base_failed for r in rows] == [True, True, True, False, True, True, False] and rows[3].kept


def test_each_histogram_rejects_a_bad_text(spark):
    rng = random.Random(8)
    common = "the of and to in is that for it as was with".split()
    text = lambda n, often: " ".join(rng.choice(common if rng.random() < often else WORDS) for _ in range(n))
    texts = [text(rng.randrange(130, 250), 0.4) for _ in range(80)]
    texts += [text(200, 0), " ".join(w + "%" * (i % 3 == 0) for i, w in enumerate(text(200, 0.4).split()))]  # made-up bad texts
    rows = quality_rules.quality_report(documents(spark, texts)).orderBy("doc_id").collect()
    good, (no_common, signs) = rows[:80], rows[80:]
    assert all(r.kept for r in good) and not any(r.base_failed for r in rows)
    assert not no_common.kept and no_common.class_distance < 2 * max(r.class_distance for r in good)
    assert not signs.kept and signs.word_distance <= max(r.word_distance for r in good)


@pytest.fixture(scope="module")
def model():
    return main_text.default_model()


def test_main_text_of_unseen_layouts(model):
    right = total = 0
    for page, labels in labelled_pages(100, seed=123):
        found = model.labels(main_text.blocks(page))
        right, total = right + sum(a == b for a, b in zip(found, labels)), total + len(labels)
    assert right > 0.98 * total


def test_main_text_of_pages(spark, model):
    page = ('<html><head><title>T</title><style>p{}</style></head><body><nav><a href="/">Home</a></nav><div class="cookie-notice">We use '
            'cookies.</div><article><h1>Big  &amp; bold</h1><p>First <b>par</b>t.<br>Next<p>Second&copy;<script>"</p>"</script></article>'
            '<div id="comments"><p>Nice post, thank you.</p></div><footer>&copy; me</footer></bod')
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (1, "u", page)], "page_id long, url string, html string")
    found = sorted(main_text.extract_main_text(rows, model).collect())
    text = "Big & bold First part. Next Second©"
    assert [tuple(r) for r in found[:2]] == [(1, "u", text, len(text))] * 2 and [r.n_chars for r in found[2:]] == [0, 0]


def test_hidden_elements_end_at_their_own_tag():
    page = ('<article><h1>T <svg class="icon"/></h1><p>First <svg><title>Icon</title><svg><path/></svg><text>no</text></svg>one.</p>'
            '<script>x = "</iframe></style>"; y = 1</script><template><p>no</p><script>"</template>"</script>no</template>'
            '<noscript><style>p{}</style>no</noscript><p>Last.</p></article>')
    assert [b[0] for b in main_text.blocks(page)] == ["T", "First one.", "Last."]
    assert [b[0] for b in main_text.blocks("<p>a</p><svg><g>no</g><p>no")] == ["a"]


def test_quality_counts_equal_brute_force(spark):
    rng = random.Random(9)
    bits = ["word", "Ünï", "#", "<b>", "a$b", "|", "x" * 40, "the", "\x0b", "\x85"]  # the last is no white space here
    text = lambda n, kinds: "".join(rng.choice(bits[:kinds]) + rng.choice([" ", " ", "\t", "\n", "\n\n"]) for _ in range(n))
    texts = [None, "", "\n", *(text(rng.randrange(60), rng.randint(2, 10)) for _ in range(60)), text(250_000, 10) + "end " * 9]
    split = lambda t: re.findall(r"[^\x20\x09-\x0D]+", t)
    expected = {}
    for i, t in enumerate(texts):
        words, seen, again, places = split(t or ""), set(), 0, collections.defaultdict(list)
        for line in (t or "").split("\n"):
            again += line in seen
            seen |= {line} if split(line) else set()
        for k in range(len(words) - 4):
            places[tuple(words[k:k + 5])].append(k)
        repeated = len({k + j for found in places.values() if len(found) > 1 for k in found for j in range(5)})
        expected[i] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t or "")), again, repeated,
                       len(words) < 10 or 100 * repeated > 20 * len(words))
    docs = documents(spark, texts)
    rows = quality_rules.quality_report(docs.union(docs)).collect()  # repeated rows are each reported
    assert len(rows) == 2 * len(texts)
    assert all(tuple(r)[1:7] == expected[r.doc_id] and not (r.base_failed and r.kept) for r in rows)
    assert quality_rules.quality_report(docs.limit(0)).count() == 0


def test_long_texts_are_compared_whole(spark):
    rng = random.Random(10)
    words = prose(rng, 300_000).split()
    near = [w if i % 60 else "edit" for i, w in enumerate(words)]  # a similarity of about 0.85
    far = words[:180_000] + prose(rng, 120_000).split()
    docs = documents(spark, [" ".join(w) for w in (words, near, far, words)])
    assert {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(docs).collect()} == {0: 0, 1: 0, 2: 2, 3: 0}


def test_features_of_a_text_do_not_depend_on_others():
    rng = random.Random(11)
    texts = [prose(rng, n) + "\n#" for n in (0, 1, 5, 200_000, 3)] + [None, "", "é", "ab"]
    together = quality_classifier.features(pa.array(texts))
    assert all((x == quality_classifier.features(pa.array([t], pa.string()))[0]).all() for x, t in zip(together, texts))
    half = len(texts[3]) // 2
    parts = quality_classifier.features(pa.array([texts[3][: half + 2], texts[3][half:]]))
    trigrams = lambda x: set(x[x < quality_classifier.N_FEATURES - (1 << 15) - 64].tolist())
    assert trigrams(together[3]) == trigrams(parts[0]) | trigrams(parts[1])
