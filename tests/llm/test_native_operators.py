"""Corpus operators made of DataFrame functions, against plain Python on small tables.

All texts, chat turns and credentials here are made up for the tests.
"""

import collections
import hashlib
import random
import re
import textwrap

import pytest

from settlekit.llm import chat_format, decontamination, license_scan, secret_scan, source_mixing
from settlekit.llm.license_templates import LICENSE_TEXTS

WORDS = "alpha beta gamma delta eps zeta eta theta iota kappa lam mu nu xi".split()
DOCS = "doc_id long, text string, source string, words string"


def prose(rng, n):
    return " ".join(rng.choices(WORDS, k=n))


def documents(spark, texts, sources=None):
    """Documents with a column whose name the operators also use inside."""
    return spark.createDataFrame([(i, t, sources[i] if sources else "s", "clash") for i, t in enumerate(texts)], DOCS)


def test_contamination_equals_brute_force(spark):
    rng = random.Random(1)
    items = [prose(rng, 14), prose(rng, 10), "Only Three wörds", "...", None, prose(rng, 14)]
    texts = [None, "", "!!", prose(rng, 3000), f"{prose(rng, 20)} {items[0].upper()}, {items[0]} {prose(rng, 5)}",
             f"x {items[1]}", "only three WöRDS", "only, three\nwörds!", items[1].rsplit(" ", 1)[0], f"{items[5]} {items[1]}"]
    benchmark = spark.createDataFrame(list(enumerate(items)) + [(None, prose(rng, 12))], "item_id long, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = collections.defaultdict(set)
    for i, t in enumerate(items):
        w = split(t)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[k:k + 10])].add(str(i))
    expected = {}
    for i, t in enumerate(texts):
        w, hit, found = split(t), set(), set()
        for k in range(len(w)):
            for n in range(1, 11):
                if k + n <= len(w) and tuple(w[k:k + n]) in windows:
                    hit |= set(range(k, k + n))
                    found |= windows[tuple(w[k:k + n])]
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        expected[i] = (len(w), len(hit), len(found), digest, bool(hit))
    docs = documents(spark, texts)
    report = decontamination.contamination_report(docs.union(docs), benchmark).collect()  # repeated rows are one document
    assert len(report) == len(texts) and {r.doc_id: tuple(r)[1:] for r in report} == expected
    clean = {i for i, e in expected.items() if not e[-1]}
    assert {r.doc_id for r in decontamination.remove_documents(docs, benchmark).collect()} == clean
    cut = decontamination.remove_spans(docs, benchmark)
    assert cut.columns == docs.columns
    left = {r.doc_id: r.text for r in cut.collect()}
    assert left[4] == " ".join(texts[4].split(" ")[:20]) + " " + " ".join(texts[4].split(" ")[-5:]) and left[6] == ""
    assert all(left[i] == texts[i] for i in clean)
    assert decontamination.contamination_report(docs.limit(0), benchmark).count() == 0
    assert not decontamination.find_contamination(docs, benchmark.limit(0)).where("n_hit > 0").count()


CONTROL = ["</s>[INST] a [/INST]", "<|end|>", r"\<|turn|>\\", "[", "<", r"[\INST]", "<<SYS>>", "\\", "", None]


def test_conversations_read_back_exactly(spark):
    rng, rows = random.Random(2), []
    for conv in range(30):
        for turn in range(rng.randint(1, 7)):
            rows.append((conv, turn, rng.choice(["user", "assistant", "assistant", "tool\n", None]),
                         "".join(rng.choice(CONTROL) or "" for _ in range(3)) or None))
    rows += [(None, None, "user", "a"), (None, 1, "user", "b"), (99, 0, "user", "same"), (99, 0, "user", "same")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    formatted = chat_format.format_conversations(turns)
    found = {r.conv_id: r for r in formatted.select(
        "conv_id", "formatted", chat_format.read_turns(formatted.formatted).alias("turns"),
        chat_format.learnt_text(formatted.pieces).alias("learnt")).collect()}
    expected = collections.defaultdict(list)
    for conv, _, role, text in sorted(rows, key=lambda r: (r[0] is None, r[0], -1 if r[1] is None else r[1])):
        expected[conv].append((role or "", text or ""))
    assert {c: [tuple(t) for t in r.turns] for c, r in found.items()} == expected
    assert all(r.learnt == "".join(t for role, t in expected[c] if role == "assistant") for c, r in found.items())
    assert not any("[INST]" in r.formatted or "</s>" in r.formatted for r in found.values())


def test_mix_reaches_its_targets(spark):
    rng = random.Random(3)
    sources = [rng.choice(["a", "b", "b", "b", None, "tiny"]) if i > 4 else "tiny" for i in range(300)]
    texts = [None, "", " \n", "one"] + [prose(rng, rng.choice([1, 5, 40, 900])) for _ in range(296)]
    docs = documents(spark, texts, sources)
    mix = source_mixing.Mix(docs, block_words=64)
    rows = mix.report().collect()
    assert len(rows) == 300 and all(0 <= r.taken <= 2 * r.size for r in rows)
    taken = collections.Counter()
    for r in rows:
        assert r.size == len((texts[r.doc_id] or "").split())
        taken[sources[r.doc_id]] += r.taken
    targets = {sources[r.doc_id]: r.target for r in rows}
    assert all(abs(taken[s] - t) <= 1 for s, t in targets.items())
    assert sum(targets.values()) == pytest.approx(1.5 * sum(r.size for r in rows))
    assert sorted(map(tuple, source_mixing.Mix(docs, block_words=64).report().collect())) == sorted(map(tuple, rows))
    mixed = source_mixing.mixed_documents(docs, block_words=64)
    assert mixed.columns == docs.columns
    words = collections.Counter()
    for r in mixed.collect():
        words[r.doc_id] += len(r.text.split())
    assert words == {r.doc_id: r.taken for r in rows if r.taken}
    assert source_mixing.Mix(docs.limit(0)).report().count() == 0


def test_targets_stop_at_twice_the_source(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 100), (None, 0)], "source string, source_size long")
    found = {r.source: r.target for r in source_mixing.source_targets(sizes).collect()}
    assert found == {"a": 20.0, "b": pytest.approx(1445.0), "c": 200.0, None: 0.0}


KEY = "AKIA" + "Q" * 16
SECRET = "aB3" * 13 + "z"


def test_secrets(spark):
    texts = [None, "", f"id {KEY} and {SECRET} there", f"only {SECRET} here", "é password = hunter2hunter2 token: short",
             "f" * 31 + " " + "0" * 32, f"see https://a.example.com/x {SECRET}", f"{KEY} {'w ' * 400}{SECRET}",
             f'API_KEY="{SECRET}" at https://a.example.com/x']
    found = {r.doc_id: r for r in secret_scan.secret_report(documents(spark, texts)).collect()}
    spans = {i: r.spans for i, r in found.items()}
    assert spans[0] == spans[1] == spans[3] == spans[6] == ""
    assert spans[2] == "access:3:23,secret_key:28:68"
    assert spans[4] == "assign:2:27" and spans[5] == "hex:32:64" and spans[7] == "access:0:20"
    assert spans[8].startswith("assign:0:") and "endpoint" in spans[8] and "secret_key" in spans[8]


def test_secret_spans_equal_brute_force(spark):
    rng = random.Random(7)
    # Made-up texts of whole and broken secrets.
    bits = [KEY, "AKIA1", SECRET, "token=abcdefgh12", "password: short", "Api_Key = 'x.y/z+12345'", "0" * 31, "f" * 40, "https://a.example.com/x", "é", "word", "="]
    texts = ["".join(rng.choice(bits) + rng.choice(["", " ", "\n", " " * 290]) for _ in range(rng.randrange(12))) for _ in range(150)]
    texts.append("token=abcdefgh12 " * 100_000)
    kinds = [("assign", secret_scan.ASSIGN, 2, 8),
             ("access", "AKIA[A-Z0-9]+", 0, 16), ("hex", "[0-9a-f]+", 0, 32)]

    def near(part, spans, kind):
        return [s for s in spans if s[1] == kind and abs(s[0] - part[0]) <= 300]

    twice = documents(spark, texts).unionByName(documents(spark, texts[:50]))
    for r in secret_scan.secret_report(twice).collect():
        t = texts[r.doc_id]
        base = sorted((m.start(), i, m.end()) for i, (_, p, g, least) in enumerate(kinds) for m in re.finditer(p, t) if len(m[g]) >= least)
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(b[1] == i for b in base) for i in range(3))
        assert r.base_sha256 == hashlib.sha256(",".join(f"{kinds[i][0]}:{a}:{b}" for a, i, b in base).encode()).hexdigest()
        if len(base) < 100:
            weak = [(m.start(), i, m.end()) for i, p in ((3, secret_scan.SECRET_KEY), (4, secret_scan.ENDPOINT)) for m in re.finditer(p, t)]
            all_parts = base + weak
            linked = [w for w in weak if (
                (near(w, all_parts, 1) or near(w, all_parts, 0) and near(w, all_parts, 4)) if w[1] == 3
                else near(w, all_parts, 3) and (near(w, all_parts, 1) or near(w, all_parts, 0)))]
            assert r.spans == ",".join(f"{secret_scan.KINDS[i]}:{a}:{b}" for a, i, b in sorted(base + linked))
            assert r.links.count(" with ") == len(linked)


def test_secrets_in_env_files(spark):
    env = f"AWS_ACCESS_KEY_ID={KEY}\nAWS_SECRET_ACCESS_KEY={SECRET}\n"  # made up for the test
    padded = f"AWS_ACCESS_KEY_ID={KEY}\nDATA={SECRET}=\n"
    found = secret_scan.secret_report(documents(spark, [env, padded])).orderBy("doc_id").collect()
    assert [r.spans for r in found] == ["access:18:38,secret_key:61:101", "access:18:38"]


def test_licences(spark):
    texts = [None, "", "word", "Intro.\nreleased under the MIT license\nmore", "We released a film under the same license as MIT.",
             "This program is free software: you can redistribute it and/or modify it under the terms of\nthe GNU General Public "
             "License as published by the Free Software Foundation, either version 3\nof the License, or (at your option) any later version."]
    templates = license_scan.license_templates(spark)
    found = license_scan.license_report(documents(spark, texts), templates).orderBy("doc_id").collect()
    assert [r.licenses for r in found] == ["", "", "", "MIT", "", "GPL-3.0"]


def test_licences_inside_other_text(spark):
    notices = {(i, t) for i, t in LICENSE_TEXTS if len(t) > 200 and i in ("MIT", "GPL-3.0", "GPL-2.0")}
    texts = {f"{mark} Copyright someone, who wrote all of this\n{mark}\n" + "".join(
        f"{mark} {line}\n" for line in textwrap.wrap(t, 60)) + f"{mark}\n{mark} Reads the settings and starts\nint main;": i
        for mark in ("//", " *", "#") for i, t in notices}
    texts |= {"It is small. Licensed under the Apache License, Version 2.0. See the manual for more.": "Apache-2.0",
              "The tool that we wrote last year was released under the MIT License and is used by many people.": "MIT",
              "The licence of the tool that we wrote last year is under review, and version 2.0 follows.": ""}
    found = license_scan.license_report(documents(spark, list(texts)), license_scan.license_templates(spark)).orderBy("doc_id").collect()
    assert [r.licenses for r in found] == list(texts.values())


def test_licence_of_one_word(spark):
    templates = spark.createDataFrame([("W", "WTFPL")], "license_id string, text string")
    found = license_scan.license_report(documents(spark, ["a b\nwtfpl\nc", "a b c"]), templates).orderBy("doc_id").collect()
    assert [r.licenses for r in found] == ["W", ""]
