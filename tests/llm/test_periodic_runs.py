"""Periodic runs against a search over all periods. All texts are made up."""

import random

import numpy as np

from settlekit.llm import periodic_runs as P


def all_runs(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        equal = [a == b for a, b in zip(words, words[period:])] + [False]
        start = None
        for i, same in enumerate(equal):
            if same and start is None:
                start = i
            elif not same and start is not None:
                length = i - start + period
                part = words[start : start + length]
                if length >= max(6, 4 * period) and not any(
                        part[q:] == part[:-q] for q in range(1, period)):
                    found.append((start, length, period))
                start = None
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_a_search_over_all_periods():
    random.seed(3)
    for _ in range(1500):
        words = [random.randrange(random.choice([1, 2, 3, 5])) for _ in range(random.randrange(70))]
        if words and random.random() < 0.6:
            first = random.randrange(len(words))
            period = 1 + random.randrange(max(1, (len(words) - first) // 3))
            words[first:] = [words[first + i % period] for i in range(len(words) - first)]
        runs, rest = P.without_repeats(" ".join(map(str, words)))
        assert runs == all_runs(words)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert rest == " ".join(str(w) for i, w in enumerate(words) if i not in dropped)


def test_suffixes_with_equal_first_words_are_neighbours():
    words = np.array([0, 1, 0, 1, 0, 1, 0, 1, 0, 1, 2, 0, 1, 0, 1])
    starts, levels = P.suffix_order(words)
    assert len(starts) == 14  # all but the 2, which occurs once
    shared = P.shared_words(starts, levels)
    for length in (1, 2, 3, 4):
        groups = [tuple(words[i : i + length]) for i in starts]
        assert sum(a != b for a, b in zip(groups, groups[1:])) == len(set(groups)) - 1
        assert [n >= length for n in shared] == [a == b and len(a) == length for a, b in zip(groups, groups[1:])]


def test_odd_rows(spark):
    menu = "Home News Contact " * 50_000
    rows = [(1, None, 5), (2, "", 5), (3, "a b c", 5), (3, "a b c", 5), (None, "no no no no no no", 5), (5, menu, 5)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = sorted(P.run_report(frame).collect(), key=lambda r: r.doc_id or 0)
    assert [(r.doc_id, r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in got] == [
        (None, 1, 0, 6, 1, 6000), (1, 0, None, None, None, None), (2, 0, None, None, None, None),
        (3, 0, None, None, None, None), (3, 0, None, None, None, None), (5, 1, 0, 150_000, 3, 50_000_000)]
    texts = {r.doc_id: r.text for r in P.collapsed_documents(frame).collect()}
    assert texts[5] == "Home News Contact" and texts[None] == "no" and texts[1] == ""
    assert P.run_report(frame.limit(0)).count() == 0
