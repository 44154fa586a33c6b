"""License notices, periodic runs and conversation repair against plain versions of the same definitions.

All texts and chat turns are made up for the tests."""

import hashlib
import random
import re

import pytest

from vivarium.llm import conversation_repair, license_scan, periodic_runs, queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_notices_match_a_plain_comparison_of_every_line_with_every_template(spark):
    rng = random.Random(3)
    vocabulary = sorted({w for _, t in license_scan.TEMPLATES for w in t.lower().replace(".", " ").split()}) + ["stone", "é", "river", "İ"]
    line = lambda: " ".join(rng.choice(vocabulary) for _ in range(rng.randint(0, 14)))
    texts = ["\n".join(line() for _ in range(rng.randint(0, 5))) for _ in range(300)]
    for _, template in license_scan.TEMPLATES:
        words = template.split()
        texts += [template, template.upper() + "!", "Note: " + ", ".join(words[::-1]), " ".join(words[: len(words) // 2])]
    texts += ["CC-BY, cc by\ncc\nby", "all rights ereserved all rights\nreserved", "General  Public, LICENSE", "ccé by", None, "", "\n \n"]
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    expected = []
    for key, text in enumerate(texts):
        words, places, phrases = split(text or ""), [], set()
        for phrase, label in license_scan.PHRASES.items():
            size = len(phrase.split())
            found = [i for i in range(len(words)) if words[i : i + size] == phrase.split()]
            places += found
            phrases |= {label} if found else set()
        shares = {}
        for own in map(set, map(split, (text or "").split("\n"))):
            for label, template in license_scan.TEMPLATES:
                whole = set(split(template))
                if 100 * len(own & whole) >= 80 * len(whole):
                    shares[label] = max(shares.get(label, 0), len(own & whole) / len(whole))
        score = 1.0 if places else max(shares.values(), default=0.0)
        expected.append((key, len(words), sorted(places), sorted(phrases), sorted(shares), score))
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)] + [(0, texts[0], "x")], "doc_id long, text string, words string")
    got = license_scan.scan_licenses(docs).collect()
    assert sorted(map(tuple, got), key=str) == sorted([*expected, expected[0]], key=str)
    assert license_scan.scan_licenses(docs.limit(0)).count() == 0


def test_a_line_is_found_once_with_its_share(spark):
    docs = spark.createDataFrame([(7, "Title\nReleased under the M.I.T. License\nReleased now under the MIT license")], "doc_id long, text string")
    found = license_scan.matching_lines(docs, ["doc_id"], templates=[("mit", "released under the mit license")]).collect()
    assert [tuple(r) for r in found] == [(7, 1, "mit", 0.8), (7, 2, "mit", 1.0)]


def plain_runs(words):
    """All runs by comparing the words with themselves at every distance."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(12, 2 * period) and end > start:
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted(((a, b - a, p) for (a, b), p in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_match_a_comparison_at_every_distance(spark):
    rng = random.Random(4)
    texts = [None, "", "\n ", "a " * 11, "a " * 12, "a\tb\n" * 300, "x " + "a b c d e f " * 2 + "a g"]
    fibonacci = ["a", "b"]
    while len(fibonacci[-1]) < 300:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    texts.append(" ".join(fibonacci[-1]))
    for _ in range(300):
        words = [str(rng.randrange(rng.choice([1, 2, 3, 40]))) for _ in range(rng.choice([10, 40, 200]))]
        start, period = rng.randrange(len(words)), rng.randint(1, 30)
        words = [w if i < start else words[start + (i - start) % period if start + period < len(words) else i] for i, w in enumerate(words)]
        texts.append("  ".join(words + words[: rng.randrange(len(words))]))
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, runs string")
    got = {r.doc_id: r for r in periodic_runs.collapse_runs(docs).collect()}
    digests = {r.doc_id: r for r in queries.text_runs(docs).collect()}
    for key, text in enumerate(texts):
        words = WORD.findall(text or "")
        runs = plain_runs(words)
        assert [tuple(r) for r in got[key].runs] == runs
        gone = {i for a, size, p in runs for i in range(a + p, a + size)}
        left = [w for i, w in enumerate(words) if i not in gone]
        assert got[key].text is None if text is None else WORD.findall(got[key].text) == left
        longest = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        milli = 1000 * longest[1] // longest[2] if runs else None
        lines = "".join(f"{a},{size},{p}\n" for a, size, p in runs)
        expected = (key, len(runs), *longest, milli, hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(" ".join(left).encode()).hexdigest())
        assert tuple(digests[key]) == expected
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0


def plain_repair(turns):
    """Faults and the cheapest edits, with the whole text of the edits held for every state."""
    counts, marks, seen = dict.fromkeys(["blank", "duplicate", "truncated"], 0), [], set()
    for role, text in turns:
        last = re.sub(r"[\x20\x09-\x0D]+", "", text)[-1:]
        fault = "blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else None
        seen.add((role, text))
        marks.append(fault)
        if fault:
            counts[fault] += 1
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    turn = {"": "user", "s": "user", "u": "assistant", "a": "user"}

    def insert(ways):
        ways = dict(ways)
        for _ in range(3):
            for state, (cost, audit, out) in list(ways.items()):
                new = (cost + 3, audit + "I", out + [turn[state] + ":"])
                ways[turn[state][0]] = min(ways.get(turn[state][0], new), new)
        return ways

    ways = {"": (0, "", [])}
    for (role, text), fault in zip(turns, marks):
        after = {}

        def add(state, way):
            after[state] = min(after.get(state, way), way)

        for state, (cost, audit, out) in insert(ways).items():
            add(state, (cost + 4, audit + "D", out))
            if fault in (None, "truncated"):
                extra = 3 if fault else 0
                add(turn[state][0], (cost + 3 + extra, audit + "R", out + [f"{turn[state]}:{text}"]))
                if (state, role[:1]) in (("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")):
                    add(role[:1], (cost + extra, audit + "K", out + [f"{role}:{text}"]))
        ways = after
    cost, audit, out = min(way for state, way in insert(ways).items() if state in ("", "a"))
    return (*counts.values(), illegal, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest())


def test_repairs_match_a_plain_search(spark):
    rng = random.Random(5)
    roles, texts = ["user", "assistant", "system", "tool", ""], ["Yes.", "No!", "Why?\n", "cut off", "", " \n", "Well. ", "And?"]
    rows, expected = [], {}
    for key in range(400):
        size = rng.choice([1, 2, 3, 5, 9, 40])
        turns = [(rng.choice(roles[: rng.choice([2, 3, 5])]), rng.choice(texts) + str(rng.randrange(9)) * rng.randrange(2) + ".") for _ in range(size)]
        turns = [(r, t[:-1] if rng.random() < 0.3 else t) for r, t in turns]
        numbers = sorted(rng.sample(range(2 * size), size))
        expected[key] = (numbers[-1] - numbers[0] + 1 - size, *plain_repair(turns))
        rows += [(key, n, r, t, "x") for n, (r, t) in zip(numbers, turns)]
    rows += [(400, None, None, None, "x"), (401, 3, "user", "Hi.", "x"), (401, 3, "user", "Hi.", "x"), (401, None, "system", "Be kind.", "x")]
    expected[400] = (0, *plain_repair([(" ", " ")]))
    expected[401] = (0, *plain_repair([("system", "Be kind."), ("user", "Hi."), ("user", "Hi.")]))
    expected[402] = (0, *plain_repair([]))
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")
    ids = spark.createDataFrame([(k,) for k in [*expected, 5, 5]], "conv_id long")
    got = conversation_repair.repair_conversations(turns, ids).collect()
    assert len(got) == len(expected)
    assert {r.conv_id: tuple(r)[1:] for r in got} == expected
    assert conversation_repair.repair_conversations(turns.limit(0), ids).count() == len(expected)
    assert conversation_repair.repair_conversations(turns, ids.limit(0)).count() == 0


@pytest.mark.parametrize("codes, edits", [(b"", (0, "")), (bytes([2, 3] * 5000), (0, "K" * 10000)), (bytes([1]), (4, "D")), (bytes([2]), (3, "KI"))])
def test_cheapest_edits_of_plain_cases(codes, edits):
    assert conversation_repair.cheapest_edits(codes) == edits
