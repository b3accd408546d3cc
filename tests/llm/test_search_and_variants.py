"""Fingerprint groups, ranked search and spelling variants against plain models of their definitions.

All texts are made up for the tests.
"""

import random
import re
import zlib
from collections import Counter
from math import floor, log

import pytest
import xxhash

from tagloom.llm import fingerprints, lexical_search, spelling

ODD = [None, "", " \n\t ", "one", "two words", "É ü x  y \r\n", "again " * 60, "x" * 40_000, "Étude études étude-1 ÷× naïve", "日本 text 日本 123", "~ \x7f !"]


def prose(rng: random.Random, length: int) -> str:
    return " ".join("".join(rng.choices(("ka", "lo", "mi", "ten", "sol", "É", "ñ"), k=rng.randint(1, 4))) for _ in range(length))


@pytest.fixture(scope="module")
def rows():
    """Prose, families of near copies, repeated rows and ids, a null id and odd texts."""
    rng, texts = random.Random(5), []
    for _ in range(12):
        base = prose(rng, rng.randint(30, 200)).split()
        for _ in range(8):
            changed = list(base)
            changed[rng.randrange(len(base))] = "new"
            texts.append(" ".join(changed))
    texts += ODD + [prose(rng, 3000), texts[0], texts[0]]
    return [*enumerate(texts), (3, texts[3]), (3, texts[50]), (None, texts[9]), (None, "alone here today")]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame([(i, t, "extra", 1, 2) for i, t in rows], "doc_id long, text string, word string, n int, print int")


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def reachable(values, linked):
    """For each value, all values reachable over links."""
    groups = []
    for value in values:
        joined = [g for g in groups if any(linked(value, other) for other in g)]
        groups = [g for g in groups if g not in joined] + [{value}.union(*joined)]
    return {value: g for g in groups for value in g}


def test_fingerprint_groups_match_all_pairs(documents, rows):
    prints = [(i, plain_fingerprint(text)) for i, text in rows]
    groups = reachable({p for _, p in prints}, lambda a, b: (a ^ b).bit_count() <= 3)
    least = lambda p: min((i for i, q in prints if q in groups[p] and i is not None), default=None)
    want = Counter((i, f"{p:016x}", least(p)) for i, p in prints)
    got = fingerprints.fingerprint_groups(documents).collect()
    assert Counter((r["doc_id"], f"{r['print'] % (1 << 64):016x}", r["component_id"]) for r in got) == want
    assert len({r["component_id"] for r in got}) < len(rows) - 20


@pytest.mark.parametrize("compared", [0, 4, 500])
def test_links_in_large_buckets_give_the_same_groups(spark, compared):
    rng, values = random.Random(compared), set()
    for _ in range(6):
        centre = rng.getrandbits(64)
        values |= {centre ^ sum({1 << rng.randrange(64) for _ in range(rng.randint(0, 5))}) for _ in range(25)}
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    links = [(r["a"], r["b"]) for r in fingerprints.close_pairs(spark.createDataFrame([(signed(v),) for v in values], "print long"), compared).collect()]
    assert all((a ^ b).bit_count() <= 3 if (a ^ b) >= 0 else ((a ^ b) % (1 << 64)).bit_count() <= 3 for a, b in links)
    both = set(links) | {(b, a) for a, b in links}
    want = reachable(values, lambda a, b: (a ^ b).bit_count() <= 3)
    got = reachable(map(signed, values), lambda a, b: (a, b) in both)
    assert {frozenset(map(signed, g)) for g in want.values()} == {frozenset(g) for g in got.values()}


def plain_terms(text):
    text = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text)


def plain_search(rows, items, most):
    held = [(i, Counter(plain_terms(text))) for i, text in rows]
    held = [(i, own, sum(own.values())) for i, own in held if own]
    count, total = len(held), sum(n for *_, n in held)
    df = Counter(term for _, own, _ in held for term in own)
    found = {}
    for item, text in items:
        scores = []
        for i, own, n in held:
            m = 75 + (25 * n * count) // total
            weight = lambda t: floor(1000 * log((2 * count + 2) / (2 * df[t] + 1)))
            score = sum(weight(t) * (1_000_000_000 * own[t] // (1000 * own[t] + 12 * m)) for t in plain_terms(text))
            if score > 0:
                scores.append((-score, -1 if i is None else i))
        found[item] = [(rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:most], 1)]
    return found


@pytest.mark.parametrize("segment, visit, block", [(2_000_000, 256, 4 << 20), (300, 1, 400)])
def test_search_equals_scoring_every_document(spark, documents, rows, monkeypatch, segment, visit, block):
    monkeypatch.setattr(lexical_search, "SEGMENT", segment)
    monkeypatch.setattr(lexical_search, "FIRST_VISIT", visit)
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block)
    rng = random.Random(1)
    items = [(i, prose(rng, 12)) for i in range(20)] + [(20, rows[7][1]), (21, "new new new"), (22, None), (23, "!"), (24, "日本"), (25, "nowhere-to-be-found")]
    got = {}
    for r in lexical_search.search(documents, spark.createDataFrame(items, "item_id long, text string"), 7).collect():
        got.setdefault(r["item_id"], []).append((r["rank"], -1 if r["doc_id"] is None else r["doc_id"], r["score"]))
    assert {i: sorted(found) for i, found in got.items()} == {i: found for i, found in plain_search(rows, items, 7).items() if found}


def plain_counts(rows, one_in):
    counts = Counter()
    for i, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]+", lambda m: m[0].lower(), run)
            value = zlib.crc32(f"{'' if i is None else i}:{run}".encode())
            if value % one_in == 0:
                run = run[: value % len(run)] + run[value % len(run) + 1 :]
            counts[run] += 1
    return {word: n for word, n in counts.items() if len(word) >= 6 and n >= 5}


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_word_counts_with_damaged_words(documents, rows):
    got = {r["word"]: r["n"] for r in spelling.word_counts(documents, one_in=3).collect()}
    assert got == plain_counts(rows, 3) and len(got) > 100


@pytest.mark.parametrize("tile", [2, 1000])
def test_spelling_variants_match_all_pairs(spark, tile):
    rng = random.Random(tile)
    counts = {"".join(rng.choices(("ab", "é", "ba", "a"), k=rng.randint(4, 7))): rng.choice((5, 6, 30, 150, 800)) for _ in range(400)}
    counts = {word: n for word, n in counts.items() if len(word) >= 6} | {"z" * 9_000: 5, "z" * 9_001: 25, "alone and apart".replace(" ", ""): 9}
    forms, near = {}, {}
    for word, n in counts.items():
        close = sorted((-counts[other], other) for other in counts if one_edit(word, other))
        near[word] = len(close)
        forms[word] = close[0][1] if close and -close[0][0] >= 5 * n else None
    want = {}
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        want[word] = (forms[word], root, n, near[word], counts.get(forms[word]))
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = {r["word"]: tuple(r)[1:] for r in spelling.spelling_variants(table, tile=tile).collect()}
    assert got == want and any(form and form != root for form, root, *_ in want.values())


def test_empty_tables(spark, documents):
    none, items = documents.limit(0), spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert fingerprints.fingerprint_groups(none).count() == 0
    assert lexical_search.search(none, items).count() == lexical_search.search(documents, items.limit(0)).count() == 0
    assert spelling.spelling_variants(spelling.word_counts(none)).count() == 0
