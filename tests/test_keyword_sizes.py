"""Keywords mean the same in small and large dictionaries, whatever letters stand around them."""

import random

import pytest
from pyspark.sql import functions as F

from tagloom.operators import keywords as K
from tagloom.plans import keywords
from tagloom.sources.tables import MESSAGE_COLUMNS

LETTERS = ["İ", "i", "I", "Σ", "σ", "ς", "ß", "K", "k", "北", "京", "a", "A", "b", " ", "_", "7", "😀", "\n", "."]


def fold(text: str) -> str:
    return "".join("σ" if c in "Σς" else c if len(c.lower()) > 1 else c.lower() for c in text)


def scan(text: str | None, names: dict[str, str]) -> list[tuple]:
    """Left to right, the longest keyword at each place that touches no ASCII word character."""
    text = text or ""
    low, hits, at = fold(text), [], 0
    inside = lambda i: 0 <= i < len(text) and text[i].isascii() and (text[i].isalnum() or text[i] == "_")
    while at < len(text):
        ends = [at + len(k) for k in names if low.startswith(k, at) and not inside(at - 1) and not inside(at + len(k))]
        if ends:
            hits.append((at, max(ends), text[at : max(ends)], names[low[at : max(ends)]]))
        at = max(ends, default=at + 1)
    return hits


@pytest.fixture(scope="module")
def texts(spark):
    rng = random.Random(3)
    rows = [(str(i), "".join(rng.choices(LETTERS, k=rng.randint(0, 30)))) for i in range(1500)]
    rows += [("null", None), ("dotted", "İ widget"), ("sigma", "ΟΔΟΣ οδος")]
    return spark.createDataFrame(rows, "row_key string, msg string")


@pytest.mark.parametrize("others", [0, 30_000])
def test_hits_do_not_depend_on_the_size_of_the_dictionary(spark, texts, others):
    rng = random.Random(4)
    names = {fold("".join(rng.choices(LETTERS[:15], k=rng.randint(1, 4)))).strip(): f"name {i}" for i in range(60)} | {"widget": "Widget", "οδοσ": "Road"}
    names.pop("", None)
    entries = [*names.items(), *((f"filler{i}", "x") for i in range(others))]
    dictionary = spark.createDataFrame(entries, "keyword string, canonical string")
    assert K.is_small(dictionary) == (others == 0)
    if others:
        hits = K.joined_hits(texts, "msg", dictionary)
    else:
        hits = texts.select("row_key", K.CompiledDictionary(dictionary).hits(F.col("msg")).alias("hits")).filter(F.size("hits") > 0)
    got = {r["row_key"]: [tuple(h) for h in r["hits"]] for r in hits.collect()}
    want = {r["row_key"]: scan(r["msg"], names) for r in texts.collect()}
    assert got == {key: found for key, found in want.items() if found} and "dotted" in got and len(got["sigma"]) == 2
    flags = {r["row_key"]: r["has_keyword"] for r in K.contains_keyword(texts, "msg", dictionary).collect()}
    assert flags == {key: bool(found) for key, found in want.items()}


def test_texts_worth_structuring(spark, small_root):
    names = {fold(r["keyword"]): r["canonical"] for r in keywords.build_dictionary(spark, small_root).collect()}
    read = lambda name: spark.read.parquet(f"{small_root}/{name}.parquet").collect()
    want = {r["row_key"]: (bool(scan(r["msg"], names)), False) for r in read("typed_messages")}
    want |= {r["row_key"]: (bool(scan(r["msg"], names)), bool(scan(r["suspected_app_name"], names))) for r in read("messages")}
    got = keywords.contains_keyword(spark, small_root).collect()
    assert len(got) == len(want) and {r["row_key"]: (r["in_msg"], r["in_sender"]) for r in got} == want
    found = {r["row_key"]: r["keywords"] for r in keywords.extract_keywords(spark, small_root).collect()}
    assert found == {r["row_key"]: [h[3] for h in scan(r["msg"], names)] for r in read("messages") if scan(r["msg"], names)}


def test_empty_repeated_and_keyless_messages(spark, tmp_path):
    texts = [("none", None), ("empty", ""), ("plain", "no name"), ("twice", "a kite, a Kite"), ("twice", "a kite, a Kite"), (None, "😀 KITE"), (None, "😀 KITE"), ("inside", "kites_kite kite")]
    messages = spark.createDataFrame(texts, "row_key string, msg string")
    messages.select("*", *[F.lit(None).cast("string").alias(c) for c in MESSAGE_COLUMNS if c not in messages.columns]).write.parquet(f"{tmp_path}/messages.parquet")
    spark.createDataFrame([(1, "kite=>Kite")], "line_no int, line string").write.parquet(f"{tmp_path}/keyword_lines.parquet")
    found = {r["row_key"]: r["keywords"] for r in keywords.extract_keywords(spark, str(tmp_path)).collect()}
    assert found == {"twice": ["Kite", "Kite"], None: ["Kite"], "inside": ["Kite"]}
    spans = sorted(tuple(r)[1:4] for r in keywords.keyword_spans(spark, str(tmp_path)).collect())
    assert spans == [(2, 6, "KITE"), (2, 6, "kite"), (10, 14, "Kite"), (11, 15, "kite")]


def test_offsets_in_long_texts(spark):
    text = "kites 😀\n" * 50_000 + "red kite, 北kite北" + "\r\n kites" * 50_000
    dictionary = K.CompiledDictionary(spark.createDataFrame([("kite", "Kite"), ("red", "Red")], "keyword string, canonical string"))
    hits = spark.createDataFrame([(text,)], "msg string").select(dictionary.hits(F.col("msg"))).first()[0]
    assert [tuple(h) for h in hits] == scan(text, {"kite": "Kite", "red": "Red"})
    assert [h["start_pos"] - 400_000 for h in hits] == [0, 4, 11]
