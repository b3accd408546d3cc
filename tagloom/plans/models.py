"""Models learned from the messages with Spark: sender-name cleaning and label suggestion.

Both split their training data by a seeded hash of the key (stable under any partitioning),
learn only from the training part, and write the model and its held-out quality to tables.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.operators.labels import label_multi
from tagloom.operators.patterns import once
from tagloom.operators.sampling import draw
from tagloom.plans.labeling import label_pack
from tagloom.sources import sinks
from tagloom.sources.rules import LabelPack
from tagloom.sources.tables import scan_all

# Brackets and white space a handset adds around a sender name.
_WRAPPING = r"(?U)[【】\[\]\s]"
MIN_AFFIX_SUPPORT = 2


def clean_sender(raw):
    return F.regexp_replace(raw, _WRAPPING, "")


def _labelled_pairs(messages: DataFrame) -> DataFrame:
    """(raw, label, n): each raw sender's most frequent cleaned name (ties: smallest)."""
    pairs = messages.filter((F.length("app_name") > 0) & (F.length("suspected_app_name") > 0))
    counts = pairs.groupBy(F.col("suspected_app_name").alias("raw"), F.col("app_name").alias("name")).agg(
        F.count(F.lit(1)).alias("n")
    )
    best = counts.groupBy("raw").agg(F.min(F.struct((-F.col("n")).alias("k"), F.col("name"))).alias("b"), F.sum("n").alias("n"))
    return best.select("raw", F.col("b.name").alias("label"), "n")


def _affixes(train: DataFrame) -> DataFrame:
    """Prefixes and suffixes the training raws add around their label, with support."""
    key = clean_sender(F.col("raw"))
    t = train.withColumn("key", key)
    pre = t.filter(F.col("key").endswith(F.col("label")) & (F.length("key") > F.length("label"))).select(
        F.lit("prefix").alias("kind"), F.expr("substring(key, 1, length(key) - length(label))").alias("affix")
    )
    suf = t.filter(F.col("key").startswith(F.col("label")) & (F.length("key") > F.length("label"))).select(
        F.lit("suffix").alias("kind"), F.expr("substring(key, length(label) + 1)").alias("affix")
    )
    return pre.unionByName(suf).groupBy("kind", "affix").count().filter(F.col("count") >= MIN_AFFIX_SUPPORT)


def _predict(raws: DataFrame, names: DataFrame, affixes: DataFrame, usual: str | None) -> DataFrame:
    """Predicted cleaned name per raw sender.

    The cleaned raw name, then the name without a learned suffix, without a learned prefix,
    and without both, are looked up in that order; the first known one wins. A name never
    seen falls back to the cleaned raw name without its suffix, and an empty one to ``usual``.
    """
    from tagloom.operators.patterns import java_quote

    rows = affixes.collect()
    prefixes = sorted({r["affix"] for r in rows if r["kind"] == "prefix"}, key=lambda s: (-len(s), s))
    suffixes = sorted({r["affix"] for r in rows if r["kind"] == "suffix"}, key=lambda s: (-len(s), s))

    def strip(c, affix_list, pattern):
        if not affix_list:
            return c
        out = F.regexp_replace(c, pattern.format("|".join(java_quote(a) for a in affix_list)), "")
        return F.when(F.length(out) > 0, out).otherwise(c)

    key = clean_sender(F.col("raw"))
    no_suffix = strip(key, suffixes, "(?:{})$")
    no_prefix = strip(key, prefixes, "^(?:{})")
    bare = strip(no_suffix, prefixes, "^(?:{})")
    staged = raws.select("raw", key.alias("c0"), no_suffix.alias("c1"), no_prefix.alias("c2"), bare.alias("c3"))
    known = names.select(F.col("key"), F.col("label"))
    lookups = []
    for i in range(4):
        k = known.select(F.col("key").alias(f"k{i}"), F.col("label").alias(f"l{i}"))
        staged = staged.join(k, F.col(f"c{i}") == F.col(f"k{i}"), "left")
        lookups.append(F.col(f"l{i}"))
    pred = F.coalesce(*lookups, F.col("c1"))
    return staged.select("raw", F.when(F.length(pred) > 0, pred).otherwise(F.lit(usual)).alias("predicted"))


def sender_name_model(spark: SparkSession, root: str, seed: int = 17, database: str | None = None) -> DataFrame:
    """Fill cleaned senders the upstream left blank, from a model of raw -> cleaned names."""
    db = database or sinks.run_database(spark)
    msgs = scan_all(spark, root).select("suspected_app_name", "app_name")
    pairs = _labelled_pairs(msgs)
    split = pairs.withColumn("_u", draw(seed, F.col("raw")))
    train, test = split.filter(F.col("_u") < 0.8), split.filter(F.col("_u") >= 0.8)
    keyed = train.withColumn("key", clean_sender(F.col("raw")))
    names = keyed.groupBy("key").agg(F.min(F.struct((-F.col("n")).alias("k"), F.col("label"))).alias("b")).select(
        "key", F.col("b.label").alias("label")
    )
    affixes = _affixes(train)
    sinks.overwrite_table(names, f"{db}.sender_model_names")
    sinks.overwrite_table(affixes, f"{db}.sender_model_affixes")
    names_t, affixes_t = spark.table(f"{db}.sender_model_names"), spark.table(f"{db}.sender_model_affixes")
    most = train.groupBy("label").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "label").first()
    usual = most["label"] if most else None
    scored = _predict(test.select("raw", "label"), names_t, affixes_t, usual).join(test.select("raw", "label"), "raw")
    accuracy = scored.agg(F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("accuracy"), F.count(F.lit(1)).alias("held_out"))
    sinks.overwrite_table(accuracy, f"{db}.sender_model_accuracy")
    has_name = msgs.filter(F.length("app_name") > 0).select(F.col("suspected_app_name").alias("raw")).distinct()
    blank = msgs.filter(F.col("suspected_app_name").isNotNull()).select(F.col("suspected_app_name").alias("raw")).distinct()
    targets = blank.join(has_name, "raw", "left_anti")
    predicted = _predict(targets, names_t, affixes_t, usual)
    return predicted.select(F.col("raw").alias("suspected_app_name"), "predicted")


def _text_pieces(chars):
    """The distinct pairs of neighbouring characters, and '' for the message itself."""
    pairs = F.zip_with(chars, F.slice(chars, 2, F.greatest(F.size(chars), F.lit(1))), lambda a, b: F.concat(a, b))
    return F.concat(F.array(F.lit("")), F.array_distinct(F.array_compact(pairs)))


def _with_pieces(messages: DataFrame, pack: LabelPack, seed: int) -> DataFrame:
    """(row_key, labels, held_out, chars) of messages with text; digits count as one character."""
    texts = messages.select("row_key", "msg").filter(F.length("msg") > 0)
    chars = F.regexp_extract_all(F.translate("msg", "123456789", "000000000"), F.lit("(?s)."), F.lit(0))
    split = once(label_multi(texts, pack), {"chars": chars})
    return split.withColumn("held_out", F.coalesce(draw(seed, F.col("row_key")) >= 0.8, F.lit(False)))


def telling_pieces(messages: DataFrame, ratio: float) -> DataFrame:
    """(label, piece, weight): pieces at least ``ratio`` times as frequent with a label as without it.

    ``messages`` counts (piece, label, n), with a null label for all messages and the piece
    ``''`` for the messages themselves. A weight is the natural log of how many times.
    """
    everything = messages.filter("label is null").select("piece", F.col("n").alias("n_piece"))
    sizes = messages.filter("piece = ''")
    total = sizes.filter("label is null").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    sizes = sizes.filter("label is not null").select("label", F.col("n").alias("n_label"))
    found = messages.filter("label is not null and piece <> ''").join(everything, "piece").join(sizes, "label")
    within = (F.col("n") + 0.5) / (F.col("n_label") + 1)
    without = (F.col("n_piece") - F.col("n") + 0.5) / (F.lit(total) - F.col("n_label") + 1)
    return found.select("label", "piece", F.log(within / without).alias("weight")).filter(F.col("weight") >= math.log(ratio))


def label_weights(messages: DataFrame, model: DataFrame) -> DataFrame:
    """(row_key, label, labels, held_out, weight): the weight of each label's telling pieces in each message.

    Row keys are distinct. ``labels`` belongs to the key of the groups, since Spark would sort all
    pieces of all messages to keep a list as a result.
    """
    pieces = messages.select("row_key", "labels", "held_out", F.explode(_text_pieces(F.col("chars"))).alias("piece"))
    return pieces.join(model, "piece").groupBy("row_key", "label", "labels", "held_out").agg(F.sum("weight").alias("weight"))


def suggest_labels(
    messages: DataFrame, pack: LabelPack, seed: int = 19, ratio: float = 10.0, threshold: float = 0.05, database: str | None = None
) -> DataFrame:
    """Labels that unlabelled messages probably deserve: (row_key, suggested_label, evidence).

    Each label has a yes/no model of its own, learned from all messages that carry it, alone or
    with others. Only pieces of text that speak for a label count, and none against it, so a text that
    no rule knows yet can still be found. A message's
    evidence is the weight of the label's telling pieces in it, as a share of what the label's own
    messages usually have; every label that reaches ``threshold`` is suggested, in a row of its own.

    Tables of ``database``: ``message_label_pieces`` is the model, and ``message_label_quality`` gives,
    per label, the held-out messages, the share of them that the model finds without the rules
    (``recall``), and the messages with other labels only that it would suggest (``others``).
    """
    db = database or sinks.run_database(messages.sparkSession)
    tagged = _with_pieces(messages, pack, seed)
    learnt = F.when(F.col("held_out"), F.array(F.lit(""))).otherwise(_text_pieces(F.col("chars")))
    pieces = tagged.select("held_out", "labels", F.explode(learnt).alias("piece"))
    labels = F.concat(F.array(F.lit(None).cast("string")), "labels")
    counts = pieces.select("held_out", "piece", F.explode(labels).alias("label")).groupBy("held_out", "piece", "label")
    counts = sinks.overwrite_table(counts.agg(F.count(F.lit(1)).alias("n")), f"{db}.message_label_counts")
    model = sinks.overwrite_table(telling_pieces(counts.filter("not held_out"), ratio), f"{db}.message_label_pieces")

    once_each = _with_pieces(messages.dropDuplicates(["row_key"]), pack, seed)
    scores = label_weights(once_each, model)
    scores = sinks.overwrite_table(scores, f"{db}.message_label_scores")
    own = F.array_contains("labels", F.col("label"))
    usual = scores.filter(own & ~F.col("held_out")).groupBy("label").agg(F.percentile_approx("weight", 0.5).alias("usual"))
    judged = scores.join(usual, "label").withColumn("evidence", F.col("weight") / F.col("usual"))
    enough = F.col("evidence") >= threshold

    sizes = counts.filter("held_out and piece = '' and label is not null").select("label", F.col("n").alias("held_out"))
    found = judged.groupBy("label").agg(
        F.count_if(own & F.col("held_out") & enough).alias("found"), F.count_if(~own & (F.size("labels") > 0) & enough).alias("others")
    )
    recall = F.least(F.coalesce("found", F.lit(0)) / F.col("held_out"), F.lit(1.0))
    quality = sizes.join(found, "label", "left").select("label", "held_out", recall.alias("recall"), F.coalesce("others", F.lit(0)).alias("others"))
    sinks.overwrite_table(quality, f"{db}.message_label_quality")

    return judged.filter(enough & (F.size("labels") == 0)).select("row_key", F.col("label").alias("suggested_label"), "evidence")


def message_label_model(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Unlabelled messages that probably belong to a label, to extend the label rules."""
    return suggest_labels(scan_all(spark, root), label_pack(spark, root), database=database)
