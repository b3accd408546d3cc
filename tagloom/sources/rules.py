"""Rule packs: label, class and entity rules.

A rule pack is configuration, not data: it is read once, checked, and compiled on the Spark
driver into native Column expressions (see ``tagloom.operators``). The compiled plan grows with
the number of rules, never with the messages.

Rules keep their file order as ``id`` (the priority for first-match packs); only active
rules (``is_active == 1``) are kept.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions import regex

# The sender value that asks for an allow-list hit in the raw sender instead of a pattern.
ALLOW_LIST_SENDER = "white_name_list"
# A sender made only of these characters is compared for equality, not searched.
_ALL_HAN = re.compile(r"^[一-龥]+$")


class RuleError(ValueError):
    """The rule pack is inconsistent."""


@dataclass(frozen=True)
class LabelRule:
    id: int
    rule_id: str
    required: tuple[str, ...]
    veto: str | None
    cell: str
    level: int
    parent: str | None

    @property
    def labels(self) -> list[str]:
        return self.cell.split(",")


@dataclass(frozen=True)
class ClassRule:
    id: int
    rule_id: str
    sender: str
    required: tuple[str, ...]
    veto: str | None
    behavior_type: str
    owner_identity: str


@dataclass(frozen=True)
class EntityRule:
    id: int
    rule_id: str
    sender: str
    trigger: str
    veto: str | None
    capture: str
    group: int
    entity_type: str
    is_owner: str
    scene: str

    @property
    def sender_mode(self) -> str:
        return sender_mode(self.sender, exact_han=True)


@dataclass
class LabelPack:
    level1: list[LabelRule] = field(default_factory=list)
    level2: list[LabelRule] = field(default_factory=list)

    @property
    def rules(self) -> list[LabelRule]:
        return self.level1 + self.level2


def sender_mode(sender: str, exact_han: bool) -> str:
    """How a rule's sender condition is tested: any, exact, allow-list or pattern."""
    if sender == ".":
        return "any"
    if sender == ALLOW_LIST_SENDER:
        return "allow_list"
    if exact_han and _ALL_HAN.match(sender):
        return "exact"
    return "pattern"


def _veto(value: str | None) -> str | None:
    # '.' means "no veto"; any other value, even '', is a real pattern.
    return None if value == "." else value


def _active_rows(rules: DataFrame, columns: list[str]) -> list:
    active = rules.filter(F.col("is_active") == 1).select(*columns).orderBy("id")
    return active.collect()


def _check(spark: SparkSession, checks: list[tuple[str, str, str, int, bool]]) -> None:
    java = []
    for rule, name, pattern, groups, caseless in checks:
        regex.check_python(pattern, rule, name, groups)
        java.append((rule, name, regex.to_java(pattern, caseless)))
    regex.check_java(spark, java)


def load_label_rules(spark: SparkSession, rules: DataFrame, check: bool = True) -> LabelPack:
    """Active label rules in id order, split by level.

    A level-2 rule names its parent by ``rule_id`` in ``upper_id``; a missing or inactive
    parent is rejected here. Levels other than 1 and 2 are ignored.
    """
    cols = [
        "id",
        "rule_id",
        "level_1_forward_rule_content",
        "level_2_forward_rule_content",
        "level_3_forward_rule_content",
        "level_1_backward_rule_content",
        "class_label_en",
        "rule_level",
        "upper_id",
    ]
    pack = LabelPack()
    by_id: dict[str, LabelRule] = {}
    for r in _active_rows(rules, cols):
        rule = LabelRule(
            id=int(r["id"]),
            rule_id=r["rule_id"],
            required=(
                r["level_1_forward_rule_content"],
                r["level_2_forward_rule_content"],
                r["level_3_forward_rule_content"],
            ),
            veto=_veto(r["level_1_backward_rule_content"]),
            cell=r["class_label_en"],
            level=int(r["rule_level"]),
            parent=None if r["upper_id"] in (None, "-1", "") else r["upper_id"],
        )
        by_id[rule.rule_id] = rule
        if rule.level == 1:
            pack.level1.append(rule)
        elif rule.level == 2:
            pack.level2.append(rule)
    for rule in pack.level2:
        if rule.parent is None or rule.parent not in by_id:
            raise RuleError(f"rule {rule.rule_id}: parent {rule.parent!r} is missing or inactive")
        if by_id[rule.parent].level not in (1, 2):
            raise RuleError(f"rule {rule.rule_id}: parent {rule.parent!r} has level {by_id[rule.parent].level}, which is not evaluated")
    if check:
        checks = []
        for rule in pack.rules:
            for i, p in enumerate(rule.required, 1):
                checks.append((rule.rule_id, f"required pattern {i}", p, 0, False))
            if rule.veto is not None:
                checks.append((rule.rule_id, "veto", rule.veto, 0, False))
        _check(spark, checks)
    return pack


def load_class_rules(spark: SparkSession, rules: DataFrame, check: bool = True) -> list[ClassRule]:
    """Active class rules in priority (id) order."""
    cols = [
        "id",
        "rule_id",
        "level_1_forward_rule_app",
        "level_1_forward_rule_msg",
        "level_2_forward_rule_msg",
        "level_3_forward_rule_msg",
        "level_4_forward_rule_msg",
        "level_1_backward_rule_msg",
        "behavior_type",
        "owner_identity",
    ]
    out = []
    for r in _active_rows(rules, cols):
        out.append(
            ClassRule(
                id=int(r["id"]),
                rule_id=r["rule_id"],
                sender=r["level_1_forward_rule_app"],
                required=tuple(r[f"level_{i}_forward_rule_msg"] for i in range(1, 5)),
                veto=_veto(r["level_1_backward_rule_msg"]),
                behavior_type=r["behavior_type"],
                owner_identity=r["owner_identity"],
            )
        )
    if check:
        checks = []
        for rule in out:
            if sender_mode(rule.sender, exact_han=False) == "pattern":
                checks.append((rule.rule_id, "sender", rule.sender, 0, True))
            for i, p in enumerate(rule.required, 1):
                checks.append((rule.rule_id, f"required pattern {i}", p, 0, False))
            if rule.veto is not None:
                checks.append((rule.rule_id, "veto", rule.veto, 0, False))
        _check(spark, checks)
    return out


def load_entity_rules(spark: SparkSession, rules: DataFrame, check: bool = True) -> list[EntityRule]:
    """Active entity rules in priority (id) order; every pattern is checked on load."""
    cols = [
        "id",
        "rule_id",
        "level_1_forward_rule_app",
        "level_1_forward_rule_content",
        "level_1_backward_rule_content",
        "extract_rule_content",
        "entity_index",
        "entity_type",
        "is_owner",
        "scene_classification",
    ]
    out = []
    for r in _active_rows(rules, cols):
        out.append(
            EntityRule(
                id=int(r["id"]),
                rule_id=r["rule_id"],
                sender=r["level_1_forward_rule_app"],
                trigger=r["level_1_forward_rule_content"],
                veto=_veto(r["level_1_backward_rule_content"]),
                capture=r["extract_rule_content"],
                group=int(r["entity_index"]),
                entity_type=r["entity_type"],
                is_owner=r["is_owner"],
                scene=r["scene_classification"],
            )
        )
    if check:
        checks = []
        for rule in out:
            if rule.sender_mode == "pattern":
                checks.append((rule.rule_id, "sender", rule.sender, 0, True))
            checks.append((rule.rule_id, "trigger", rule.trigger, 0, False))
            if rule.veto is not None:
                checks.append((rule.rule_id, "veto", rule.veto, 0, False))
            checks.append((rule.rule_id, "capture", rule.capture, rule.group, False))
        _check(spark, checks)
    return out


_LABEL_SCHEMA = (
    "id int, rule_id string, level_1_forward_rule_content string, "
    "level_2_forward_rule_content string, level_3_forward_rule_content string, "
    "level_1_backward_rule_content string, class_label_ch string, class_label_en string, "
    "domain_label_ch string, domain_label_en string, rule_level int, upper_id string, "
    "is_active int, ext_info string, create_time string, update_time string"
)
_CLASS_SCHEMA = (
    "id int, rule_id string, level_1_forward_rule_app string, level_1_forward_rule_msg string, "
    "level_2_forward_rule_msg string, level_3_forward_rule_msg string, "
    "level_4_forward_rule_msg string, level_1_backward_rule_msg string, behavior_type string, "
    "owner_identity string, is_active int"
)
_ENTITY_SCHEMA = (
    "id int, rule_id string, level_1_forward_rule_app string, "
    "level_1_forward_rule_content string, level_1_backward_rule_content string, "
    "extract_rule_content string, entity_index int, entity_type string, is_owner string, "
    "scene_classification string, is_active int"
)
RULE_SCHEMAS = {"label": _LABEL_SCHEMA, "class": _CLASS_SCHEMA, "entity": _ENTITY_SCHEMA}


def read_rules(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read a tab-separated rule file with a header row into a rule table.

    Blank trailing lines are dropped; the schema is explicit, so no type is guessed.
    """
    df = spark.read.csv(
        path, sep="\t", header=True, schema=RULE_SCHEMAS[kind], quote="", mode="PERMISSIVE"
    )
    return df.filter(F.col("id").isNotNull())
