"""Independent row-by-row Python models of the rule semantics, used as test oracles."""

import re

import duckdb

WORD = re.compile(r"[A-Za-z0-9_]")
HAN = re.compile(r"^[一-龥]+$")


def table(root, name):
    return duckdb.connect().execute(f"SELECT * FROM read_parquet('{root}/{name}.parquet')").df().to_dict("records")


def none_if_nan(v):
    return None if v is None or (isinstance(v, float) and v != v) else v


def active(rules):
    return sorted((r for r in rules if r["is_active"] == 1), key=lambda r: r["id"])


def veto_of(v):
    return None if v == "." else v


def label_set(msg, rules):
    if msg is None:
        return []
    rules = active(rules)
    cells = []

    def passes(r):
        req = [r["level_1_forward_rule_content"], r["level_2_forward_rule_content"], r["level_3_forward_rule_content"]]
        veto = veto_of(r["level_1_backward_rule_content"])
        return all(re.search(p, msg) for p in req) and not (veto is not None and re.search(veto, msg))

    for r in rules:
        if r["rule_level"] == 1 and passes(r):
            cells.append(r["class_label_en"])
    by_id = {r["rule_id"]: r for r in rules}
    for r in rules:
        if r["rule_level"] == 2 and passes(r) and by_id[r["upper_id"]]["class_label_en"] in cells:
            cells.append(r["class_label_en"])
    return sorted({x for c in cells for x in c.split(",")})


def time_slot(event_time):
    if event_time is None:
        return None
    clock = event_time[11:]
    if clock >= "18:00:01":
        return "t4"
    if clock >= "12:00:01":
        return "t3"
    if clock >= "06:00:01":
        return "t2"
    return "t1"


def entity_of(msg, app, raw, rules):
    """(entity, rule) or None."""
    def nonempty(s):
        return s is not None and len(s) > 0

    for r in active(rules):
        sender = r["level_1_forward_rule_app"]
        if sender == ".":
            gate = nonempty(app) or nonempty(raw)
        elif HAN.match(sender):
            gate = app == sender or raw == sender
        else:
            gate = bool((app is not None and re.search(sender, app, re.I)) or (raw is not None and re.search(sender, raw, re.I)))
        if not gate or msg is None or not re.search(r["level_1_forward_rule_content"], msg):
            continue
        veto = veto_of(r["level_1_backward_rule_content"])
        if veto is not None and re.search(veto, msg):
            continue
        m = re.search(r["extract_rule_content"], msg)
        value = m.group(int(r["entity_index"])) if m else None
        return (value, r) if value else None
    return None


def allow_list(lines):
    names = set()
    for row in lines:
        text = row["line"].strip()
        head = text.split("=>", 1)[0].strip()
        head = re.sub(r"[（(][^（）()]*[）)]$", "", head).strip()
        if head:
            names.add(head)
    return names


def behavior_of(msg, app, raw, rules, names):
    def nonempty(s):
        return s is not None and len(s) > 0

    for r in active(rules):
        sender = r["level_1_forward_rule_app"]
        if sender == ".":
            gate = nonempty(app) or nonempty(raw)
        elif sender == "white_name_list":
            gate = raw is not None and any(
                re.search(r"(?<![A-Za-z0-9_])" + re.escape(n) + r"(?![A-Za-z0-9_])", raw, re.I | re.A) for n in names
            )
        else:
            gate = bool((app is not None and re.search(sender, app, re.I)) or (raw is not None and re.search(sender, raw, re.I)))
        if not gate or msg is None:
            continue
        req = [r[f"level_{i}_forward_rule_msg"] for i in range(1, 5)]
        veto = veto_of(r["level_1_backward_rule_msg"])
        if all(re.search(p, msg) for p in req) and not (veto is not None and re.search(veto, msg)):
            return r
    return None


def dictionary(lines):
    best = {}
    for row in sorted(lines, key=lambda r: r["line_no"]):
        text = row["line"].strip()
        if "=>" in text:
            k, c = (x.strip() for x in text.split("=>", 1))
        else:
            k = c = text
        if k and c:
            best[k.lower()] = c
    return best


def keyword_hits(msg, entries):
    """[(start, end, matched, canonical)] by the leftmost-longest whole-word scan."""
    if not msg:
        return []
    low = msg.lower()
    assert len(low) == len(msg)
    keys = sorted(entries, key=len, reverse=True)
    out, i = [], 0
    while i < len(msg):
        hit = None
        if i == 0 or not WORD.match(msg[i - 1]):
            for k in keys:
                j = i + len(k)
                if low.startswith(k, i) and (j == len(msg) or not WORD.match(msg[j])):
                    hit = k
                    break
        if hit:
            out.append((i, i + len(hit), msg[i : i + len(hit)], entries[hit]))
            i += len(hit)
        else:
            i += 1
    return out
