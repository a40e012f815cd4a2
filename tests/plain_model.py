"""A plain-Python, one-message-at-a-time model of the cleaning semantics, used as a brute-force check.

It follows the rules as stated (strict JSON, last duplicate key wins, whole
matches for extraction, longest label, last expanded piece wins, first
reject reason) with Python's ``json`` and ``re``. Java regular expressions
are emulated where they differ from Python's: ASCII-only ``\\d``, ``\\s`` and
case folding, and a word boundary that treats any Unicode letter or digit as
a word character.
"""

from __future__ import annotations

import hashlib
import json
import re

import pyarrow.parquet as pq

CONTROL = "".join(chr(c) for c in range(0x21))


JAVA_DOT = "[^\n\r\x85\u2028\u2029]"


def java_pattern(pattern: str) -> re.Pattern:
    """Compile a Java pattern with Python: '.' excludes every Java line terminator, '\\b' sees Unicode letters."""
    out, i, in_class = [], 0, False
    while i < len(pattern):
        ch = pattern[i]
        if ch == "\\":
            token = pattern[i:i + 2]
            out.append("(?u:\\b)" if token == "\\b" and not in_class else token)
            i += 2
            continue
        if ch == "[" and not in_class:
            in_class = True
        elif ch == "]" and in_class:
            in_class = False
        out.append(JAVA_DOT if ch == "." and not in_class else ch)
        i += 1
    return re.compile("".join(out), re.ASCII | re.IGNORECASE)


class Catalogue:
    def __init__(self, tables_dir: str):
        rules = pq.read_table(f"{tables_dir}/display_rules.parquet").to_pylist()
        fields = sorted(pq.read_table(f"{tables_dir}/display_fields.parquet").to_pylist(), key=lambda f: f["position"])
        self.fields = fields
        self.names = [f["field"] for f in fields]
        self.required = [f["field"] for f in fields if f["required"]]
        self.passthrough = [f["field"] for f in fields if f["passthrough"]]
        self.key_specs = [f["field"] for f in fields if f["key_spec"]]
        self.composites = [f for f in fields if f["split"] is not None]
        self.extract: dict[str, list] = {}
        self.labels: dict[str, list] = {}
        self.expand: dict[str, list] = {}
        for r in sorted(rules, key=lambda r: r["seq"]):
            if r["kind"] == "extract":
                self.extract.setdefault(r["field"], []).append(java_pattern(r["pattern"]))
            elif r["kind"] == "label":
                self.labels.setdefault(r["field"], []).append((r["seq"], r["label"], java_pattern(r["pattern"])))
            elif r["kind"] == "expand":
                self.expand.setdefault(r["field"], []).append((r["source"], java_pattern(r["pattern"])))
        self.rule_fields = [n for n in self.names if n in self.extract or n in self.labels]
        self.groups: dict[str, list] = {}
        for f in fields:
            if f["grp"]:
                self.groups.setdefault(f["grp"], []).append(f["field"])

    def extract_value(self, field: str, text: str):
        chosen = None
        for p in self.extract.get(field, []):
            m = p.fullmatch(text)
            if m and p.groups > 0:
                chosen = " ".join(g if g is not None else "" for g in m.groups())
        if chosen is None:
            return None
        chosen = chosen.strip(CONTROL)
        return chosen or None

    def label_value(self, field: str, text: str):
        best, best_key = None, None
        for seq, label, p in self.labels.get(field, []):
            if p.search(text):
                key = (-(len(label.encode("utf-16-le")) // 2), seq)
                if best_key is None or key < best_key:
                    best, best_key = label, key
        return best

    def resolve(self, field: str, text: str):
        return self.extract_value(field, text) or self.label_value(field, text)


class _Reject(Exception):
    pass


def _pairs(pairs):
    out = {}
    for k, v in pairs:
        out.pop(k, None)
        out[k] = v
    return out


def _no_constant(name):
    raise ValueError(name)


class _Raw(str):
    pass


def parse_strict_typed(value):
    """As parse_strict, telling number tokens from strings."""
    if value is None:
        return None
    try:
        obj = json.loads(value, object_pairs_hook=_pairs, parse_float=_Raw, parse_int=_Raw,
                         parse_constant=_no_constant)
    except (ValueError, RecursionError):
        return None
    if not isinstance(obj, dict):
        return None
    out = {}
    for k, v in obj.items():
        if v is None:
            out[k] = ("null", None)
        elif isinstance(v, bool):
            out[k] = ("boolean", "true" if v else "false")
        elif isinstance(v, _Raw):
            out[k] = ("number", str(v))
        elif isinstance(v, str):
            out[k] = ("string", v)
        elif isinstance(v, list):
            out[k] = ("array", None)
        else:
            out[k] = ("object", None)
    return out


def expanded_texts(cat: Catalogue, members: dict) -> dict:
    """The text of each field after the composites gave it their pieces."""
    texts = {n: members[n][1] for n in cat.names if n in members}
    for comp in cat.composites:
        t, text = members.get(comp["field"], (None, None))
        if t != "string":
            continue
        pieces = [p for p in re.split(comp["split"], text) if p != ""]
        for field, rules in cat.expand.items():
            pats = [p for src, p in rules if src == comp["field"]]
            if not pats:
                continue
            chosen = None
            for piece in pieces:
                if any(p.search(piece) for p in pats):
                    chosen = piece
            if chosen is not None:
                texts[field] = chosen
    return texts


def clean_message(cat: Catalogue, key, value):
    """(key, status, reason, record dict or None) for one message."""
    members = parse_strict_typed(value)
    if members is None:
        return key, "rejected", "malformed_json", None
    if any(n not in members for n in cat.required):
        return key, "rejected", "missing_required", None
    url_type, url_text = members.get("URL", (None, None))
    out_key = hashlib.md5(url_text.encode("utf-8")).hexdigest() if url_text is not None else None
    if any(t in ("array", "object") for t, _ in members.values()):
        return out_key, "rejected", "non_scalar_value", None
    texts = expanded_texts(cat, members)
    for n in cat.rule_fields:
        if n in members and members[n][0] == "null" and texts.get(n) is None:
            return out_key, "rejected", "null_rule_field", None
    flat = {}
    for f in cat.fields:
        n = f["field"]
        if f["split"] is not None:
            continue
        if f["passthrough"]:
            flat[n] = texts.get(n) if members.get(n, ("", None))[0] != "null" else None
        elif n in cat.rule_fields and texts.get(n) is not None:
            flat[n] = cat.resolve(n, texts[n])
        else:
            flat[n] = None
    record = {n: v for n, v in flat.items() if not any(n in m for m in cat.groups.values())}
    for g, members_of in cat.groups.items():
        record[g] = {m: flat[m] for m in members_of}
    n_specs = sum(1 for n in cat.key_specs if flat.get(n) is not None)
    if n_specs < 2:
        return out_key, "rejected", "too_few_specs", record
    return out_key, "accepted", None, record


def normalize_record(rec):
    """A record dict with absent and null leaves made equal (nulls dropped), for comparison."""
    if rec is None:
        return None
    out = {}
    for k, v in rec.items():
        if isinstance(v, dict):
            out[k] = {kk: vv for kk, vv in v.items() if vv is not None}
        elif v is not None:
            out[k] = v
    return out
