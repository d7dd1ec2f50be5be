"""Brute-force reference versions of the jobs, in plain Python, for the tests.

Every function loops over whole small tables row by row and pair by pair, with no
candidate pruning, no shortcuts and a textbook dynamic-programming LCS, so it checks the
Spark jobs' pruned joins and closed-form winner rules against the plain definitions.
"""

from __future__ import annotations

import ast
import math
import re
import unicodedata
from collections import Counter, defaultdict

import pyarrow.parquet as pq

PUNCT = ",._;'{}[]\\?!*:\n"
# Lists whose terms carry a label; a term without one is not a usable rule.
LABELLED = {"abbreviations", "place_types", "categories"}


def load(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def vocab(folder: str) -> dict[str, list[tuple[str, str | None]]]:
    seen = {}
    for r in load(folder, "match_vocab"):
        seen[(r["list_name"], r["position"])] = (r["term"], r["label"])
    out = defaultdict(list)
    for (name, pos), (t, lab) in sorted(seen.items()):
        if lab is not None or name not in LABELLED:
            out[name].append((t, lab))
    return out


def terms(folder: str, name: str) -> list[str]:
    return [t for t, _ in vocab(folder)[name]]


def grouped(folder: str, name: str) -> list[tuple[str, list[str]]]:
    out: dict[str, list[str]] = {}
    for t, lab in vocab(folder)[name]:
        out.setdefault(lab, []).append(t)
    return list(out.items())


# ---------------------------------------------------------------------------- text


def s0(x):
    return "" if x is None else x


def is_word(ch: str) -> bool:
    return ch == "_" or ch == "/" or unicodedata.category(ch)[0] in "LN"


def norm_unicode(x) -> str:
    out, space = [], False
    for ch in s0(x).lower():
        if is_word(ch):
            out.append(ch)
            space = False
        elif not space:
            out.append(" ")
            space = True
    return "".join(out).strip(" ")


def norm_ascii(x) -> str:
    return re.sub(r"[^a-z0-9/]+", " ", s0(x).lower()).strip(" ")


def punct(x) -> str:
    return "".join(" " if ch in PUNCT else ch for ch in s0(x))


def dedupe(x) -> str:
    seen, out = set(), []
    for w in x.split():
        if w not in seen:
            seen.add(w)
            out.append(w)
    return " ".join(out)


def norm_street(x) -> str:
    t = punct(x)
    for a, b in [("taman", "tmn"), ("lorong", "lrg"), ("kampung", "kg"), ("jalan", "jln")]:
        t = t.replace(a, b)
    return dedupe(t.lower())


def split_trailing(x) -> str:
    return re.sub(r"([0-9]+)\Z", r" \1", s0(x))


def norm_abbrev(x, abbreviations) -> str:
    t = punct(x).lower()
    for term, label in abbreviations:
        t = re.sub(r"\b" + re.escape(term) + r"\b", lambda m: label, t)
    return dedupe(split_trailing(t))


def collapse(x) -> str:
    return re.sub(r"(\b[0-9]{5}\b)(\s+\1)+", r"\1", s0(x))


def distinct(words) -> list[str]:
    return list(dict.fromkeys(words))


def tokens(x) -> list[str]:
    return distinct(s0(x).split())


def token_items(x):
    """Items of a list, tuple or set literal of strings, in order; None if malformed."""
    if x is None:
        return None
    try:
        node = ast.parse(x.strip(), mode="eval").body
    except (SyntaxError, ValueError):
        return None
    if not isinstance(node, (ast.List, ast.Tuple, ast.Set)):
        return None
    if not all(isinstance(e, ast.Constant) and isinstance(e.value, str) for e in node.elts):
        return None
    return [e.value for e in node.elts]


def parse_tokens(x):
    items = token_items(x)
    return None if items is None else distinct(items)


def clean_pc(p):
    if p is None:
        return None
    p = p.strip()
    return p or None


def round_half_even(x: float, nd: int = 0) -> float:
    return float(round(x, nd))


# ---------------------------------------------------------------------------- fuzzy


def lcs(a: str, b: str) -> int:
    prev = [0] * (len(b) + 1)
    for ca in a:
        cur = [0]
        for j, cb in enumerate(b):
            cur.append(prev[j] + 1 if ca == cb else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


def ratio(a: str, b: str) -> float:
    t = len(a) + len(b)
    if t == 0:
        return 100.0
    return 100.0 - 100.0 * (t - 2 * lcs(a, b)) / t


def token_set_ratio(i: list[str], k: list[str]) -> float:
    si, sk = set(i), set(k)
    if not si or not sk:
        return 0.0
    if si <= sk or sk <= si:
        return 100.0
    x = " ".join(sorted(si & sk))
    a = (x + " " + " ".join(sorted(si - sk))).strip()
    b = (x + " " + " ".join(sorted(sk - si))).strip()
    return max(ratio(a, b), ratio(x, a), ratio(x, b))


def partial_ratio(s: str, t: str) -> float:
    if not s and not t:
        return 100.0
    if not s or not t:
        return 0.0
    pairs = [(s, t), (t, s)] if len(s) == len(t) else [(s, t) if len(s) < len(t) else (t, s)]
    best = 0.0
    for short, long in pairs:
        if short in long:
            return 100.0
        m, n = len(short), len(long)
        cands = [long[i : i + m] for i in range(n - m + 1)]
        cands += [long[:i] for i in range(1, m)] + [long[n - i :] for i in range(1, m)]
        for c in cands:
            best = max(best, ratio(short, c))
    return best


# ---------------------------------------------------------------------------- winners


def running(cands):
    """cands: (ord, s, payload) visited by ord; the running rule."""
    best = None
    for c in sorted(cands, key=lambda c: c[0]):
        if best is None or c[1] > round(best[1]):
            best = c
    return best


MISS = ("", "", 0.0)


def jaccard_history(folder: str) -> dict[int, tuple]:
    inputs = load(folder, "geo_inputs")
    by_pc = defaultdict(list)
    for h in load(folder, "geo_history"):
        pc = clean_pc(h["postcode"])
        k = parse_tokens(h["split"])
        if pc and k:
            by_pc[pc].append((h["ord"], set(k), h["ll"]))
    out = {}
    for r in inputs:
        pc = clean_pc(r["postcode"])
        i = set(tokens(norm_unicode(collapse(r["full_address"]))))
        best = None
        for o, k, ll in by_pc.get(pc, []) if pc else []:
            j = len(i & k) / len(i | k)
            if best is None or j > best[0] or (j == best[0] and o < best[1]):
                best = (j, o, k, ll)
        if best and best[0] >= 0.70:
            out[r["row_id"]] = (s0(best[3]), " ".join(sorted(best[2])), round_half_even(best[0] * 100, 2))
        else:
            out[r["row_id"]] = MISS
    return out


def _flag_tokens(toks, words) -> bool:
    kw = {w for k in words for w in k.split()}
    return bool(set(toks) & kw)


def node_match(folder: str, strict: bool) -> dict[int, tuple]:
    v = vocab(folder)
    stop = {t for t, _ in v["stop_b" if strict else "stop_a"]}
    bw = [t for t, _ in v["building_b" if strict else "building_a"]]
    nodes = defaultdict(list)
    for n in load(folder, "geo_nodes"):
        pc = clean_pc(n["postcode"])
        if pc:
            nodes[pc].append(n)
    out = {}
    for r in load(folder, "geo_inputs"):
        pc = clean_pc(r["postcode"])
        ti = norm_ascii(r["full_address"]) if strict else norm_street(r["full_address"])
        i = tokens(ti)
        cands = []
        for n in nodes.get(pc, []) if pc else []:
            tk = norm_unicode(n["key"]) if strict else norm_street(n["key"])
            k = tokens(tk)
            shared = set(i) & set(k)
            if not k:
                continue
            if not any(len(t) > 2 for t in shared - stop):
                continue
            if strict and not (len(i) < 7 or len(shared) >= 5):
                continue
            c = len(shared) / len(k)
            if c < (0.60 if strict else 0.75):
                continue
            rr = token_set_ratio(i, k) / 100.0
            if rr < 0.75:
                continue
            fi, fk = _flag_tokens(i, bw), _flag_tokens(k, bw)
            boost = 0.10 if fi and fk else 0.0
            pen = 0.05 if fi != fk else 0.0
            s = 0.7 * c + 0.3 * rr + boost - pen
            s = (s / 1.1) * 100 if strict else s * 100
            cands.append((n["ord"], s, n))
        best = running(cands)
        if best and round(best[1]) >= (90 if strict else 83):
            n = best[2]
            key = s0(n["key"]) + " " + clean_pc(n["postcode"])
            if strict:
                key = collapse(key)
            out[r["row_id"]] = (s0(n["ll"]), key, float(round(best[1])))
        else:
            out[r["row_id"]] = MISS
    return out


def recent(folder: str, months=(202507, 202506, 202505, 202504), cap=12000):
    rows = defaultdict(list)
    for h in load(folder, "geo_history"):
        pc = clean_pc(h["postcode"])
        if pc and h["data_date"] in months:
            rows[pc].append((months.index(h["data_date"]), h["ord"], h))
    out = []
    for pc, lst in rows.items():
        for pos, (_, _, h) in enumerate(sorted(lst, key=lambda x: (x[0], x[1]))[:cap], start=1):
            out.append((h["ord"], pc, h["data_date"], pos, h))
    return out


def history_match(folder: str, months=(202507, 202506, 202505, 202504), cap=12000) -> dict[int, tuple]:
    v = vocab(folder)
    stop = {t for t, _ in v["stop_b"]}
    bw = [t for t, _ in v["building_b"]]
    cands = defaultdict(list)
    for o, pc, dd, pos, h in recent(folder, months, cap):
        cands[pc].append((pos, h))
    out = {}
    for r in load(folder, "geo_inputs"):
        pc = clean_pc(r["postcode"])
        i = tokens(norm_unicode(r["full_address"]))
        best = None
        for pos, h in sorted(cands.get(pc, []) if pc else [], key=lambda x: x[0]):
            text = norm_unicode(h["split"])
            k = tokens(text)
            shared = set(i) & set(k)
            if len(shared) < 6:
                continue
            rr = token_set_ratio(i, k) / 100.0
            if rr < 0.75:
                continue
            j = len(shared) / len(set(i) | set(k))
            if not (j >= 0.7 or len(shared - stop) >= 3):
                continue
            b = 0.3 * j + 0.7 * rr if j < 0.6 else 0.6 * j + 0.4 * rr
            fi, fk = _flag_tokens(i, bw), _flag_tokens(k, bw)
            s = min((b + (0.10 if fi and fk else 0.0) - (0.05 if fi != fk else 0.0)) * 100, 100)
            if best is None or s > best[0]:
                best = (s, text, h, pc)
        if best and best[0] >= 87:
            out[r["row_id"]] = (s0(best[2]["ll"]), collapse(best[1] + " " + best[3]), float(round(best[0])))
        else:
            out[r["row_id"]] = MISS
    return out


def token_subset(folder: str) -> dict[int, tuple]:
    gaz = sorted(load(folder, "gazetteer"), key=lambda g: g["ord"])
    prepared = []
    for g in gaz:
        ck, ca = norm_street(g["key"]), norm_street(g["area"])
        if ck.split():
            prepared.append((set(ck.split()) | set(ca.split()), ck, ca, g))
    out = {}
    for r in load(folder, "geo_inputs"):
        i = set(norm_street(r["full_address"]).split())
        out[r["row_id"]] = MISS
        for u, ck, ca, g in prepared:
            if u <= i:
                key = " ".join(p for p in (ck, ca, s0(g["postcode"]).strip()) if p)
                out[r["row_id"]] = (s0(g["ll"]), key, 100.0)
                break
    return out


def substring_match(folder: str) -> dict[int, tuple]:
    ab = vocab(folder)["abbreviations"]
    gaz = [(norm_abbrev(g["key"], ab), g) for g in sorted(load(folder, "gazetteer"), key=lambda g: g["ord"])]
    out = {}
    for r in load(folder, "geo_inputs"):
        a = norm_abbrev(r["full_address"], ab)
        out[r["row_id"]] = MISS
        for ck, g in gaz:
            if ck and a.find(ck) > 0:
                out[r["row_id"]] = (s0(g["ll"]), s0(g["key"]), 100.0)
                break
    return out


def keyword_dictionary(folder: str) -> set[str]:
    out = set()
    for r in load(folder, "building_sheet"):
        for c, val in r.items():
            if c != "row_no" and val is not None:
                t = val.strip().lower()
                if t:
                    out.add(t)
    return out


def area_conflict(a: str, b: str, areas) -> bool:
    x = {t for t in areas if t in a}
    y = {t for t in areas if t in b}
    return bool(x) and bool(y) and x != y


def weighted_match(folder: str) -> dict[int, tuple]:
    v = vocab(folder)
    ab = v["abbreviations"]
    areas = [t for t, _ in v["areas"]]
    kws = keyword_dictionary(folder)
    gaz = [(norm_abbrev(g["key"], ab), g) for g in load(folder, "gazetteer")]
    out = {}
    for r in load(folder, "geo_inputs"):
        a = norm_abbrev(r["full_address"], ab)
        i = tokens(a)
        cands = []
        for ck, g in gaz:
            k = tokens(ck)
            if not k or not i:
                continue
            c = len(set(i) & set(k)) / len(k)
            if c < 0.6:
                continue
            rr = token_set_ratio(i, k) / 100.0
            if rr < 0.6:
                continue
            s = (0.65 * c + 0.35 * rr) * 100
            if ck in a:
                s += 10
            if len(k) >= 3 and ("pavilion" in ck or "damansara" in ck):
                s += 5
            ki, kk = any(w in a for w in kws), any(w in ck for w in kws)
            if ki and kk:
                s += 10
            elif ki != kk:
                s -= 5
            if area_conflict(a, ck, areas):
                s -= 5
            cands.append((g["ord"], s, g))
        best = running(cands)
        if best and round(best[1]) >= 80:
            out[r["row_id"]] = (s0(best[2]["ll"]), s0(best[2]["key"]), float(round(best[1])))
        else:
            out[r["row_id"]] = MISS
    return out


def bigrams(t: str) -> Counter:
    return Counter(t[i : i + 2] for i in range(len(t) - 1))


def tfidf(folder: str):
    ab = vocab(folder)["abbreviations"]
    gaz = load(folder, "gazetteer")
    n = len(gaz)
    tfs = {g["ord"]: bigrams(norm_abbrev(g["key"], ab)) for g in gaz}
    df = Counter(gram for tf in tfs.values() for gram in tf)
    idf = {gram: math.log((1 + n) / (1 + d)) + 1 for gram, d in df.items()}

    def vec(tf):
        w = {g: c * idf[g] for g, c in tf.items() if g in idf}
        norm = math.sqrt(sum(x * x for x in w.values()))
        return {g: x / norm for g, x in w.items()} if norm > 0 else {}

    return {o: vec(tf) for o, tf in tfs.items()}, vec, gaz


def tfidf_match(folder: str) -> dict[int, tuple]:
    ab = vocab(folder)["abbreviations"]
    vectors, vec, gaz = tfidf(folder)
    out = {}
    for r in load(folder, "geo_inputs"):
        x = vec(bigrams(norm_abbrev(r["full_address"], ab)))
        best = None
        for g in sorted(gaz, key=lambda g: g["ord"]):
            y = vectors[g["ord"]]
            cos = round(sum(w * y.get(k, 0.0) for k, w in x.items()), 9)
            if best is None or cos > best[0]:
                best = (cos, g)
        need = 85 if clean_pc(r["postcode"]) == "53300" else 80
        if best and round(best[0] * 100) >= need:
            out[r["row_id"]] = (s0(best[1]["ll"]), s0(best[1]["key"]), float(round(best[0] * 100)))
        else:
            out[r["row_id"]] = MISS
    return out
