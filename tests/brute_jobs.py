"""Brute-force versions of the cleaning, pair, profile and task-board jobs.

Each function returns the expected rows of one job as a list of dicts, computed row by
row in plain Python from the whole table.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict

import brute as B

PROFILE_MONTHS = (202504, 202505, 202506, 202507)
DAY = dt.date(2025, 6, 15)


def _inputs(d):
    return B.load(d, "geo_inputs")


def text_job(d, fn):
    return [{"row_id": r["row_id"], "text": fn(r["full_address"])} for r in _inputs(d)]


def normalize_unicode(d):
    return text_job(d, B.norm_unicode)


def normalize_ascii(d):
    return text_job(d, B.norm_ascii)


def normalize_street(d):
    return text_job(d, B.norm_street)


def normalize_abbrev(d):
    ab = B.vocab(d)["abbreviations"]
    return text_job(d, lambda x: B.norm_abbrev(x, ab))


def dedupe_words(d):
    return text_job(d, lambda x: B.dedupe(B.s0(x)))


def split_trailing_number(d):
    return text_job(d, B.split_trailing)


def collapse_postcode_runs(d):
    return text_job(d, B.collapse)


def drop_trailing_postcode(d):
    out = []
    for r in _inputs(d):
        t = B.s0(r["full_address"])
        w = t.split()
        pc = None if r["postcode"] is None else r["postcode"].strip()
        if len(w) >= 2 and w[-1] == pc and w[-2] == pc:
            t = " ".join(w[:-1])
        out.append({"row_id": r["row_id"], "text": t})
    return out


def extract_postcode(d):
    out = []
    for r in _inputs(d):
        m = re.search(r"\b[0-9]{5}\b", B.s0(r["full_address"]))
        out.append({"row_id": r["row_id"], "postcode": m.group(0) if m else ""})
    return out


def _ts_text(v):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        return v.strftime("%Y-%m-%d %H:%M:%S") + (f".{v.microsecond:06d}" if v.microsecond else "")
    return str(v)


def scrub_nbsp(d):
    out = []
    for r in _inputs(d):
        row = {}
        for k, v in r.items():
            t = _ts_text(v)
            row[k.replace("\u00a0", " ")] = None if t is None else t.replace("\u00a0", " ")
        out.append(row)
    return out


def tokenize(d):
    stop = set(B.terms(d, "stop_a"))
    out = []
    for r in _inputs(d):
        toks = B.tokens(r["full_address"])
        out.append({"row_id": r["row_id"], "tokens": toks, "effective": [t for t in toks if t not in stop]})
    return out


def parse_token_list(d):
    return [{"ord": h["ord"], "tokens": B.parse_tokens(h["split"])} for h in B.load(d, "geo_history")]


def format_token_list(d):
    out = []
    for h in B.load(d, "geo_history"):
        items = B.token_items(h["split"])
        text = h["split"] if items is None else ", ".join(t[:1].upper() + t[1:].lower() for t in items)
        out.append({"ord": h["ord"], "text": text})
    return out


def keyword_dictionary(d):
    return [{"keyword": k} for k in B.keyword_dictionary(d)]


def flag_building(d):
    kws = B.terms(d, "building_b")
    words = {w for k in kws for w in k.split()}
    out = []
    for r in _inputs(d):
        t = B.norm_unicode(r["full_address"])
        out.append({"row_id": r["row_id"], "token_flag": bool(set(t.split()) & words), "substring_flag": any(k in t for k in kws)})
    return out


def _classify(text, rules):
    t = B.s0(text).lower()
    for label, terms in rules:
        if any(term in t for term in terms):
            return label
    return "Unknown"


def classify_place(d):
    rules = B.grouped(d, "place_types")
    return [{"row_id": r["row_id"], "place_type": _classify(r["full_address"], rules)} for r in _inputs(d)]


def _categories(key, cats):
    k = key.lower()
    return [c for c, terms in cats if any(re.search(r"\b" + re.escape(t) + r"\b", k) for t in terms)]


def tag_categories(d):
    cats = B.grouped(d, "categories")
    return [
        {"ord": g["ord"], "category": c} for g in B.load(d, "gazetteer") if g["key"] is not None for c in _categories(g["key"], cats)
    ]


def enrich_places(d):
    rules = B.grouped(d, "place_types")
    out = []
    for r in _inputs(d):
        a = B.s0(r["full_address"]).replace("\u00a0", " ")
        m = re.search(r"\b[0-9]{5}\b", a)
        out.append({"row_id": r["row_id"], "place_type": _classify(a, rules), "postcode_extracted": m.group(0) if m else ""})
    return out


# ---------------------------------------------------------------------------- pairs


def _pairs(d):
    nodes = defaultdict(list)
    for n in B.load(d, "geo_nodes"):
        pc = B.clean_pc(n["postcode"])
        if pc:
            nodes[pc].append(n)
    for r in _inputs(d):
        pc = B.clean_pc(r["postcode"])
        for n in nodes.get(pc, []) if pc else []:
            ti, tk = B.norm_unicode(r["full_address"]), B.norm_unicode(n["key"])
            yield r, n, pc, ti, tk, B.tokens(ti), B.tokens(tk)


def block_candidates(d):
    return [{"row_id": r["row_id"], "ord": n["ord"], "postcode": pc} for r, n, pc, *_ in _pairs(d)]


def score_jaccard(d):
    out = []
    for r, n, pc, ti, tk, i, k in _pairs(d):
        u = set(i) | set(k)
        out.append({"row_id": r["row_id"], "ord": n["ord"], "jaccard": len(set(i) & set(k)) / len(u) if u else 0.0})
    return out


def score_containment(d):
    out = []
    for r, n, pc, ti, tk, i, k in _pairs(d):
        out.append({"row_id": r["row_id"], "ord": n["ord"], "containment": len(set(i) & set(k)) / len(k) if k else 0.0})
    return out


def score_overlap(d):
    stop = set(B.terms(d, "stop_b"))
    out = []
    for r, n, pc, ti, tk, i, k in _pairs(d):
        shared = set(i) & set(k)
        eff = shared - stop
        out.append(
            {"row_id": r["row_id"], "ord": n["ord"], "overlap": len(shared), "effective": len(eff), "primary": any(len(t) > 2 for t in eff)}
        )
    return out


def score_token_set(d):
    return [{"row_id": r["row_id"], "ord": n["ord"], "token_set": B.token_set_ratio(i, k)} for r, n, pc, ti, tk, i, k in _pairs(d)]


def flag_area_conflict(d):
    areas = B.terms(d, "areas")
    return [{"row_id": r["row_id"], "ord": n["ord"], "conflict": B.area_conflict(ti, tk, areas)} for r, n, pc, ti, tk, i, k in _pairs(d)]


def building_adjustment(d):
    kws = B.terms(d, "building_b")
    out = []
    for r, n, pc, ti, tk, i, k in _pairs(d):
        fi, fk = B._flag_tokens(i, kws), B._flag_tokens(k, kws)
        out.append({"row_id": r["row_id"], "ord": n["ord"], "boost": 0.10 if fi and fk else 0.0, "penalty": 0.05 if fi != fk else 0.0})
    return out


def best_candidate(d):
    by_input = defaultdict(list)
    for r, n, pc, ti, tk, i, k in _pairs(d):
        c = len(set(i) & set(k)) / len(k) if k else 0.0
        by_input[r["row_id"]].append((n["ord"], c * 100, None))
    out = []
    for rid, cands in by_input.items():
        o, s, _ = B.running(cands)
        out.append({"row_id": rid, "ord": o, "score": s})
    return out


def recent_candidates(d):
    return [{"ord": o, "postcode": pc, "data_date": dd, "pos": pos} for o, pc, dd, pos, _ in B.recent(d)]


def score_partial(d):
    gaz = defaultdict(list)
    for g in B.load(d, "gazetteer"):
        pc = B.clean_pc(g["postcode"])
        if pc:
            gaz[pc].append(g)
    out = []
    for r in _inputs(d):
        pc = B.clean_pc(r["postcode"])
        for g in gaz.get(pc, []) if pc else []:
            s, t = B.s0(r["full_address"]).strip().lower(), B.s0(g["key"]).strip().lower()
            out.append({"row_id": r["row_id"], "ord": g["ord"], "partial": B.partial_ratio(s, t)})
    return out


# ---------------------------------------------------------------------------- profiles


def monthly_counts(d):
    c = Counter(h["data_date"] for h in B.load(d, "geo_history"))
    return [{"data_date": m, "rows": c.get(m, 0)} for m in PROFILE_MONTHS]


def _first_rows(d, n=3):
    by = defaultdict(list)
    for h in B.load(d, "geo_history"):
        if h["data_date"] in PROFILE_MONTHS:
            by[h["data_date"]].append(h)
    return {m: sorted(v, key=lambda h: h["ord"])[:n] for m, v in by.items()}


def monthly_preview(d):
    out = []
    for m, rows in _first_rows(d).items():
        for pos, h in enumerate(rows, start=1):
            out.append({"data_date": m, "pos": pos, "ord": h["ord"], "address": h["address"], "postcode": h["postcode"], "ll": h["ll"]})
    return out


def monthly_history_profile(d):
    counts = {r["data_date"]: r["rows"] for r in monthly_counts(d)}
    first = _first_rows(d)
    out = []
    for m in PROFILE_MONTHS:
        rows = first.get(m, [])
        if not rows:
            out.append({"data_date": m, "rows": counts[m], "position": 0, "ord": None, "address": None, "postcode": None, "ll": None})
        for pos, h in enumerate(rows, start=1):
            out.append(
                {"data_date": m, "rows": counts[m], "position": pos, "ord": h["ord"], "address": h["address"], "postcode": h["postcode"], "ll": h["ll"]}
            )
    return out


def postcode_record_view(d):
    rows = sorted((h for h in B.load(d, "geo_history") if B.clean_pc(h["postcode"]) == "43000"), key=lambda h: h["ord"])[:100]
    cols = ["ord", "address", "postcode", "ll", "data_date", "split"]
    return [{"n": n, **{c: h[c] for c in cols}} for n, h in enumerate(rows, start=1)]


def month_range(d):
    cols = ["ord", "postcode", "ll", "split", "data_date"]
    return [{c: h[c] for c in cols} for h in B.load(d, "geo_history") if h["data_date"] is not None and 202501 <= h["data_date"] <= 202512]


def drop_generic_matches(d):
    states = set(B.terms(d, "states"))
    out = []
    for h in B.load(d, "geo_history"):
        items = B.token_items(h["split"])
        if items is not None:
            kept = [t for t in items if not t.isdigit()]
            if len(kept) <= 3 and any(t.lower() in states for t in kept):
                continue
        out.append({"ord": h["ord"]})
    return out


def flag_generic_keys(d):
    out = []
    for g in B.load(d, "gazetteer"):
        t = B.norm_street(g["key"])
        out.append({"ord": g["ord"], "generic": len(set(t.split())) < 4 and not re.search(r"[0-9]", t)})
    return out


def _noisy(key):
    k = key.strip().lower()
    return bool(re.fullmatch(r"jalan\s*[0-9]+[a-z]?", k)) or ("jalan " in k and len(k.split()) <= 3)


def drop_noisy_names(d):
    return [{"ord": g["ord"], "key": g["key"]} for g in B.load(d, "gazetteer") if g["key"] is not None and not _noisy(g["key"])]


def _key_stats(d):
    stats = {}
    for g in B.load(d, "gazetteer"):
        k = g["key"]
        if k is None:
            continue
        n, first = stats.get(k, (0, g["ord"]))
        stats[k] = (n + 1, min(first, g["ord"]))
    return stats


def most_frequent_key(d):
    stats = _key_stats(d)
    if not stats:
        return []
    k = max(stats, key=lambda k: (stats[k][0], -stats[k][1]))
    return [{"key": k, "count": stats[k][0]}]


def duplicate_keys(d):
    dups = sorted(((k, n, f) for k, (n, f) in _key_stats(d).items() if n > 1), key=lambda x: x[2])
    return [{"key": k, "count": n, "first_ord": f, "rank": i} for i, (k, n, f) in enumerate(dups, start=1)]


def key_summary(d):
    top = most_frequent_key(d)
    if not top:
        return []
    dups = [r["key"] for r in duplicate_keys(d)]
    return [
        {
            "top_key": top[0]["key"],
            "first_duplicates": ", ".join(dups[:5]) if dups else "-",
            "duplicate_count": len(dups),
            "all_duplicates": "; ".join(dups),
        }
    ]


def category_names(d):
    cats = B.grouped(d, "categories")
    keys = {g["key"].strip() for g in B.load(d, "gazetteer") if g["key"] is not None}
    by = defaultdict(set)
    for k in keys:
        if _noisy(k):
            continue
        for c in _categories(k, cats):
            by[c].add(k)
    return [{"category": c, "key": k, "pos": i} for c, ks in by.items() for i, k in enumerate(sorted(ks), start=1)]


def key_list_report(d):
    names = [c for c, _ in B.grouped(d, "categories")]
    lists = defaultdict(list)
    for r in sorted(category_names(d), key=lambda r: r["pos"]):
        lists[r["category"]].append(r["key"])
    n = max((len(v) for v in lists.values()), default=0)
    return [{"position": i + 1, **{c: lists[c][i] if i < len(lists[c]) else "" for c in names}} for i in range(n)]


def building_mention_counts(d, postcode="43000", threshold=90):
    targets = B.terms(d, "mention_targets")
    addresses = {
        h["address"].strip().lower() for h in B.load(d, "geo_history") if h["address"] is not None and B.clean_pc(h["postcode"]) == postcode
    }
    return [{"name": t, "count": sum(1 for a in addresses if B.partial_ratio(t, a) >= threshold)} for t in targets]


# ---------------------------------------------------------------------------- task board

FORMATS = ("%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S", "%d/%m/%Y %H:%M:%S")


def parse_time(v):
    v = v.strip()
    for f in FORMATS:
        try:
            return dt.datetime.strptime(v, f)
        except ValueError:
            pass
    return None


def latest(row):
    ts = [t for t in (parse_time(row[c]) for c in ("start_time", "end_time", "pool_up")) if t is not None]
    return max(ts) if ts else None


def latest_activity(d):
    return [{"ord": r["ord"], "latest": latest(r)} for r in B.load(d, "task_log")]


def day_view(d, day=DAY):
    prefix = "PoolMaster_" + day.strftime("%Y%m%d")
    rows = sorted((r for r in B.load(d, "task_log") if r["pool_name"].startswith(prefix)), key=lambda r: -r["ord"])
    return rows


def task_day_view(d):
    return [{"rank": i, **r} for i, r in enumerate(day_view(d), start=1)]


def _pick(rows):
    stats = {}
    for r in rows:
        p = r["pool_name"]
        if not p:
            continue
        lt, fo = stats.get(p, (None, r["ord"]))
        t = latest(r)
        lt = t if lt is None else (lt if t is None else max(lt, t))
        stats[p] = (lt, min(fo, r["ord"]))
    if not stats:
        return None
    return max(stats, key=lambda p: (stats[p][0] is not None, stats[p][0] or dt.datetime.min, stats[p][1]))


def latest_pool(d):
    p = _pick(day_view(d))
    return [] if p is None else [{"pool_name": p}]


def task_pool_view(d):
    rows = day_view(d)
    p = _pick(rows)
    kept = [r for r in rows if r["pool_name"] == p]
    return [{"rank": i, "ord": r["ord"], "pool_name": r["pool_name"]} for i, r in enumerate(kept, start=1)]


def pool_names(d):
    names = sorted({r["pool_name"] for r in day_view(d) if r["pool_name"] is not None})
    return [{"pool_name": p, "pos": i} for i, p in enumerate(names, start=1)]


def _day_of(pool):
    m = re.match(r"PoolMaster_([0-9]{8})", pool or "")
    if not m:
        return None
    try:
        return dt.datetime.strptime(m.group(1), "%Y%m%d").date()
    except ValueError:
        return None


def task_board_daily(d):
    by_day = defaultdict(list)
    for r in B.load(d, "task_log"):
        day = _day_of(r["pool_name"])
        if day is not None:
            by_day[day].append(r)
    out = []
    for day, rows in by_day.items():
        p = _pick(rows)
        kept = sorted((r for r in rows if r["pool_name"] == p), key=lambda r: -r["ord"])
        out += [{"day": day, "pool_name": p, "ord": r["ord"], "rank": i} for i, r in enumerate(kept, start=1)]
    return out


def live_latest_pool(d):
    return [{"day": r["day"], "pool_name": r["pool_name"]} for r in task_board_daily(d) if r["rank"] == 1]
