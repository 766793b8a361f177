"""Brute-force versions of the reports in plain Python, for the tests.

They read the landed tables with pyarrow and compute each report row by row
with the standard library, independently of the Spark plans under test.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import unicodedata
from collections import Counter, defaultdict

import pyarrow.parquet as pq

UTC = dt.timezone.utc
FIELDS = ("title", "subreddit", "url")


def load(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def _no_dupes(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate member")
    return dict(pairs)


def _no_constants(name):
    raise ValueError(f"not JSON: {name}")


_BAD = object()


def strict_json(text):
    """Parsed value, or _BAD when the text is not strict JSON."""
    if text is None:
        return _BAD
    try:
        return json.loads(text, object_pairs_hook=_no_dupes, parse_constant=_no_constants)
    except (ValueError, RecursionError):
        return _BAD


def dec(b):
    return None if b is None else bytes(b).decode("utf-8", "replace")


def is_post_child(c):
    return (
        isinstance(c, dict)
        and isinstance(c.get("data"), dict)
        and all(isinstance(c["data"].get(f), str) for f in FIELDS)
    )


def parse_poll(body):
    doc = strict_json(body)
    if doc is _BAD:
        return "bad_json", None
    if not isinstance(doc, dict) or not isinstance(doc.get("data"), dict) or not isinstance(doc["data"].get("children"), list):
        return "bad_envelope", None
    return "ok", doc["data"]["children"]


def posts(tables_dir):
    out = []
    for p in load(tables_dir, "listing_polls"):
        status, children = parse_poll(p["body"])
        if status != "ok":
            continue
        for i, c in enumerate(children):
            if is_post_child(c):
                d = c["data"]
                out.append(dict(poll_id=p["poll_id"], pos=i, fetched_at=p["fetched_at"], **{f: d[f] for f in FIELDS}))
    return out


def distinct(rows, key=("partition", "offset")):
    seen = {}
    for r in rows:
        seen.setdefault(tuple(r[k] for k in key), r)
    return list(seen.values())


def post_value(text):
    doc = strict_json(text)
    if doc is _BAD:
        return "bad_json", None
    if not isinstance(doc, dict) or not all(isinstance(doc.get(f), str) for f in FIELDS):
        return "bad_post", None
    return None, doc


def counted(tables_dir):
    return [
        r for r in distinct(load(tables_dir, "post_records")) if r["key"] is not None and r["value"] is not None
    ]


def count_by_key(tables_dir):
    return Counter(dec(r["key"]) for r in counted(tables_dir))


def changes(tables_dir):
    out = []
    for r in distinct(load(tables_dir, "count_changelog")):
        if r["key"] is None:
            continue
        v = r["value"]
        out.append(dict(r, key=dec(r["key"]), value=None if v is None else int.from_bytes(v, "big", signed=True)))
    return out


def by_key_in_order(rows):
    g = defaultdict(list)
    for r in rows:
        g[r["key"]].append(r)
    for k in g:
        g[k].sort(key=lambda r: (r["offset"], r["partition"]))
    return g


def latest_table(rows):
    return {k: rs[-1]["value"] for k, rs in by_key_in_order(rows).items() if rs[-1]["value"] is not None}


def micros(ts):
    return (ts - dt.datetime(1970, 1, 1, tzinfo=UTC)) // dt.timedelta(microseconds=1)


# ---------------------------------------------------------------- reports
def r_posts_per_subreddit(d):
    return [(k, n) for k, n in Counter(p["subreddit"] for p in posts(d)).items()]


def r_listing_posts(d):
    return [(p["poll_id"], p["pos"], p["fetched_at"], p["title"], p["subreddit"], p["url"]) for p in posts(d)]


def r_listing_children(d):
    out = []
    for p in load(d, "listing_polls"):
        status, children = parse_poll(p["body"])
        if status == "ok":
            out += [(p["poll_id"], i, is_post_child(c), c) for i, c in enumerate(children)]
    return out


def r_listing_rejects(d):
    out = []
    for p in load(d, "listing_polls"):
        status, children = parse_poll(p["body"])
        if status != "ok":
            out.append((p["poll_id"], None, status, p["body"]))
        else:
            out += [(p["poll_id"], i, "bad_post", c) for i, c in enumerate(children) if not is_post_child(c)]
    return out


def r_poll_summary(d):
    out = []
    for p in load(d, "listing_polls"):
        status, children = parse_poll(p["body"])
        children = children or []
        n_posts = sum(1 for c in children if is_post_child(c))
        out.append((p["poll_id"], p["fetched_at"], status, len(children), n_posts, len(children) - n_posts))
    return out


def r_posts_per_poll_subreddit(d):
    return [(a, b, n) for (a, b), n in Counter((p["poll_id"], p["subreddit"]) for p in posts(d)).items()]


def r_daily_subreddit_sightings(d):
    c = Counter((p["fetched_at"].astimezone(UTC).date(), p["subreddit"]) for p in posts(d))
    return [(a, b, n) for (a, b), n in c.items()]


def r_distinct_posts_per_subreddit(d):
    g = defaultdict(list)
    for p in posts(d):
        g[p["subreddit"]].append(p["url"])
    return [(k, len(v), len(set(v))) for k, v in g.items()]


def r_post_sightings(d):
    g = defaultdict(list)
    for p in posts(d):
        g[p["url"]].append(p["poll_id"])
    return [(k, len(v), len(set(v)), min(v), max(v)) for k, v in g.items()]


def r_post_rank_stats(d):
    g = defaultdict(list)
    for p in posts(d):
        g[p["url"]].append(p["pos"])
    return [(k, len(v), min(v), max(v), sum(v) / len(v)) for k, v in g.items()]


def r_new_posts_per_poll(d):
    seen = set()
    out = []
    for p in sorted(load(d, "listing_polls"), key=lambda p: p["poll_id"]):
        status, children = parse_poll(p["body"])
        if status != "ok":
            continue
        n = new = 0
        for c in children:
            if is_post_child(c):
                n += 1
                u = c["data"]["url"]
                if u not in seen:
                    seen.add(u)
                    new += 1
        out.append((p["poll_id"], n, new))
    return out


def r_poll_gaps(d):
    ps = sorted(load(d, "listing_polls"), key=lambda p: (p["fetched_at"], p["poll_id"]))
    out = []
    for a, b in zip(ps, ps[1:]):
        gap = micros(b["fetched_at"]) - micros(a["fetched_at"])
        if gap > 1_800_000_000:
            out.append((b["poll_id"], a["poll_id"], b["fetched_at"], gap))
    return out


def r_count_by_key(d):
    return list(count_by_key(d).items())


def r_count_updates(d):
    rows = [dict(r, key=dec(r["key"])) for r in counted(d)]
    out = []
    for k, rs in by_key_in_order(rows).items():
        out += [(r["partition"], r["offset"], k, i + 1) for i, r in enumerate(rs)]
    return out


def r_top_subreddits(d):
    items = sorted(count_by_key(d).items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:10]
    return [(i + 1, k, n) for i, (k, n) in enumerate(items)]


def r_topic_replay_from_offsets(d):
    c = Counter(dec(r["key"]) for r in counted(d) if r["offset"] >= 5_000_010_000)
    return list(c.items())


def r_hourly_key_counts(d):
    c = Counter()
    for r in counted(d):
        h = r["timestamp"].astimezone(UTC).replace(minute=0, second=0, microsecond=0)
        c[(h, dec(r["key"]))] += 1
    return [(h, k, n) for (h, k), n in c.items()]


def r_key_first_last_seen(d):
    g = defaultdict(list)
    for r in distinct(load(d, "post_records")):
        if r["key"] is not None:
            g[dec(r["key"])].append(r["timestamp"])
    return [(k, min(v), max(v), len(v)) for k, v in g.items()]


def r_decode_topic_records(d):
    return [(r["partition"], r["offset"], r["timestamp"], dec(r["key"]), dec(r["value"])) for r in distinct(load(d, "post_records"))]


def r_dedupe_landed_records(d):
    rows = distinct(load(d, "post_records"), ("topic", "partition", "offset"))
    return [(r["topic"], r["partition"], r["offset"], r["timestamp"], r["key"], r["value"]) for r in rows]


def r_decode_post_messages(d):
    out = []
    for r in distinct(load(d, "post_records")):
        reason, doc = post_value(dec(r["value"]))
        if reason is None:
            out.append((r["partition"], r["offset"], doc["title"], doc["subreddit"], doc["url"]))
    return out


def r_post_message_rejects(d):
    out = []
    for r in distinct(load(d, "post_records")):
        raw = dec(r["value"])
        reason, _ = post_value(raw)
        if reason is not None:
            out.append((r["partition"], r["offset"], reason, raw))
    return out


def r_latest_post_by_key(d):
    rows = []
    for r in distinct(load(d, "post_records")):
        if r["key"] is None:
            continue
        reason, doc = post_value(dec(r["value"]))
        if reason is None:
            rows.append(dict(partition=r["partition"], offset=r["offset"], key=dec(r["key"]), doc=doc))
    out = []
    for k, rs in by_key_in_order(rows).items():
        r = rs[-1]
        out.append((k, r["partition"], r["offset"], r["doc"]["title"], r["doc"]["subreddit"], r["doc"]["url"]))
    return out


def r_record_trace_lines(d):
    def s(x):
        return "null" if x is None else x

    return [
        (r["partition"], r["offset"], f"Received record: key={s(dec(r['key']))}, value={s(dec(r['value']))}")
        for r in distinct(load(d, "post_records"))
    ]


def r_key_value_mismatch(d):
    out = []
    for r in distinct(load(d, "post_records")):
        if r["key"] is None:
            continue
        reason, doc = post_value(dec(r["value"]))
        if reason is None and doc["subreddit"] != dec(r["key"]):
            out.append((r["partition"], r["offset"], dec(r["key"]), doc["subreddit"]))
    return out


def _well_formed(b):
    if b is None:
        return True
    try:
        bytes(b).decode("utf-8", "strict")
        return True
    except UnicodeDecodeError:
        return False


def r_invalid_utf8_records(d):
    out = []
    for r in distinct(load(d, "post_records")):
        bk, bv = not _well_formed(r["key"]), not _well_formed(r["value"])
        if bk or bv:
            out.append((r["partition"], r["offset"], bk, bv))
    return out


def r_subreddit_case_variants(d):
    g = defaultdict(Counter)
    for r in distinct(load(d, "post_records")):
        if r["key"] is not None:
            k = dec(r["key"])
            g[k.strip(" \t\n").lower()][k] += 1
    return [
        (n, sorted(c, key=lambda s: s.encode("utf-8")), sum(c.values())) for n, c in g.items() if len(c) >= 2
    ]


def r_partition_skew(d):
    g = defaultdict(Counter)
    total = Counter()
    for r in distinct(load(d, "post_records")):
        total[r["partition"]] += 1
        if r["key"] is not None:
            g[r["partition"]][dec(r["key"])] += 1
    out = []
    for p, n in total.items():
        c = g[p]
        if c:
            k, m = min(c.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))
            out.append((p, n, len(c), k, m, m / n))
        else:
            out.append((p, n, 0, None, None, None))
    return out


def r_late_records(d):
    rows = distinct(load(d, "post_records"))
    g = defaultdict(list)
    for r in rows:
        g[r["partition"]].append(r)
    out = []
    for p, rs in g.items():
        rs.sort(key=lambda r: r["offset"])
        hw = None
        for r in rs:
            if hw is not None:
                lat = micros(hw) - micros(r["timestamp"])
                if lat > 3_600_000_000:
                    out.append((p, r["offset"], r["timestamp"], hw, lat))
            hw = r["timestamp"] if hw is None else max(hw, r["timestamp"])
    return out


def r_approx_distinct_keys_exact(d):
    return len({dec(r["key"]) for r in load(d, "post_records") if r["key"] is not None})


def r_count_changes(d):
    return [(r["partition"], r["offset"], r["key"], r["value"]) for r in changes(d)]


def r_compact_changelog(d):
    return [(k, rs[-1]["partition"], rs[-1]["offset"], rs[-1]["value"]) for k, rs in by_key_in_order(changes(d)).items()]


def r_count_table(d):
    return list(latest_table(changes(d)).items())


def r_tombstoned_keys(d):
    out = []
    for k, rs in by_key_in_order(changes(d)).items():
        if rs[-1]["value"] is None:
            prev = [r["value"] for r in rs if r["value"] is not None]
            out.append((k, rs[-1]["partition"], rs[-1]["offset"], prev[-1] if prev else None))
    return out


def r_count_regressions(d):
    out = []
    for k, rs in by_key_in_order(changes(d)).items():
        for a, b in zip(rs, rs[1:]):
            if a["value"] is not None and b["value"] is not None and b["value"] < a["value"]:
                out.append((b["partition"], b["offset"], k, a["value"], b["value"]))
    return out


def r_counts_as_of(d):
    cutoff = dt.datetime(2026, 3, 16, tzinfo=UTC)
    return list(latest_table([r for r in changes(d) if r["timestamp"] <= cutoff]).items())


def r_count_change_stats(d):
    out = []
    for k, rs in by_key_in_order(changes(d)).items():
        vals = [r["value"] for r in rs if r["value"] is not None]
        offs = [r["offset"] for r in rs]
        out.append(
            (k, len(rs), len(rs) - len(vals), min(offs), max(offs), min(vals) if vals else None, max(vals) if vals else None)
        )
    return out


def r_changelog_recount_diff(d):
    rec = count_by_key(d)
    pub = latest_table(changes(d))
    out = []
    for k in set(rec) | set(pub):
        a, b = rec.get(k), pub.get(k)
        if a != b:
            out.append((k, a, b))
    return out


def r_count_change_lines(d):
    return [
        (r["partition"], r["offset"], f"[Reddit Post Count Table]: {r['key']}, {'null' if r['value'] is None else r['value']}")
        for r in changes(d)
    ]


def r_counter_lines(d):
    def s(x):
        return "null" if x is None else x

    return [
        (r["partition"], r["offset"], f"Topic: {r['topic']}, Partition: {r['partition']},Key:{s(dec(r['key']))}, Value: {s(dec(r['value']))}, ")
        for r in distinct(load(d, "counter_records"))
    ]


def _is_counter(r):
    v = r["value"]
    if r["key"] is None or bytes(r["key"]) != b"testKey" or v is None:
        return False
    v = bytes(v)
    return v.isdigit() and v.isascii() and (v == b"0" or not v.startswith(b"0"))


def r_counter_stray_records(d):
    return [
        (r["partition"], r["offset"], dec(r["key"]), dec(r["value"]))
        for r in distinct(load(d, "counter_records"))
        if not _is_counter(r)
    ]


def r_daily_topic_volume(d):
    g = defaultdict(lambda: [0, 0, 0, 0])
    for t in ("post_records", "count_changelog", "counter_records"):
        for r in distinct(load(d, t), ("topic", "partition", "offset")):
            a = g[(r["topic"], r["timestamp"].astimezone(UTC).date())]
            a[0] += 1
            a[1] += r["key"] is None
            a[2] += r["value"] is None
            a[3] += len(r["key"] or b"") + len(r["value"] or b"")
    return [(t, day, *v) for (t, day), v in g.items()]


def r_partition_offset_ranges(d):
    g = defaultdict(list)
    for t in ("post_records", "count_changelog", "counter_records"):
        for r in distinct(load(d, t), ("topic", "partition", "offset")):
            g[(r["topic"], r["partition"])].append(r)
    return [
        (t, p, min(r["offset"] for r in rs), max(r["offset"] for r in rs), len(rs),
         min(r["timestamp"] for r in rs), max(r["timestamp"] for r in rs))
        for (t, p), rs in g.items()
    ]


def r_key_partition_conflicts(d):
    g = defaultdict(set)
    for t in ("post_records", "count_changelog"):
        for r in distinct(load(d, t), ("topic", "partition", "offset")):
            if r["key"] is not None:
                g[(r["topic"], bytes(r["key"]))].add((r["partition"], r["offset"]))
    out = []
    for (t, k), recs in g.items():
        parts = sorted({p for p, _ in recs})
        if len(parts) >= 2:
            out.append((t, k, parts, len(recs)))
    return out


def r_reject_summary(d):
    c = Counter(("listing", r[2]) for r in r_listing_rejects(d))
    c.update(("post_record", r[2]) for r in r_post_message_rejects(d))
    return [(s, r, n) for (s, r), n in c.items()]


def r_encode_count_records(d):
    return [(k.encode("utf-8"), n.to_bytes(8, "big", signed=True)) for k, n in count_by_key(d).items()]


def r_directed_partition_write(d):
    return [
        (r["partition"], r["offset"], 0, r["key"], r["value"]) for r in distinct(load(d, "counter_records"))
    ]


def r_listing_ingest(d):
    return [
        (p["poll_id"], p["pos"], p["subreddit"], {f: p[f] for f in FIELDS}) for p in posts(d)
    ]


def normalize(v):
    """Comparable form of one value: timestamps as UTC microseconds, floats rounded."""
    if isinstance(v, dt.datetime):
        return micros(v if v.tzinfo else v.replace(tzinfo=UTC))
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(normalize(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, normalize(x)) for k, x in v.items()))
    return v


def normalize_rows(rows):
    return sorted((tuple(normalize(v) for v in r) for r in rows), key=repr)


def r_repeated_poll_bodies(d):
    ps = sorted(load(d, "listing_polls"), key=lambda p: (p["fetched_at"], p["poll_id"]))
    return [(b["poll_id"], a["poll_id"], b["fetched_at"]) for a, b in zip(ps, ps[1:]) if a["body"] == b["body"]]


def r_posts_with_published_count(d):
    log = by_key_in_order(changes(d))
    out = []
    for r in counted(d):
        key = dec(r["key"])
        seen = [c for c in log[key] if c["timestamp"] <= r["timestamp"]]
        out.append((r["partition"], r["offset"], key, seen[-1]["value"] if seen else None))
    return out


def r_post_listing_stays(d):
    usable = sorted(
        (p["fetched_at"], p["poll_id"], parse_poll(p["body"])[1]) for p in load(d, "listing_polls") if parse_poll(p["body"])[0] == "ok"
    )
    runs, stays = {}, Counter()
    out = []
    for fetched_at, poll_id, children in usable:
        held = {}
        for i, c in enumerate(children):
            if is_post_child(c):
                held.setdefault(c["data"]["url"], i)
        out += [(u, *runs.pop(u)) for u in set(runs) - set(held)]
        for url, pos in held.items():
            if url in runs:
                stay, first, _, entered, _, n, best = runs[url]
                runs[url] = (stay, first, poll_id, entered, fetched_at, n + 1, min(best, pos))
            else:
                stays[url] += 1
                runs[url] = (stays[url], poll_id, poll_id, fetched_at, fetched_at, 1, pos)
    return out + [(u, *run) for u, run in runs.items()]


def r_undelivered_posts(d):
    listed = Counter(tuple(p[f] for f in FIELDS) for p in posts(d))
    values = (post_value(dec(r["value"])) for r in distinct(load(d, "post_records")))
    delivered = Counter(tuple(doc[f] for f in FIELDS) for reason, doc in values if reason is None)
    return [(*post, n, delivered[post]) for post, n in listed.items() if delivered[post] < n]


def r_subreddit_title_terms(d):
    urls = defaultdict(set)
    subreddits = set()
    for r in distinct(load(d, "post_records")):
        reason, doc = post_value(dec(r["value"]))
        if reason is None:
            subreddits.add(doc["subreddit"])
            title = "".join(c if unicodedata.category(c)[0] in "LMN" else " " for c in doc["title"].lower())
            for term in title.split(" "):
                if term:
                    urls[doc["subreddit"], term].add(doc["url"])
    spread = Counter(term for _, term in urls)
    ranked = defaultdict(list)
    for (subreddit, term), found in urls.items():
        ranked[subreddit].append((-len(found) * math.log(len(subreddits) / spread[term]), term, len(found), spread[term]))
    return [
        (subreddit, rank, term, n, s, -score)
        for subreddit, terms in ranked.items()
        for rank, (score, term, n, s) in enumerate(sorted(terms)[:10], 1)
    ]


def lost_numbers(numbers):
    """Ranges with the same loss, number by number."""
    received, out = Counter(numbers), []
    for n in range(max(received, default=0), 0, -1):
        sent = max(received[m] for m in received if m >= n)
        lost = sent - received[n]
        if lost and out and out[-1][0] == n + 1 and out[-1][2] == lost:
            out[-1] = (n, out[-1][1], lost)
        elif lost:
            out.append((n, n, lost))
    return out


def r_trending_subreddits(d):
    hour = dt.timedelta(hours=1)
    counts = Counter((r["timestamp"].replace(minute=0, second=0, microsecond=0), dec(r["key"])) for r in counted(d))
    ranked = defaultdict(list)
    for (start, key), n in counts.items():
        before = sum(counts.get((start - i * hour, key), 0) for i in range(1, 25))
        score = (n - before / 24) / math.sqrt(before / 24 + 1)
        if score > 0:
            ranked[start].append((-score, key, n, before))
    return [(s, i, key, n, b, -score) for s, found in ranked.items() for i, (score, key, n, b) in enumerate(sorted(found)[:10], 1)]


def r_overcounted_subreddits(d):
    stood, ranges = {}, defaultdict(list)
    for c in sorted(distinct(load(d, "consumer_commits"), ["commit_id"]), key=lambda c: c["commit_id"]):
        if c["group_id"] == "reddit-streams":
            position = -1 if c["position"] is None else c["position"]
            ranges[c["partition"]].append((stood.get(c["partition"], -1), position))
            stood[c["partition"]] = position
    out = defaultdict(lambda: [0, 0])
    for r in counted(d):
        reads = sum(a <= r["offset"] < b for a, b in ranges[r["partition"]])
        if reads > 1:
            out[dec(r["key"])][0] += 1
            out[dec(r["key"])][1] += reads - 1
    return [(k, *v) for k, v in out.items()]


def spread_of_stories(posts):
    """Posts as (title, subreddit, url, timestamp); posts are joined one by one."""
    parent = {}

    def top(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for title, _, url, _ in posts:
        if title.strip(" \t\n"):
            parent[top(("title", title))] = top(("url", url))
    story, found = {}, defaultdict(list)
    for _, _, url, _ in posts:
        root = top(("url", url))
        story[root] = min(story.get(root, url), url)
    for _, subreddit, url, at in posts:
        found[story[top(("url", url))], subreddit].append(at)
    ways = defaultdict(list)
    for (name, subreddit), times in found.items():
        ways[name].append((min(times), subreddit, len(times)))
    return [(name, s, at, i, n) for name, way in ways.items() for i, (at, s, n) in enumerate(sorted(way), 1)]


def r_story_spread(d):
    values = ((post_value(dec(r["value"])), r["timestamp"]) for r in distinct(load(d, "post_records")))
    return spread_of_stories([(*(doc[f] for f in ("title", "subreddit", "url")), at) for (reason, doc), at in values if reason is None])
