"""Raw feed-line parsing against a brute-force statement with Python's json."""

import json
import re
from datetime import datetime, timezone

from moodtide.plans import batch
from moodtide.plans.common import tables
from tests.conftest import data_dir


def expected(payload):
    if payload.strip() == "":
        return "blank", None
    try:
        o = json.loads(payload)
    except ValueError:
        return "malformed", None
    if not isinstance(o, dict):
        return "malformed", None
    if "delete" in o or "limit" in o:
        return "notice", None
    pid = o.get("id")
    if not (isinstance(pid, int) and not isinstance(pid, bool)):
        s = o.get("id_str")
        pid = int(s) if isinstance(s, str) and re.fullmatch(r"[0-9]+", s) else None
    if pid is None:
        return "no_id", None
    ext = o.get("extended")
    text = ext.get("full_text") if isinstance(ext, dict) else None
    if not isinstance(text, str):
        text = o.get("text")
    if not isinstance(text, str):
        return "no_text", None
    ca = o.get("created_at")
    ts = None
    if isinstance(ca, str):
        for fmt in ("%a %b %d %H:%M:%S %z %Y", "%Y-%m-%dT%H:%M:%S.%fZ", "%Y-%m-%dT%H:%M:%SZ"):
            try:
                ts = datetime.strptime(ca, fmt)
                break
            except ValueError:
                pass
    if ts is None:
        return "bad_time", None
    if ts.tzinfo is not None:
        ts = ts.astimezone(timezone.utc).replace(tzinfo=None)
    return "status", (pid, ts, text)


def test_lines_split_into_statuses_notices_and_quarantine(spark):
    d = data_dir("sf0.01")
    lines = tables(spark, d, "status_lines").collect()
    want = {(r["source_file"], r["line_no"]): expected(r["payload"]) for r in lines}
    parsed = {(r["source_file"], r["line_no"]): (r["post_id"], r["ts"], r["text"]) for r in batch.parse_status_lines(spark, d).collect()}
    quarantined = {(r["source_file"], r["line_no"]): r["reason"] for r in batch.quarantine_status_lines(spark, d).collect()}
    notices = [k for k, (kind, _) in want.items() if kind == "notice"]
    assert len(parsed) + len(quarantined) + len(notices) == len(lines)
    for key, (kind, status) in want.items():
        if kind == "status":
            assert parsed[key] == status, key
        elif kind != "notice":
            assert quarantined[key] == kind, key


def test_current_statuses_merge_repeats_and_apply_deletes(spark):
    d = data_dir("sf0.01")
    lines = tables(spark, d, "status_lines").collect()
    first, deliveries, deleted = {}, {}, set()
    for r in lines:
        kind, status = expected(r["payload"])
        if kind == "notice":
            o = json.loads(r["payload"])
            did = o.get("delete", {}).get("id") if isinstance(o.get("delete"), dict) else None
            if isinstance(did, int) and not isinstance(did, bool):
                deleted.add(did)
        elif kind == "status":
            pid = status[0]
            order = (r["received_at"], r["source_file"], r["line_no"])
            deliveries[pid] = deliveries.get(pid, 0) + 1
            if pid not in first or order < first[pid][0]:
                first[pid] = (order, status)
    want = {pid: (s[1], s[2], deliveries[pid], o[0]) for pid, (o, s) in first.items() if pid not in deleted}
    got = {
        r["post_id"]: (r["ts"], r["text"], r["deliveries"], r["first_received_at"])
        for r in batch.merge_statuses_with_deletes(spark, d).collect()
    }
    assert got == want
