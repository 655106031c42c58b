"""A plain-Python model of the archive rules, for checking the Spark jobs.

It reads the listing with pyarrow, applies each rule row by row and returns
ordinary Python structures. It is slow and single-threaded on purpose: it is
written to be obviously right, not fast.
"""

import hashlib
import os
import re
import struct
from collections import defaultdict
from datetime import datetime, timezone

import pyarrow.parquet as pq
import zstandard

NAME = re.compile(r"^[A-Fa-f0-9]+--([0-9]+)\.xdr\.zst$")
NET = re.compile(r"/archives/([^/]+)/")


def network_of(path):
    m = NET.search(path)
    return m.group(1) if m else None


def name_seq(path):
    m = NAME.match(path.split("/")[-1])
    if not m:
        return None
    v = int(m.group(1))
    return v if v <= 4294967295 else None


def inflate(path, content):
    """(payload, error) following the archive's compression rule."""
    if content is None:
        return None, "unreadable"
    if not path.lower().endswith(".zst"):
        return content, None
    if len(content) == 0:
        return None, "bad_frame"
    try:
        return zstandard.ZstdDecompressor().decompress(content), None
    except Exception:
        try:
            obj = zstandard.ZstdDecompressor().decompressobj()
            out = obj.decompress(content)
            return (out, None) if obj.eof else (None, "bad_frame")
        except Exception:
            return None, "bad_frame"


def decode(payload):
    """Dict of header fields and transaction entries, or {'error': ...}."""
    if len(payload) < 136:
        return {"error": "malformed"}
    n = struct.unpack(">I", payload[132:136])[0]
    if len(payload) != 136 + 12 * n:
        return {"error": "malformed"}
    meta, seq, proto = struct.unpack(">III", payload[:12])
    if meta not in (0, 1, 2):
        return {"error": "bad_version", "meta_version": meta, "ledger_sequence": seq}
    close, coins, fees = struct.unpack(">qqq", payload[12:36])
    entries = [struct.unpack(">III", payload[136 + 12 * i: 148 + 12 * i]) for i in range(n)]
    if meta == 0:
        ops = sum(e[0] for e in entries)
    else:
        ops = sum(e[2] for e in entries if e[1] != 0)
    return {"error": None, "meta_version": meta, "ledger_sequence": seq, "protocol_version": proto,
            "close_epoch": close, "total_coins": coins, "fee_pool": fees,
            "ledger_hash": payload[36:68].hex(), "previous_ledger_hash": payload[68:100].hex(),
            "tx_set_hash": payload[100:132].hex(), "tx_count_raw": n, "tx_count": n, "operation_count": ops}


class Archive:
    """The listing of one table folder, reduced and decoded by the rules."""

    def __init__(self, base_dir):
        t = pq.read_table(os.path.join(base_dir, "ledger_files.parquet")).to_pylist()
        self.listings = t
        latest = {}
        for r in t:
            cur = latest.get(r["path"])
            # Latest upload wins; on a tie the readable copy wins.
            key = (r["modified_at"], r["content"] is not None)
            if cur is None or key > (cur["modified_at"], cur["content"] is not None):
                latest[r["path"]] = r
        self.latest = latest
        self.objects = {}
        for path, r in latest.items():
            payload, err = inflate(path, r["content"])
            rec = {"path": path, "network": network_of(path), "name_seq": name_seq(path),
                   "length": r["length"], "payload": payload, "inflate_error": err,
                   "content_bytes": None if r["content"] is None else len(r["content"])}
            if err is None:
                rec.update(decode(payload))
            else:
                rec["error"] = err
            self.objects[path] = rec
        self.index = {p: o for p, o in self.objects.items() if o["name_seq"] is not None}
        self.good = {p: o for p, o in self.index.items()
                     if o["error"] is None and o["ledger_sequence"] == o["name_seq"]}
        # An era row listed twice is one era.
        eras = pq.read_table(os.path.join(base_dir, "era_configs.parquet")).to_pylist()
        self.eras = [dict(t) for t in dict.fromkeys(tuple(sorted(e.items())) for e in eras)]

    def quarantine(self):
        out = {}
        for p, o in self.objects.items():
            if p in self.good:
                continue
            if o["name_seq"] is None:
                reason = "not_ledger_name"
            elif o["content_bytes"] is None:
                reason = "unreadable"
            elif o["content_bytes"] == 0:
                reason = "empty"
            elif o["inflate_error"]:
                reason = "bad_frame"
            elif o["error"] == "malformed":
                reason = "bad_payload"
            elif o["error"] == "bad_version":
                reason = "bad_version"
            else:
                reason = "sequence_mismatch"
            out[p] = (o["network"], o["name_seq"], reason)
        return out

    def good_by_network(self):
        by = defaultdict(dict)
        for o in self.good.values():
            by[o["network"]].setdefault(o["ledger_sequence"], o)
        return by

    def era_of(self, network, seq):
        hits = [e for e in self.eras if e["network"] == network and e["ledger_start"] <= seq
                and (e["ledger_end"] == 0 or seq <= e["ledger_end"])]
        return (hits[0]["era_id"], hits[0]["version_label"]) if len(hits) == 1 else (None, None)

    def spans(self):
        top = defaultdict(int)
        for o in self.index.values():
            top[o["network"]] = max(top[o["network"]], o["name_seq"])
        out = []
        for e in self.eras:
            if not e["active"] or e["network"] not in top:
                continue
            end = e["ledger_end"]
            if end == 0 or end > top[e["network"]]:
                end = top[e["network"]]
            if e["ledger_start"] <= end:
                out.append((e["network"], e["era_id"], e["version_label"], e["ledger_start"], end,
                            e["partition_size"]))
        return out

    def ranges(self):
        out = []
        for net, era, ver, s, e, size in self.spans():
            k = 0
            while s + k * size <= e:
                out.append((net, era, ver, k, s + k * size, min(s + (k + 1) * size - 1, e)))
                k += 1
        return out


def utc(epoch):
    return datetime.fromtimestamp(epoch, tz=timezone.utc).replace(tzinfo=None)


def sha(b):
    return hashlib.sha256(b).hexdigest()
