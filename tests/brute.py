"""Brute-force, row-at-a-time versions of a few jobs, written independently in plain Python,
used to check the Spark plans on small tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import re

import pyarrow.parquet as pq

from pagerake.operators.spec_table import describe_spec


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def is_json(text) -> bool:
    if text is None:
        return False
    try:
        json.loads(text)
        return True
    except ValueError:
        return False


def good(row) -> bool:
    return row["status"] == 200 and row["error"] is None and is_json(row["value"])


def winners(folder: str) -> list[dict]:
    best: dict = {}
    for row in table(folder, "page_log"):
        if not good(row):
            continue
        key = (row["chain_id"], row["page_index"])
        rank = (row["fetched_at"], row["run_id"])
        if key not in best or rank > (best[key]["fetched_at"], best[key]["run_id"]) or (
                rank == (best[key]["fetched_at"], best[key]["run_id"])
                and row["value"].encode() < best[key]["value"].encode()):
            best[key] = row
    return list(best.values())


def spec_rows(folder: str) -> dict:
    return {s["spec_id"]: describe_spec(s["spec_id"], s["base_url"], s["records_path"], s["spec_json"])
            for s in table(folder, "api_specs")}


def records_at(doc, path: str):
    node = doc
    for key in re.findall(r"\.([^.\[\]]+)", path[1:]):
        if not isinstance(node, dict) or key not in node:
            return []
        node = node[key]
    if isinstance(node, list):
        return [(i, r) for i, r in enumerate(node) if isinstance(r, dict)]
    if isinstance(node, dict):
        return [(0, node)]
    return []


def utc(value):
    if isinstance(value, bool) or value is None:
        return None
    if isinstance(value, (int, float)):
        return dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=round(value * 1000))
    if isinstance(value, str) and re.search(r"(Z|[+-]\d{2}:?\d{2})$", value):
        try:
            parsed = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
        except ValueError:
            return None
        return parsed.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return None


def amount(value):
    if isinstance(value, bool) or value is None:
        return None
    if isinstance(value, (int, float)):
        return float(value)
    if isinstance(value, str) and re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", value.strip()):
        return float(value)
    return None


def text(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (dict, list)):
        return json.dumps(value, separators=(",", ":"))
    if isinstance(value, float) and math.isfinite(value) and value == int(value) and abs(value) < 1e15:
        return repr(value)
    return str(value)


def landed_records(folder: str) -> list[tuple]:
    specs = spec_rows(folder)
    chain_spec = {c["chain_id"]: c["spec_id"] for c in table(folder, "chain_requests")}
    out = []
    for page in winners(folder):
        spec = specs.get(chain_spec.get(page["chain_id"]))
        if spec is None or not spec["valid"] or spec["records_path"] is None:
            continue
        for pos, rec in records_at(json.loads(page["value"]), spec["records_path"]):
            attrs = rec.get("attrs") if isinstance(rec.get("attrs"), dict) else {}
            score = attrs.get("score")
            tags = rec.get("tags")
            out.append((
                spec["spec_id"], page["chain_id"], page["account_id"], page["page_index"], pos,
                text(rec.get("id")), utc(rec.get("updated_at")), text(rec.get("status")), amount(rec.get("amount")),
                text(rec.get("name")), [text(t) for t in tags] if isinstance(tags, list) else None,
                text(attrs.get("region")), score if isinstance(score, int) and not isinstance(score, bool) else None,
                text(rec.get("currency")),
            ))
    return out


def page_states(folder: str) -> list[tuple]:
    """Paging state of every landed page computed with the in-task paging functions."""
    from pagerake.fetch import continues, next_value, parse_body, token_of
    from pagerake.spec import build_spec, merge_fields, parse_spec_document

    specs = spec_rows(folder)
    raw = {s["spec_id"]: s for s in table(folder, "api_specs")}
    chain_spec = {c["chain_id"]: c["spec_id"] for c in table(folder, "chain_requests")}
    out = []
    for row in table(folder, "page_log"):
        sid = chain_spec.get(row["chain_id"])
        spec_row = specs.get(sid)
        if spec_row is None or not spec_row["valid"] or not spec_row["paginated"]:
            continue
        spec = build_spec(merge_fields(parse_spec_document(raw[sid]["spec_json"]), {}), raw[sid]["base_url"])
        token = has_next = nxt = None
        if good(row):
            token = token_of(parse_body(row["value"]), spec.token_key)
            has_next = continues(token, spec.op, spec.operand)
            nxt = next_value(spec, row["request_value"], token) if has_next else None
        out.append((row["chain_id"], row["run_id"], row["page_index"], row["fetched_at"], token, has_next, nxt))
    return out


def run_content_diff(folder: str) -> list[tuple]:
    """First-versus-last run comparison of each chain page, row at a time."""
    pages = table(folder, "page_log")
    run_start: dict = {}
    for row in pages:
        key = (row["chain_id"], row["run_id"])
        run_start[key] = min(run_start.get(key, row["fetched_at"]), row["fetched_at"])
    latest: dict = {}
    for row in pages:
        if not good(row):
            continue
        key = (row["chain_id"], row["page_index"], row["run_id"])
        if key not in latest or (row["fetched_at"], _neg(row["value"])) > (latest[key]["fetched_at"],
                                                                            _neg(latest[key]["value"])):
            latest[key] = row
    by_page: dict = {}
    for (chain, index, run), row in latest.items():
        by_page.setdefault((chain, index), []).append(row)
    specs = spec_rows(folder)
    chain_spec = {c["chain_id"]: c["spec_id"] for c in table(folder, "chain_requests")}
    out = []
    for (chain, index), rows in by_page.items():
        if len(rows) < 2:
            continue
        rows.sort(key=lambda r: (run_start[(chain, r["run_id"])], r["run_id"]))
        first, last = rows[0], rows[-1]
        spec = specs.get(chain_spec.get(chain))
        usable = spec is not None and spec["valid"] and spec["records_path"] is not None

        def ids(row):
            if not usable:
                return {}
            found = {}
            for _, rec in records_at(json.loads(row["value"]), spec["records_path"]):
                rid = text(rec.get("id"))
                if rid is not None:
                    found.setdefault(rid, rec)
            return found

        a, b = ids(first), ids(last)
        changed = sum(1 for k in a.keys() & b.keys() if a[k] != b[k])
        out.append((chain, index, first["run_id"], last["run_id"], first["value"] == last["value"],
                    len(b.keys() - a.keys()), len(a.keys() - b.keys()), changed))
    return out


def _neg(value: str):
    return tuple(-c for c in value.encode())


def _paging_winners(folder: str):
    """Per chain (valid paginated spec): winner per page_index with its has_next / next_value, and all rows."""
    states = {(r[0], r[1], r[2], r[3]): r for r in page_states(folder)}
    rows_by_chain: dict = {}
    for row in table(folder, "page_log"):
        key = (row["chain_id"], row["run_id"], row["page_index"], row["fetched_at"])
        if key not in states:
            continue
        rows_by_chain.setdefault(row["chain_id"], []).append((row, states[key]))
    winners_by_chain: dict = {}
    for chain, rows in rows_by_chain.items():
        best: dict = {}
        for row, state in rows:
            if not good(row):
                continue
            rank = (row["fetched_at"], row["run_id"])
            if row["page_index"] not in best or rank > best[row["page_index"]][0]:
                best[row["page_index"]] = (rank, state[5], state[6])
        winners_by_chain[chain] = best
    return rows_by_chain, winners_by_chain


def resume_points(folder: str) -> list[tuple]:
    rows_by_chain, winners_by_chain = _paging_winners(folder)
    out = []
    for chain in rows_by_chain:
        best = winners_by_chain[chain]
        if 0 not in best:
            out.append((chain, "restart", None, 0, None))
            continue
        k = 0
        while k + 1 in best:
            k += 1
        _, has_next, nxt = best[k]
        if not has_next:
            out.append((chain, "complete", k, None, None))
        else:
            out.append((chain, "resume", k, k + 1, nxt))
    return out


def refetch_list(folder: str) -> list[tuple]:
    rows_by_chain, winners_by_chain = _paging_winners(folder)
    out = []
    for chain, rows in rows_by_chain.items():
        best = winners_by_chain[chain]
        if not best:
            continue
        top = max(best)
        for index in range(0, top):
            if index in best:
                continue
            seen = [r for r, _ in rows if r["page_index"] == index]
            if seen:
                value = max(seen, key=lambda r: (r["fetched_at"], r["run_id"]))["request_value"]
            elif index - 1 in best:
                value = best[index - 1][2]
            else:
                value = None
            out.append((chain, index, value, value is not None))
    return out


def effective_requests(folder: str) -> list[tuple]:
    """First request of every chain with a valid spec: spec merged with the chain's overrides."""
    specs = spec_rows(folder)
    out = []
    for chain in table(folder, "chain_requests"):
        spec = specs.get(chain["spec_id"])
        if spec is None or not spec["valid"]:
            continue
        method = chain["request_method"] if chain["request_method"] and chain["request_method"].strip() else (
            spec["method"] or "GET")
        endpoint = chain["endpoint"] if chain["endpoint"] and chain["endpoint"].strip() else (spec["endpoint"] or "")
        endpoint = endpoint.strip()
        url = spec["base_url"].rstrip("/") + "/" + endpoint.lstrip("/")

        def merged(name, fold_case=False):
            base = dict(spec[name] or {})
            over = dict(chain[name] or {})
            if fold_case:
                base = {k: v for k, v in base.items() if k.lower() not in {o.lower() for o in over}}
            base.update(over)
            return base

        out.append((chain["chain_id"], method.strip().upper(), url, merged("params"),
                    merged("headers", fold_case=True), merged("data"), merged("cookies")))
    return out


def landed_record_rows(folder: str) -> list[dict]:
    """Records of page winners as dicts, with the page's fetched_at and the raw record."""
    specs = spec_rows(folder)
    chain_spec = {c["chain_id"]: c["spec_id"] for c in table(folder, "chain_requests")}
    out = []
    for page in winners(folder):
        spec = specs.get(chain_spec.get(page["chain_id"]))
        if spec is None or not spec["valid"] or spec["records_path"] is None:
            continue
        for pos, rec in records_at(json.loads(page["value"]), spec["records_path"]):
            out.append({"spec_id": spec["spec_id"], "chain_id": page["chain_id"], "account_id": page["account_id"],
                        "page_index": page["page_index"], "record_pos": pos, "fetched_at": page["fetched_at"],
                        "record_id": text(rec.get("id")), "updated_at": utc(rec.get("updated_at")),
                        "status": text(rec.get("status")), "amount": amount(rec.get("amount")),
                        "name": text(rec.get("name")), "rec": rec})
    return out


def latest_versions(folder: str) -> list[tuple]:
    groups: dict = {}
    for r in landed_record_rows(folder):
        if r["record_id"] is not None:
            groups.setdefault((r["spec_id"], r["record_id"]), []).append(r)
    out = []
    for (spec, rid), rows in groups.items():
        best = max(rows, key=lambda r: (r["updated_at"] is not None, r["updated_at"] or dt.datetime.min,
                                        r["fetched_at"], -r["chain_id"], r["page_index"], -r["record_pos"]))
        out.append((spec, rid, best["updated_at"], best["status"], best["amount"], best["name"], len(rows)))
    return out


def version_history(folder: str) -> list[tuple]:
    seen: dict = {}
    stamps: dict = {}
    for r in landed_record_rows(folder):
        if r["record_id"] is None or r["updated_at"] is None:
            continue
        key = (r["spec_id"], r["record_id"], r["updated_at"], r["status"], r["amount"], r["name"])
        seen[key] = seen.get(key, 0) + 1
        stamps.setdefault((r["spec_id"], r["record_id"]), set()).add(r["updated_at"])
    out = []
    for (spec, rid, at, status, amt, name), n in seen.items():
        later = [s for s in stamps[(spec, rid)] if s > at]
        valid_to = min(later) if later else None
        out.append((spec, rid, at, status, amt, name, valid_to, valid_to is None, n))
    return out


def kind(value) -> str:
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, (int, float)):
        return "number"
    if isinstance(value, str):
        return "string"
    return "array" if isinstance(value, list) else "object"


def field_drift(folder: str) -> list[tuple]:
    stats: dict = {}
    for r in landed_record_rows(folder):
        for field_name, value in r["rec"].items():
            s = stats.setdefault((r["spec_id"], field_name), {"first": r["fetched_at"], "last": r["fetched_at"],
                                                               "n": 0, "kinds": set()})
            s["first"], s["last"] = min(s["first"], r["fetched_at"]), max(s["last"], r["fetched_at"])
            s["n"] += 1
            if value is not None:
                s["kinds"].add(kind(value))
    return [(spec, f, s["first"], s["last"], s["n"], sorted(s["kinds"]), len(s["kinds"]) > 1)
            for (spec, f), s in stats.items()]
