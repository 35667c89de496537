"""Brute-force Python statements of what each job returns, computed row by row without Spark.

They read the same Parquet tables with pyarrow and follow each job's rules literally (Java string
semantics, ElementTree for XML), so that the Spark plans are checked against an independent path.
"""

from __future__ import annotations

import datetime
import hashlib
import io
import itertools
import math
import os
import re
import xml.etree.ElementTree as ET
import zipfile
import zlib
from collections import defaultdict

import pandas as pd
import pyarrow.parquet as pq


def table(base: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(base, f"{name}.parquet")).to_pylist()


def frame(rows: list[dict] | list[tuple], cols: list[str]) -> pd.DataFrame:
    if rows and isinstance(rows[0], dict):
        return pd.DataFrame([[r[c] for c in cols] for r in rows], columns=cols, dtype=object)
    return pd.DataFrame(rows, columns=cols, dtype=object)


# ---------------------------------------------------------------- strings

def java_trim(s: str) -> str:
    i, j = 0, len(s)
    while i < j and ord(s[i]) <= 0x20:
        i += 1
    while j > i and ord(s[j - 1]) <= 0x20:
        j -= 1
    return s[i:j]


def java_split(s: str, sep: str) -> list[str]:
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    if not parts and s == "":
        return [""]
    return parts


def java_bool(s) -> bool:
    return s is not None and s.lower() == "true"


def basename(p: str) -> str:
    return p.rsplit("/", 1)[-1]


def key_name(n: str) -> str:
    pieces = [p for p in n.split(".") if p != ""]
    return n if len(pieces) < 2 else pieces[0] + "." + pieces[1]


def parse_line(line: str):
    files, success, hash_ = [], None, None
    for tok in java_split(line, ","):
        t = java_trim(tok)
        if t.startswith("HASH:"):
            hash_ = t[5:]
        elif t.startswith("SUCCESS:"):
            success = java_bool(t[8:])
        else:
            files.append(t)
    return files, success, hash_


def lines(base):
    return [r for r in table(base, "input_lists") if r["line"] != ""]


def md5(b: bytes) -> str:
    return hashlib.md5(b).hexdigest()


# ---------------------------------------------------------------- file lists

def manifest_parse(base):
    out = []
    for r in lines(base):
        f, s, h = parse_line(r["line"])
        out.append((r["line_id"], f, s, h))
    return frame(out, ["line_id", "files", "success", "hash"])


def manifest_emit(base):
    out = []
    for r in lines(base):
        files, s, h = parse_line(r["line"])
        has_hash = h is not None and h != ""
        if not files and has_hash and not s:
            key, value = "", "SUCCESS:false, HASH:" + h
        else:
            key = "".join(f + ", " for f in files)
            value = "SUCCESS:" + ("true" if s else "false") + ", " + ("HASH:" + h + "," if has_hash else "")
        out.append((r["line_id"], key + "\t" + value))
    return frame(out, ["line_id", "emitted"])


def exploded(base):
    out = []
    for r in lines(base):
        files, _, _ = parse_line(r["line"])
        if not files:
            out.append((r["line_id"], None, None))
        for i, f in enumerate(files):
            out.append((r["line_id"], i, f))
    return out


def manifest_explode(base):
    return frame(exploded(base), ["line_id", "pos", "file"])


def path_basename(base):
    return frame([(l, p, basename(f)) for l, p, f in exploded(base) if f is not None], ["line_id", "pos", "basename"])


def dedupe_in_line(base):
    out, seen = [], set()
    for l, p, f in exploded(base):
        if f is None:
            continue
        b = basename(f)
        if (l, b) in seen:
            continue
        seen.add((l, b))
        out.append((l, p, f, b))
    return frame(out, ["line_id", "pos", "file", "basename"])


def hash_valid(base):
    counts = defaultdict(int)
    for r in lines(base):
        h = parse_line(r["line"])[2]
        if h is not None:
            counts[h] += 1
    for r in table(base, "stage_lines"):
        h = parse_line(r["line"])[2]
        if h is not None:
            counts[h] += 1
    return frame([(h, bool(re.fullmatch(r"[0-9a-fA-F]{32}", h)), n) for h, n in counts.items()], ["hash", "valid", "lines"])


FEDORA = "http://fedora.repo.invalid:8080/fedora/get/"
WEBDAV = "https://dav.store.invalid/webdav/"


def locator_parse(base):
    out = []
    for l, p, f in exploded(base):
        if f is None:
            continue
        if f.startswith(FEDORA):
            rest = f[len(FEDORA):].split("/")
            out.append((l, p, "Fedora", rest[0], rest[1] if len(rest) > 1 else None, None))
        elif f.startswith(WEBDAV):
            out.append((l, p, "WebDAV", None, None, f[len(WEBDAV):]))
    return frame(out, ["line_id", "pos", "backend", "pid", "datastream", "member"])


def payload_join(base):
    pay = {r["path"]: r for r in table(base, "payloads")}
    out = []
    for l, p, f in exploded(base):
        if f is None:
            continue
        hit = pay.get(f)
        out.append((l, p, f, hit is not None, hit["length"] if hit else None, md5(hit["content"]) if hit else None))
    return frame(out, ["line_id", "pos", "file", "found", "length", "md5"])


def sink_route(base):
    pay = {r["path"]: r for r in table(base, "payloads")}
    out = []
    for r in lines(base):
        line = r["line"]
        backend = "Fedora" if FEDORA in line else "WebDAV" if WEBDAV in line else "HDFS"
        files = parse_line(line)[0]
        for i, f in enumerate(files):
            if f == "":
                continue
            o = pay.get(f + ".jp2")
            ok = o is not None and o["length"] > 200
            name = basename(f) + ".jp2"
            if backend == "Fedora":
                if ok:
                    if f.startswith(FEDORA):
                        rest = f[len(FEDORA):].split("/")
                        ds = rest[1] if len(rest) > 1 else None
                        dest = None if ds is None else FEDORA + rest[0] + ":" + ds
                    else:
                        dest = None
                else:
                    dest = "/quarantine/" + name
            elif backend == "HDFS":
                dest = "/migrated/" + name
            else:
                dest = WEBDAV + "migrated/" + name
            out.append((r["line_id"], i, backend, ok, dest))
    return frame(out, ["line_id", "pos", "backend", "success", "destination"])


def stored_name(r):
    return r["input_path"].split("/")[-1] + (".error" if r["name"].endswith(".error") else ".zip")


def output_naming(base):
    rows = [(r["output_id"], stored_name(r)) for r in table(base, "workflow_outputs") if r["content"] is not None]
    return frame(rows, ["output_id", "stored"])


def workflow_job_results(base):
    out = []
    for r in table(base, "workflow_outputs"):
        ok, stored = r["content"] is not None, None
        if ok:
            stored = stored_name(r)
            ok = not r["name"].lower().endswith(".error")
            if "zip" in r["name"].lower() and zipfile.is_zipfile(io.BytesIO(r["content"])):
                ok = ok and "FAILURE" not in zipfile.ZipFile(io.BytesIO(r["content"])).namelist()
        key = "" if stored is None else stored + ", "
        out.append((r["output_id"], ok, stored, f"{key}\tSUCCESS:{str(ok).lower()}, "))
    return frame(out, ["output_id", "success", "stored", "log_line"])


def encode_settings_line(base):
    rows = rule_failures(base).itertuples(index=False)
    return frame([(r.report_id, f"Output JP2 matched encode settings: {str(r.conforms).lower()}") for r in rows], ["report_id", "line"])


def retry_list(base):
    groups = defaultdict(list)
    for r in native_migration_qa(base).itertuples(index=False):
        if r.hash is not None:
            groups[r.hash].append(r)
    rows = [(h, min((r.file for r in g), key=str.encode), len(g), any(r.output_ok for r in g))
            for h, g in groups.items() if not any(r.verdict for r in g)]
    return frame(rows, ["hash", "path", "lines", "output_ok"])


def migration_report(base):
    checks = {r.hash: r for r in migration_verdict(base).itertuples(index=False)}
    ssim = first_by_hash(ssim_rows(base), 2)
    jobs = {r.queue: r.xml for r in report_render(base).itertuples(index=False)}
    out = []
    for q in {r["queue"] for r in table(base, "status_messages")}:
        flags = [checks[q].valid, checks[q].profile_ok] if q in checks else [None, None]
        flags.append(above(ssim[q], 0.9) if q in ssim else None)
        names = ["jpylyzerSaysOutputValid", "outputMatchesInputProfile", "ssimImageMatches"]
        doc = "".join(f"<{n}>{str(f).lower()}</{n}>" for n, f in zip(names, flags) if f is not None)
        doc += "".join(re.findall("<xmljob>.*?</xmljob>", jobs.get(q, ""), re.S))
        out.append((q, *flags, f"<migrationReport>{doc}</migrationReport>", ">false</" not in doc.replace("<name>false</name>", "")))
    return frame(out, ["hash", "valid", "profile_ok", "ssim_ok", "document", "verdict"])


def duplicate_migrations(base):
    pay = {r["path"]: r for r in table(base, "payloads")}
    listed = {f for _, _, f in exploded(base) if f is not None and f in pay}
    groups = defaultdict(list)
    for p in listed:
        groups[md5(pay[p]["content"])].append(p)
    out = []
    for h, ps in groups.items():
        if len(ps) >= 2:
            out.append((h, len(ps), (len(ps) - 1) * pay[ps[0]]["length"], sorted(ps, key=lambda s: s.encode())))
    return frame(out, ["md5", "listed", "wasted_bytes", "paths"])


def unlisted_payloads(base):
    listed = {f for _, _, f in exploded(base) if f and not f.startswith("http")}
    stored = {r["path"] for r in table(base, "payloads") if not r["path"].endswith(".jp2")}
    out = [(p, "missing_payload") for p in listed - stored] + [(p, "unlisted") for p in stored - listed]
    return frame(out, ["path", "side"])


# ---------------------------------------------------------------- XML

def parse_xml(text):
    if text is None or text == "":
        return None
    try:
        return ET.fromstring(text)
    except ET.ParseError:
        return None


def _iter_with_parent(root):
    for parent in root.iter():
        for child in parent:
            yield parent, child


def _text(e) -> str:
    return "".join(e.itertext())


def _direct_text_is(e, value):
    # XPath text()='v': some text-node child equals v; ElementTree keeps the first text node in .text
    # and the rest in children's tails.
    texts = [e.text] + [c.tail for c in e]
    return any(t == value for t in texts if t is not None)


RULES = [
    ("R1", "jpylyzer", "isValidJP2", "True", "expected True"),
    ("R2", "cod", "order", "RPCL", "expected RPCL"),
    ("R3", "cod", "transformation", "9-7 irreversible", "expected 9-7 irreversible"),
    ("R4", "cod", "precincts", "yes", "expected yes"),
    ("R5", None, "cod", None, "expected 7 precincts"),
    ("R6", "siz", "numberOfTiles", "1", "expected 1"),
    ("R7", "cod", "levels", "6", "expected 6"),
    ("R8", "cod", "layers", "12", "expected 12"),
    ("R9", "cod", "codingBypass", "no", "expected no"),
    ("R10", "cod", "codeBlockWidth", "64", "expected 64"),
    ("R11", "cod", "codeBlockHeight", "64", "expected 64"),
]


def rule_counts(root):
    res = {}
    for rule, parent, tag, value, msg in RULES:
        fired = failed = 0
        if rule == "R5":
            for e in root.iter("cod"):
                fired += 1
                if len([c for c in e if c.tag == "precinctSizeX"]) != 7:
                    failed += 1
        else:
            pairs = [(p, c) for p, c in _iter_with_parent(root) if p.tag == parent and c.tag == tag]
            if root.tag == tag and parent is None:
                pairs.append((None, root))
            for _, c in pairs:
                fired += 1
                if not _direct_text_is(c, value):
                    failed += 1
        res[rule] = (fired, failed, msg)
    return res


def reports(base):
    return table(base, "validator_reports")


def rule_failures(base):
    out = []
    for r in reports(base):
        root = parse_xml(r["xml"])
        f = -1 if root is None else sum(v[1] for v in rule_counts(root).values())
        out.append((r["report_id"], f, f == 0))
    return frame(out, ["report_id", "failures", "conforms"])


def rule_rows(base):
    out = []
    for r in reports(base):
        root = parse_xml(r["xml"])
        if root is None:
            continue
        for rule, (fired, failed, msg) in rule_counts(root).items():
            out.append((r["report_id"], rule, fired, failed, msg))
    return frame(out, ["report_id", "rule", "fired", "failed", "message"])


def rule_summary(base):
    stats = {r[0]: [0, 0, 0] for r in RULES}
    bad = 0
    for r in reports(base):
        root = parse_xml(r["xml"])
        if root is None:
            bad += 1
            continue
        for rule, (fired, failed, _) in rule_counts(root).items():
            stats[rule][0] += fired > 0
            stats[rule][1] += failed
            stats[rule][2] += failed > 0
    out = [(k, v[0], v[1], v[2]) for k, v in stats.items()] + [("unreadable", 0, 0, bad)]
    return frame(out, ["rule", "reports_fired", "nodes_failed", "reports_failing"])


def _path_first(root, path):
    parts = path.strip("/").split("/")
    if root.tag != parts[0]:
        return None
    node = [root]
    for p in parts[1:]:
        nxt = []
        for n in node:
            nxt.extend(c for c in n if c.tag == p)
        node = nxt
    return node[0] if node else None


def _num(s, kind):
    try:
        v = float(s.strip())
    except (ValueError, AttributeError):
        return None
    if kind == "int":
        return int(v) if v == int(v) else None
    return v


def xml_extract(base):
    out = []
    cod_path = "/jpylyzer/properties/contiguousCodestreamBox/cod"
    for r in reports(base):
        root = parse_xml(r["xml"])
        if root is None:
            out.append((r["report_id"], False) + (None,) * 8)
            continue

        def text(p):
            n = _path_first(root, p)
            return "" if n is None else _text(n)

        size_n = _path_first(root, "/jpylyzer/fileInfo/fileSizeInBytes")
        ratio_n = _path_first(root, "/jpylyzer/properties/compressionRatio")
        cod = _path_first(root, cod_path)
        out.append((
            r["report_id"], True,
            None if size_n is None else _num(_text(size_n), "int"),
            text("/jpylyzer/isValidJP2"),
            text(cod_path + "/order"), text(cod_path + "/levels"), text(cod_path + "/layers"),
            text(cod_path + "/transformation"),
            0 if cod is None else len([c for c in cod if c.tag == "precinctSizeX"]),
            None if ratio_n is None else _num(_text(ratio_n), "float"),
        ))
    return frame(out, ["report_id", "parsed", "size", "valid_text", "order", "levels", "layers", "transformation",
                       "precincts", "ratio"])


def valid_of(text):
    root = parse_xml(text)
    if root is None:
        return None
    n = _path_first(root, "/jpylyzer/isValidJP2")
    return n is not None and _text(n).lower() == "true"


def xml_valid_flag(base):
    return frame([(r["report_id"], valid_of(r["xml"])) for r in reports(base)], ["report_id", "valid"])


def malformed_report_quarantine(base):
    out = []
    for r in reports(base):
        x = r["xml"]
        reason = "null" if x is None else "empty" if x == "" else "malformed" if parse_xml(x) is None else None
        if reason:
            out.append((r["report_id"], r["hash"], reason))
    return frame(out, ["report_id", "hash", "reason"])


def _strip_doctype(x):
    return re.sub(r"<!DOCTYPE[^\[>]*(\[[^\]]*\])?\s*>", "", x)


def profiles(base):
    out = {}
    for p in table(base, "profiles"):
        root = ET.fromstring(_strip_doctype(p["xml"]))
        out[p["profile_id"]] = (p["name"], [(e.get("key"), e.text or "") for e in root.iter("entry") if e.get("key") is not None])
    return out


def profile_map(base):
    return frame([(pid, k, v) for pid, (_, es) in profiles(base).items() for k, v in es], ["profile_id", "key", "value"])


def report_settings(root):
    props = _path_first(root, "/jpylyzer/properties")

    def first(tag):
        if props is None:
            return ""
        for e in props.iter(tag):
            if e is not props:
                return _text(e)
        return ""

    cod = None
    if props is not None:
        cods = [e for e in props.iter("cod") if e is not props]
        cod = cods[0] if cods else None
    prec = [c.text for c in cod if c.tag == "precinctSizeX" and c.text is not None] if cod is not None else []
    return {k: first(k) for k in ["numberOfTiles", "order", "eph", "sop", "codingBypass", "levels", "codeBlockWidth",
                                  "codeBlockHeight", "transformation", "layers"]} | {"precincts": ",".join(reversed(prec))}


def mismatches(s, entries):
    bad = []
    for k, v in entries:
        if k in ("numberOfTiles", "order", "eph", "sop", "codingBypass", "levels"):
            ok = s[k] == v
        elif k == "codeBlockSize":
            ok = s["codeBlockWidth"] == v and s["codeBlockHeight"] == v
        elif k == "transformation":
            ok = s["transformation"].split(" ")[-1] == v
        elif k == "compressionRates":
            try:
                ok = len(v.split(",")) == int(s["layers"].strip())
            except ValueError:
                ok = False
        elif k == "precincts":
            ok = s["precincts"] == v
        else:
            continue
        if not ok:
            bad.append(k)
    return sorted(bad)


def profile_conform(base):
    profs = profiles(base)
    out = []
    for r in reports(base):
        root = parse_xml(r["xml"])
        if root is None:
            continue
        s = report_settings(root)
        for pid, (_, entries) in profs.items():
            m = mismatches(s, entries)
            out.append((r["report_id"], pid, m, not m))
    return frame(out, ["report_id", "profile_id", "mismatches", "conforms"])


# ---------------------------------------------------------------- fidelity

JAVA_DOUBLE = re.compile(r"[\x00-\x20]*[+-]?(NaN|Infinity|(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[fFdD]?)[\x00-\x20]*", re.ASCII)


def java_double(s):
    if not JAVA_DOUBLE.fullmatch(s):
        return None
    t = java_trim(s).rstrip("fFdD") if not java_trim(s).endswith("Infinity") else java_trim(s)
    return float(t.replace("Infinity", "inf"))


def psnr_rows(base):
    out = []
    for r in table(base, "sidecars"):
        if not r["name"].endswith(".psnr"):
            continue
        t = r["text"]
        if t is None:
            out.append((r["sidecar_id"], r["hash"], None, False))
            continue
        first = t.split("\n", 1)[0]
        v = java_double(first)
        out.append((r["sidecar_id"], r["hash"], 0.0 if v is None else v, v is not None))
    return out


def psnr_parse(base):
    return frame(psnr_rows(base), ["sidecar_id", "hash", "psnr", "parsed"])


def ssim_rows(base):
    out = []
    for r in table(base, "sidecars"):
        if not r["name"].endswith(".siftcomp.xml"):
            continue
        root = parse_xml(r["text"])
        v = None
        if root is not None and root.tag == "comparison":
            n = _path_first(root, "/comparison/task/ssim")
            if n is not None:
                try:
                    v = float(_text(n).strip())
                except ValueError:
                    v = None
        out.append((r["sidecar_id"], r["hash"], v))
    return out


def ssim_parse(base):
    return frame(ssim_rows(base), ["sidecar_id", "hash", "ssim"])


def above(v, limit):
    return v is not None and not math.isnan(v) and v > limit


def first_by_hash(rows, idx):
    best = {}
    for r in rows:
        if r[1] not in best or r[0] < best[r[1]][0]:
            best[r[1]] = r
    return {h: r[idx] for h, r in best.items()}


def fidelity_gate(base):
    p = first_by_hash(psnr_rows(base), 2)
    s = first_by_hash(ssim_rows(base), 2)
    out = []
    for h in set(p) | set(s):
        out.append((h, p.get(h), above(p.get(h), 48), s.get(h), above(s.get(h), 0.9)))
    return frame(out, ["hash", "psnr", "psnr_ok", "ssim", "ssim_ok"])


def latest_report(base):
    best = {}
    for r in reports(base):
        k = (r["created_at"], r["report_id"])
        if r["hash"] not in best or k > best[r["hash"]][0]:
            best[r["hash"]] = (k, r)
    return {h: r for h, (_, r) in best.items()}


def failures_of(text):
    root = parse_xml(text)
    return -1 if root is None else sum(v[1] for v in rule_counts(root).values())


def migration_verdict(base):
    prof = [e for pid, (name, e) in profiles(base).items() if name == "archive_master"][0]
    p = first_by_hash(psnr_rows(base), 2)
    s = first_by_hash(ssim_rows(base), 2)
    out = []
    for h, r in latest_report(base).items():
        valid = bool(valid_of(r["xml"]))
        root = parse_xml(r["xml"])
        profile_ok = root is not None and not mismatches(report_settings(root), prof)
        ssim_ok = above(s[h], 0.9) if h in s else True
        psnr_ok = above(p[h], 48) if h in p else True
        out.append((h, valid, profile_ok, ssim_ok, psnr_ok, valid and profile_ok and ssim_ok and psnr_ok))
    return frame(out, ["hash", "valid", "profile_ok", "ssim_ok", "psnr_ok", "verdict"])


def migration_verdict_strict(base):
    p = first_by_hash(psnr_rows(base), 2)
    out = []
    for h, r in latest_report(base).items():
        valid = bool(valid_of(r["xml"]))
        f = failures_of(r["xml"])
        v = p.get(h)
        v = 0.0 if v is None else v
        ok = valid and f == 0 and above(v, 50)
        out.append((h, valid, f, v, "SUCCESS" if ok else "FAILURE"))
    return frame(out, ["hash", "valid", "failures", "psnr", "status"])


def psnr_pairs(base):
    by = defaultdict(dict)
    for r in table(base, "rasters"):
        cur = by[r["hash"]].get(r["role"])
        if cur is None or r["raster_id"] < cur["raster_id"]:
            by[r["hash"]][r["role"]] = r
    out = []
    for h, roles in by.items():
        if "original" not in roles or "derived" not in roles:
            continue
        a, b = roles["original"]["pixels"], roles["derived"]["pixels"]
        if a is None or b is None or len(a) != len(b) or len(a) == 0:
            out.append((h, None, None, None, False))
            continue
        mse = sum((x - y) ** 2 for x, y in zip(a, b)) / len(a)
        peak = roles["original"]["max_value"]
        psnr = math.inf if mse == 0 else 10 * math.log10(peak * peak / mse)
        out.append((h, len(a), mse, psnr, True))
    return frame(out, ["hash", "n", "mse", "psnr", "comparable"])


# ---------------------------------------------------------------- native job

def native_rows(base):
    pay = {r["path"]: r for r in table(base, "payloads")}
    rep = latest_report(base)
    p = first_by_hash(psnr_rows(base), 2)
    s = first_by_hash(ssim_rows(base), 2)
    out = []
    for r in lines(base):
        files = parse_line(r["line"])[0]
        f = files[0] if files else None
        h = md5(pay[f]["content"]) if f in pay else None
        o = pay.get(f + ".jp2") if f is not None else None
        ok = o is not None and o["length"] > 200
        valid = fails = psnr = None
        verdict = False
        if h is not None and ok:
            rr = rep.get(h)
            if rr is not None:
                root = parse_xml(rr["xml"])
                if root is not None:
                    n = _path_first(root, "/jpylyzer/isValidJP2")
                    valid = (_text(n) if n is not None else "").lower() == "true"
                fails = failures_of(rr["xml"])
            psnr = p.get(h)
            ssim_ok = above(s[h], 0.9) if h in s else True
            verdict = bool(valid) and fails == 0 and above(psnr, 48) and ssim_ok
        out.append(dict(line_id=r["line_id"], file=f, hash=h, output_ok=ok, valid=valid, rule_failures=fails,
                        psnr=psnr, verdict=verdict, output=o))
    return out


def native_migration_qa(base):
    return frame(native_rows(base), ["line_id", "file", "hash", "output_ok", "valid", "rule_failures", "psnr", "verdict"])


def result_log_sorted(base):
    rows = []
    for r in native_rows(base):
        h = r["hash"] or ""
        if r["output"] is not None:
            key = r["file"] + ".jp2, "
            value = "SUCCESS:" + ("true" if r["output"]["length"] > 200 else "false") + ", " + ("HASH:" + h + "," if h else "")
        else:
            key = ""
            value = "SUCCESS:false, HASH:" + h if h else "SUCCESS:false, "
        rows.append((key, value, r["line_id"]))
    rows.sort(key=lambda t: (t[0].encode(), t[1].encode(), t[2]))
    return frame([(lid, k + "\t" + v, i + 1) for i, (k, v, lid) in enumerate(rows)], ["line_id", "log_line", "rank"])


# ---------------------------------------------------------------- stage chain

STAGES = {"migrate": 1, "extract_original": 2, "extract_derived": 3, "compare_features": 4, "validate": 5, "report": 6}


def stage_parsed(base):
    out = []
    for r in table(base, "stage_lines"):
        f, s, h = parse_line(r["line"])
        if h is not None:
            out.append(dict(r, files=f, success=s, hash=h))
    return out


def stage_chain(base):
    last = {}
    for r in stage_parsed(base):
        k = (r["hash"], r["stage_no"])
        if k not in last or (r["written_at"], r["result_id"]) > (last[k]["written_at"], last[k]["result_id"]):
            last[k] = r
    by = defaultdict(list)
    for (h, n), r in last.items():
        by[h].append(r)
    out = []
    for h, rs in by.items():
        rs.sort(key=lambda r: r["stage_no"])
        ok = True
        top = max(r["stage_no"] for r in rs)
        for r in rs:
            s = bool(r["success"])
            ok = ok and s
            out.append((h, r["stage_no"], r["stage"], s, len(r["files"]), ok, top))
    return frame(out, ["hash", "stage_no", "stage", "success", "files", "chain_ok", "last_stage"])


def stage_fan_in(base):
    by = defaultdict(list)
    for r in stage_parsed(base):
        by[r["hash"]].append(r)
    names = {v: k for k, v in STAGES.items()}
    out = []
    for h, rs in by.items():
        done = {r["stage_no"] for r in rs if 1 <= r["stage_no"] <= 5}
        missing = sorted(names[n] for n in range(1, 6) if n not in done)
        outs = {f for r in rs if 1 <= r["stage_no"] <= 5 for f in r["files"] if f != ""}
        out.append((h, len(done), missing, not missing, any(r["stage_no"] == 6 for r in rs), len(outs)))
    return frame(out, ["hash", "stages_done", "missing", "ready", "report_written", "outputs"])


def stage_latency(base):
    first = {}
    for r in stage_parsed(base):
        k = (r["hash"], r["stage_no"])
        if k not in first or r["written_at"] < first[k]:
            first[k] = r["written_at"]
    out = []
    for (h, n), t in first.items():
        if n > 1 and (h, n - 1) in first:
            out.append((h, n, (t - first[(h, n - 1)]).total_seconds()))
    return frame(out, ["hash", "stage_no", "seconds"])


# ---------------------------------------------------------------- status

def status_parsed(base):
    seen = {}
    for r in table(base, "status_messages"):
        seen.setdefault(r["msg_id"], r)
    out = []
    for r in seen.values():
        m = r["message"]
        kind = "status" if m is not None and m.startswith("SUCCESS:") else "file" if m is not None and m.startswith("FILE:") else "other"
        flag = stage = None
        if kind == "status":
            pieces = m.split(":")
            flag = java_bool(pieces[1]) if len(pieces) > 1 else False
            stage = pieces[2] if len(pieces) > 2 and pieces[2] != "" else None
        out.append(dict(r, kind=kind, flag=flag, stage=stage))
    return out


def latest_status(base):
    best = {}
    for r in status_parsed(base):
        if r["kind"] == "status" and r["stage"] is not None:
            k = (r["queue"], r["stage"])
            if k not in best or r["seq"] > best[k]["seq"]:
                best[k] = r
    return best


def status_stream_verdict(base):
    by = defaultdict(dict)
    for (q, st), r in latest_status(base).items():
        by[q][st] = r["flag"]
    out = []
    for q, stages in by.items():
        failed = sorted(s for s, f in stages.items() if not f)
        out.append((q, len(stages), failed, not failed))
    return frame(out, ["queue", "stages", "failed", "verdict"])


def stream_status(base):
    out = [(r["msg_id"], r["queue"], r["seq"], r["kind"], r["flag"], r["stage"], r["sent_at"], r["arrived_at"])
           for r in status_parsed(base)]
    return frame(out, ["msg_id", "queue", "seq", "kind", "flag", "stage", "sent_at", "arrived_at"])


def report_render(base):
    by = defaultdict(dict)
    for (q, st), r in latest_status(base).items():
        by[q][st] = r["flag"]

    def esc(s):
        return s.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")

    out = []
    for q, stages in by.items():
        body = "".join(f"<xmljob><name>{esc(s)}</name><success>{'true' if stages[s] else 'false'}</success></xmljob>"
                       for s in sorted(stages, key=lambda x: x.encode()))
        verdict = all(stages.values())
        out.append((q, f"<report><hash>{q}</hash>{body}<success>{'true' if verdict else 'false'}</success></report>"))
    return frame(out, ["queue", "xml"])


def verdict_history(base):
    """Replays every hash's results in order of time and judges it after each moment."""
    events = defaultdict(list)
    for r in table(base, "stage_lines"):
        _, success, h = parse_line(r["line"])
        if h:
            events[h].append((r["written_at"], 0, r["result_id"], 0, r["stage"], bool(success)))
    for r in status_parsed(base):
        if r["kind"] == "status" and r["stage"] is not None:
            events[r["queue"]].append((r["sent_at"], 1, r["seq"], r["msg_id"], r["stage"], bool(r["flag"])))
    out = []
    for h, found in events.items():
        state, verdict, n = {}, None, 0
        for at, group in itertools.groupby(sorted(found, key=lambda e: e[:4]), key=lambda e: e[0]):
            state.update((e[4], e[5]) for e in group)
            if all(state.values()) != verdict:
                verdict, n = all(state.values()), n + 1
                out.append((h, n, at, verdict, sorted((s for s, ok in state.items() if not ok), key=str.encode)))
    return frame(out, ["hash", "change_no", "changed_at", "verdict", "failed"])


def late_arrivals(base):
    parsed = [r for r in status_parsed(base) if r["kind"] == "status" and r["stage"] is not None]
    latest = latest_status(base)
    groups = defaultdict(list)
    for r in parsed:
        groups[(r["queue"], r["stage"])].append(r)
    out = []
    for r in parsed:
        d = r["arrived_at"] - r["sent_at"]
        if d <= datetime.timedelta(hours=1):
            continue
        wins = latest[(r["queue"], r["stage"])]["msg_id"] == r["msg_id"]
        over = wins and any(o["msg_id"] != r["msg_id"] and o["arrived_at"] < r["arrived_at"] and o["flag"] != r["flag"]
                            for o in groups[(r["queue"], r["stage"])])
        out.append((r["msg_id"], r["queue"], r["stage"], math.floor(d.total_seconds()), wins, over))
    return frame(out, ["msg_id", "queue", "stage", "delay_seconds", "wins", "overturned"])


def workflow_report(base):
    by = defaultdict(dict)
    for (q, st), r in latest_status(base).items():
        by[q][st] = r["flag"]
    rep = latest_report(base)
    s = first_by_hash(ssim_rows(base), 2)
    out = []
    for q in {r["queue"] for r in table(base, "status_messages")}:
        stages = by.get(q, {})
        ok = all(stages.values())
        valid = valid_of(rep[q]["xml"]) if q in rep else None
        ssim = s.get(q)
        verdict = ok and (valid is None or valid) and (ssim is None or above(ssim, 0.9))
        out.append((q, len(stages), ok, valid, ssim, verdict))
    return frame(out, ["hash", "stages", "statuses_ok", "valid", "ssim", "verdict"])


# ---------------------------------------------------------------- catalogue and bundles

def catalogue(base):
    best, counts = {}, defaultdict(int)
    for r in table(base, "artifacts"):
        k = (r["hash"], r["name"])
        counts[k] += 1
        if k not in best or (r["stored_at"], r["artifact_id"]) > (best[k]["stored_at"], best[k]["artifact_id"]):
            best[k] = r
    return {k: dict(r, versions=counts[k]) for k, r in best.items()}


ROLES = [(".jp2.jpylyzer.xml", "derived_validation"), (".jpylyzer.xml", "original_validation"),
         (".exiftool.xml", "metadata"), (".jp2.SIFTComparison.feat.xml.gz", "derived_features"),
         (".SIFTComparison.feat.xml.gz", "original_features"), (".siftcomp.xml", "ssim"), (".psnr", "psnr"),
         (".profcomp.xml", "profile"), (".profilecomp.xml", "profile"), (".report.xml", "report"), (".jp2", "derived")]


def role(name):
    if name == "keyfile.txt":
        return "key"
    for suf, r in ROLES:
        if name.endswith(suf):
            return r
    return "other"


def store_completeness(base):
    expected = ["key", "derived", "original_validation", "derived_validation", "metadata", "original_features",
                "derived_features", "ssim", "psnr"]
    roles = defaultdict(set)
    for r in catalogue(base).values():
        roles[(r["hash"], r["key_file"])].add(role(r["name"]))
    out = []
    for (h, k), rs in roles.items():
        missing = sorted(x for x in expected if x not in rs)
        out.append((h, k, len(expected) - len(missing), missing, not missing))
    return frame(out, ["hash", "key_file", "present", "missing", "complete"])


def pair_files(base):
    cur = catalogue(base)
    out = []
    for (h, n), r in cur.items():
        k = r["key_file"]
        if ".jp2" in n or not n.startswith(k) or n == k:
            continue
        d = k + ".jp2" + n[len(k):]
        out.append((h, n, d, (h, d) in cur))
    return frame(out, ["hash", "name", "derived_name", "paired"])


def path_resolve(base):
    cur = catalogue(base)
    keys = {h: r for (h, n), r in cur.items() if n == "keyfile.txt"}
    req = set()
    for (h, n), r in cur.items():
        req |= {(h, n), (h, r["key_file"]), (h, "hdfs://x/" + n), (h, n + ".missing")}
    out = []
    for h, n in req:
        if h in keys and n == keys[h]["key_file"]:
            res = keys[h]["path"]
        elif (h, n) in cur:
            res = cur[(h, n)]["path"]
        elif n.lower().startswith("hdfs"):
            res = n
        else:
            res = None
        out.append((h, n, res))
    return frame(out, ["hash", "n", "resolved"])


def bundle_build(base):
    cur = [r for r in catalogue(base).values() if r["name"] != "keyfile.txt"]
    by = defaultdict(dict)
    for (q, st), r in latest_status(base).items():
        by[q][st] = r["flag"]
    hashes = defaultdict(list)
    for r in cur:
        hashes[r["hash"]].append(r)
    out = []
    for h, rs in hashes.items():
        out.append((h, "SUCCESS" if all(by.get(h, {}).values()) else "FAILURE", 0))
        man = sum(len((r["md5"] + "  data/" + r["name"]).encode()) + 1 for r in rs if not r["name"].endswith(".report.xml"))
        out.append((h, "manifest-md5.txt", man))
        reps = sorted((r for r in rs if r["name"].endswith(".report.xml")), key=lambda r: r["name"].encode())
        if reps:
            out.append((h, "report.xml", reps[0]["length"]))
        for r in rs:
            if not r["name"].endswith(".report.xml"):
                out.append((h, "data/" + r["name"], r["length"]))
    return frame(out, ["hash", "entry", "length"])


def bundle_entries(base):
    pay = {r["path"]: r for r in table(base, "payloads")}
    best = {}
    for p, r in pay.items():
        if p.endswith(".jp2"):
            continue
        h = md5(r["content"])
        o = pay.get(p + ".jp2")
        ok = o is not None and o["length"] > 200
        cands = [("SUCCESS" if ok else "FAILURE", p, 0, 0), ("data/" + basename(p), p, r["length"], zlib.crc32(r["content"]))]
        if o is not None:
            cands.append(("data/" + basename(p + ".jp2"), p + ".jp2", o["length"], zlib.crc32(o["content"])))
        for e, src, ln, crc in cands:
            k = (h, e)
            if k not in best or src.encode() < best[k][0].encode():
                best[k] = (src, ln, crc)
    return frame([(h, e, ln, crc) for (h, e), (_, ln, crc) in best.items()], ["md5", "entry", "length", "crc32"])


# ---------------------------------------------------------------- stage definitions

def tools(base):
    out = {}
    for t in table(base, "tool_defs"):
        root = ET.fromstring(t["xml"])

        def slots(tag):
            els = [(i, e) for i, e in enumerate(root) if e.tag == tag]

            def v(e):
                try:
                    return int(e.get("val"))
                except (TypeError, ValueError):
                    return None
            els.sort(key=lambda p: (v(p[1]) is not None, v(p[1]) if v(p[1]) is not None else 0, p[0]))
            return [e.text or "" for _, e in els]

        def scalar(tag):
            e = root.find(tag)
            return None if e is None else (e.text or "")

        out[t["tool_id"]] = dict(name=t["name"], inputs=slots("input"), outputs=slots("output"),
                                 redirect=java_bool(scalar("redirectstdouttooutput")), env=scalar("librarypath"),
                                 command=scalar("command"))
    return out


def tool_parse(base):
    return frame([(k, v["inputs"], v["outputs"], v["redirect"], v["env"], v["command"]) for k, v in tools(base).items()],
                 ["tool_id", "inputs", "outputs", "redirect", "env", "command"])


def command_tokens(base):
    out = []
    for k, v in tools(base).items():
        if v["command"] is None:
            continue
        toks = [t for t in v["command"].split(" ") if t != ""]
        out.append((k, toks, toks[0] if toks else None))
    return frame(out, ["tool_id", "tokens", "program"])


def env_parse(base):
    out = []
    for k, v in tools(base).items():
        if v["env"]:
            p = v["env"].split("=")
            out.append((k, p[0], p[1] if len(p) > 1 else ""))
    return frame(out, ["tool_id", "name", "value"])


def template_expand(base):
    keys = {r["key_file"] for r in table(base, "artifacts")}
    out = []
    for kf in keys:
        for tid, v in tools(base).items():
            ins = [s.replace("%input%", kf) for s in v["inputs"]]
            outs = [s.replace("%input%", kf) for s in v["outputs"]]
            cmd = v["command"]
            if cmd is not None:
                for n in range(len(ins), 0, -1):
                    cmd = cmd.replace(f"%input{n}%", ins[n - 1])
                for n in range(len(outs), 0, -1):
                    cmd = cmd.replace(f"%output{n}%", outs[n - 1])
            out.append((kf, tid, ins, outs, cmd))
    return frame(out, ["key_file", "tool_id", "inputs", "outputs", "command"])


def stage_missing_inputs(base):
    art = table(base, "artifacts")
    present = {(r["hash"], r["name"]) for r in art}
    stores = {(r["hash"], r["key_file"]) for r in art}
    out = set()
    for h, kf in stores:
        for tid, v in tools(base).items():
            for s in v["inputs"]:
                n = s.replace("%input%", kf)
                if n != kf and (h, n) not in present:
                    out.add((h, kf, tid, n))
    return frame(sorted(out), ["hash", "key_file", "tool_id", "name"])


def stage_ready(base):
    miss = defaultdict(int)
    for h, kf, tid, n in stage_missing_inputs(base).itertuples(index=False):
        miss[(h, kf, tid)] += 1
    stores = {(r["hash"], r["key_file"]) for r in table(base, "artifacts")}
    out = [(h, kf, tid, miss[(h, kf, tid)], miss[(h, kf, tid)] == 0) for h, kf in stores for tid in tools(base)]
    return frame(out, ["hash", "key_file", "tool_id", "missing", "ready"])


def stage_levels(base):
    ts = tools(base)
    deps = {t: sorted({a for a, va in ts.items() if a != t and set(va["outputs"]) & set(v["inputs"])}) for t, v in ts.items()}
    memo, state = {}, {}

    def level(t):
        if t in memo:
            return memo[t]
        if state.get(t) == "visiting":
            return None
        state[t] = "visiting"
        ls = [level(d) for d in deps[t]]
        state[t] = "done"
        memo[t] = 0 if not deps[t] else (None if any(x is None for x in ls) else 1 + max(ls))
        return memo[t]

    return frame([(t, ts[t]["name"], level(t), deps[t]) for t in ts], ["tool_id", "name", "level", "depends_on"])


# ---------------------------------------------------------------- checksums by name and PSNR spread

CHECKSUM_NAMES = ["md5", "SHA1", "sha-1", "SHA-256", "crc32", "Sha-512"]
DIGESTS = {"MD5": "md5", "SHA1": "sha1", "SHA-1": "sha1", "SHA-256": "sha256", "SHA-512": "sha512"}


def checksum_algo(base):
    out = []
    for r in table(base, "payloads"):
        for name in CHECKSUM_NAMES:
            algo = DIGESTS.get(name.upper())
            out.append((r["path"], name, hashlib.new(algo, r["content"]).hexdigest() if algo else None))
    return frame(out, ["path", "algorithm", "checksum"])


def psnr_values_by_day(base):
    """``day -> sorted finite PSNR values`` of hashes with a validator report, day of the first report."""
    first = {}
    for r in table(base, "validator_reports"):
        t = r["created_at"]
        if r["hash"] not in first or t < first[r["hash"]]:
            first[r["hash"]] = t
    days = defaultdict(list)
    for _, h, v, _ in psnr_rows(base):
        if h in first and v is not None and math.isfinite(v):
            days[first[h].astimezone(datetime.timezone.utc).date()].append(v)
    return {d: sorted(vs) for d, vs in days.items()}


def list_qa_summary(base):
    names = {r["line_id"]: r["list_name"] for r in table(base, "input_lists")}
    by = defaultdict(lambda: [0] * 8)
    for r in native_rows(base):
        c = by[names[r["line_id"]]]
        flags = [True, r["file"] is not None, r["hash"] is not None, r["output"] is not None, r["output_ok"],
                 r["valid"] is True, r["rule_failures"] == 0, r["verdict"]]
        for i, f in enumerate(flags):
            c[i] += bool(f)
    out = [(n, *c, c[7] / c[0]) for n, c in by.items()]
    return frame(out, ["list_name", "lines", "with_file", "with_payload", "outputs", "outputs_plausible", "valid",
                       "conforming", "passed", "pass_rate"])


def verdict_reconcile(base):
    native = defaultdict(list)
    for r in native_rows(base):
        if r["hash"] is not None:
            native[r["hash"]].append(r["verdict"])
    report = {r[0]: r[5] for r in workflow_report(base).itertuples(index=False)}
    out = []
    for h in set(native) | set(report):
        nv = all(native[h]) if h in native else None
        rv = report.get(h)
        outcome = ("native_only" if rv is None else "report_only" if nv is None
                   else "agree" if nv == rv else "disagree")
        out.append((h, len(native.get(h, [])), nv, rv, outcome))
    return frame(out, ["hash", "native_lines", "native_verdict", "report_verdict", "outcome"])
