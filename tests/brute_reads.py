"""A plain-Python page-by-page reader, written independently of the Spark jobs, to check them on small tables.

It loops over pages exactly as a reader would: parse the body, apply the envelope rules, remember every record seen,
stop at the first missing, invalid, empty or all-repeated page.
"""

from __future__ import annotations

import json
from collections import defaultdict

import pyarrow.parquet as pq


def _reject_constant(name):
    raise ValueError(name)


def parse(body):
    """(valid, value) of a body: JSON without NaN and Infinity; of repeated keys the last value counts."""
    try:
        return True, json.loads(body, parse_constant=_reject_constant)
    except (ValueError, TypeError):
        return False, None


def envelope(value, list_key):
    if isinstance(value, list):
        items = value
    elif isinstance(value, dict):
        if list_key is not None and isinstance(value.get(list_key), list):
            items = value[list_key]
        elif len(value) == 1 and isinstance(next(iter(value.values())), list):
            items = next(iter(value.values()))
        else:
            return [value]
    elif value is None:
        return []
    else:
        return [{"valor": value}]
    return [item if isinstance(item, dict) else {"valor": item} for item in items]


def normal(value):
    """JSON value with numbers compared by value (1.0 == 1)."""
    if isinstance(value, bool) or value is None or isinstance(value, str):
        return value
    if isinstance(value, (int, float)):
        return int(value) if float(value).is_integer() else float(value)
    if isinstance(value, list):
        return [normal(v) for v in value]
    return {k: normal(v) for k, v in value.items()}


def canonical(value) -> str:
    return json.dumps(normal(value), sort_keys=True, ensure_ascii=False)


def flatten(obj, prefix=None):
    for key, value in obj.items():
        name = key if prefix is None else f"{prefix}.{key}"
        if isinstance(value, dict):
            yield from flatten(value, name)
        elif isinstance(value, list):
            yield name, json.dumps(value, separators=(",", ":"), ensure_ascii=False)
        elif value is None:
            yield name, None
        elif isinstance(value, bool):
            yield name, "true" if value else "false"
        elif isinstance(value, str):
            yield name, value
        else:
            yield name, json.dumps(value)


def leaves(obj):
    """(name, value) pairs: first position of a name, last value."""
    order, values = [], {}
    for name, value in flatten(obj):
        if name not in values:
            order.append(name)
        values[name] = value
    return [(n, values[n]) for n in order]


class BruteReads:
    def __init__(self, tables_dir: str, table: str = "api_pages"):
        pages = pq.read_table(f"{tables_dir}/{table}.parquet").to_pylist()
        catalog = pq.read_table(f"{tables_dir}/dataset_catalog.parquet").to_pylist()
        self.catalog = {c["dataset_id"]: c for c in catalog}
        best = {}
        for p in pages:
            if p["http_status"] != 200:
                continue
            key = (p["run_id"], p["page_no"])
            if key not in best or p["attempt"] > best[key]["attempt"]:
                best[key] = p
        self.runs = defaultdict(dict)
        self.base = {}
        for (run, page_no), p in best.items():
            entry = self.catalog.get(p["base"], {})
            valid, value = parse(p["body"])
            records = envelope(value, entry.get("chave_lista")) if valid else None
            self.runs[run][page_no] = {"valid": valid, "records": records, "requested": p["requested"], "row": p}
            self.base[run] = p["base"]

    def page_records(self, run, page_no):
        page = self.runs[run].get(page_no)
        return [] if page is None or not page["valid"] else page["records"]

    def first_seen(self):
        out = {}
        for run, pages in self.runs.items():
            seen = set()
            for page_no in sorted(pages):
                recs = self.page_records(run, page_no)
                new = 0
                for r in recs:
                    c = canonical(r)
                    if c not in seen:
                        seen.add(c)
                        new += 1
                out[(run, page_no)] = (len(recs), new)
        return out

    def walk(self, run):
        """(kept [(page_no, pos, record)], stop_page, stop_reason)."""
        pages = self.runs[run]
        seen, kept = set(), []
        page_no = 1
        while True:
            page = pages.get(page_no)
            if page is None:
                return kept, page_no, "end"
            if not page["valid"]:
                return kept, page_no, "invalid"
            if not page["records"]:
                return kept, page_no, "empty"
            fresh = []
            for pos, r in enumerate(page["records"], start=1):
                c = canonical(r)
                if c not in seen:
                    seen.add(c)
                    fresh.append((page_no, pos, r))
            if not fresh:
                return kept, page_no, "repeat"
            kept.extend(fresh)
            page_no += 1

    def columns(self, run):
        kept, _, _ = self.walk(run)
        names = []
        for _, _, r in kept:
            for name, _ in leaves(r):
                if name not in names:
                    names.append(name)
        return names

    @staticmethod
    def repair(names):
        finals = []
        for name in names:
            base = "sem_nome" if name.strip() == "" else name
            lowered = {f.lower() for f in finals}
            final = base
            if base.lower() in lowered:
                k = 2
                while f"{base}_{k}".lower() in lowered:
                    k += 1
                final = f"{base}_{k}"
            finals.append(final)
        return finals

    def fps(self, run, page_no):
        return [canonical(r) for r in self.page_records(run, page_no)]

    def offset(self, run):
        a, b = self.fps(run, 1), self.fps(run, 2)
        m = len(a) - 1
        ok = len(a) > 2 and len(b) >= m and b[:m] == a[1:]
        return ok, (m if ok else 0)

    def status(self, run):
        entry = self.catalog.get(self.base[run])
        a, b = self.fps(run, 1), self.fps(run, 2)
        first = self.runs[run].get(1)
        n = first["requested"] if first else None
        if entry is not None and (entry["param_limite"] is None or entry["param_deslocamento"] is None):
            return "sem paginação"
        if a and b and a == b:
            return "repetida"
        m = len(a) - 1
        if len(a) > 1 and len(b) >= m and b[:m] == a[1:]:
            return "registro"
        if n is not None and 0 < len(a) < n and b:
            return "incompleta"
        return "ok"

    def short_gap(self, run):
        kept, stop, _ = self.walk(run)
        kept_pages = defaultdict(int)
        for page_no, _, _ in kept:
            kept_pages[page_no] += 1
        for page_no in sorted(self.runs[run]):
            page = self.runs[run][page_no]
            n = len(page["records"]) if page["valid"] else 0
            if n < page["requested"] and page_no + 1 < stop and kept_pages[page_no + 1] > 0:
                return True, n, page["requested"]
        return False, None, None
