"""A plain-Python reading of delivered CSV lines, written independently of the
Spark code, used as the brute-force answer in the tests."""

from __future__ import annotations

import math
import re
from collections import defaultdict

INT_RE = re.compile(r"[+-]?[0-9]+\Z")
NUM_RE = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\Z")


def clean(line: str, line_no: int) -> str:
    if line.endswith("\r"):
        line = line[:-1]
    if line_no == 1 and line.startswith("﻿"):
        line = line[1:]
    return line


def unquote(cell: str) -> str:
    if len(cell) >= 2 and cell[0] == '"' and cell[-1] == '"':
        return cell[1:-1].replace('""', '"')
    return cell


def split(text: str) -> list[str]:
    cells, cur, quoted = [], [], False
    for ch in text:
        if ch == '"':
            quoted = not quoted
            cur.append(ch)
        elif ch == "," and not quoted:
            cells.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    cells.append("".join(cur))
    return [unquote(c) for c in cells]


def int_value(cell: str):
    t = cell.strip()
    if INT_RE.match(t) and -(2**63) <= int(t) < 2**63:
        return int(t)
    return None


def num_value(cell: str):
    t = cell.strip()
    if NUM_RE.match(t):
        v = float(t)
        if math.isfinite(v):
            return v
    return None


def cell_ok(cell: str, declared: str, integral: bool) -> bool:
    if declared == "string" or cell.strip() == "":
        return True
    if declared == "integer":
        return int_value(cell) is not None
    v = num_value(cell)
    return v is not None and (not integral or (v == math.floor(v) and -(2.0**63) <= v < 2.0**63))


def typed(cell: str, declared: str):
    if declared == "string":
        return cell if cell != "" else None
    if cell.strip() == "":
        return None
    return int_value(cell) if declared == "integer" else num_value(cell)


class Reading:
    """Everything the delivery checks say about a csv_lines table."""

    def __init__(self, csv_lines, package_fields):
        fields = defaultdict(dict)
        self.file_of = {}
        for r in package_fields.itertuples():
            fields[r.resource][r.position] = (r.field, r.field_type)
            self.file_of[r.resource] = r.file_name
        self.fields = {res: [f[p] for p in sorted(f)] for res, f in fields.items()}
        self.resource_of = {f: r for r, f in self.file_of.items()}
        lines = csv_lines.drop_duplicates(["delivery_id", "line_no"])
        self.deliveries = {}
        self.lines = defaultdict(list)
        for r in lines.itertuples():
            cells = split(clean(r.line, r.line_no))
            if r.line_no == 1:
                self.deliveries[r.delivery_id] = dict(
                    package_id=r.package_id, file_name=r.file_name, sent_at=r.sent_at,
                    resource=self.resource_of.get(r.file_name), header=cells,
                )
            else:
                self.lines[r.delivery_id].append((r.line_no, r.line, cells))
        for d in self.deliveries.values():
            res = d["resource"]
            d["accepted"] = res is not None and d["header"] == [f for f, _ in self.fields[res]]

    def integral(self, res: str, i: int) -> bool:
        keys = 1 if res == "tech_subsets" else len(self.fields[res]) - 1
        return self.fields[res][i][1] == "number" and i < keys

    def problems(self, delivery_id):
        """(line_no, line, cells, ragged, bad cells) per data line."""
        res = self.deliveries[delivery_id]["resource"]
        declared = self.fields[res]
        for line_no, line, cells in self.lines[delivery_id]:
            if len(cells) != len(declared):
                yield line_no, line, cells, True, []
            else:
                bad = [(declared[i][0], c) for i, c in enumerate(cells)
                       if not cell_ok(c, declared[i][1], self.integral(res, i))]
                yield line_no, line, cells, False, bad

    def accepted_ids(self):
        return [i for i, d in self.deliveries.items() if d["accepted"]]

    def check_cells(self):
        out = set()
        for i in self.accepted_ids():
            for line_no, _, _, ragged, bad in self.problems(i):
                if ragged:
                    out.add((i, line_no, None, None, "ragged_row"))
                for col, val in bad:
                    out.add((i, line_no, col, val, "type_error"))
        return out

    def report(self):
        out = set()
        for i, d in self.deliveries.items():
            if d["accepted"]:
                probs = list(self.problems(i))
                n_bad_rows = sum(1 for p in probs if p[3] or p[4])
                n_bad_cells = sum(len(p[4]) for p in probs)
                counts = (len(probs), n_bad_rows, n_bad_cells)
                valid = n_bad_rows == 0
            else:
                counts, valid = (None, None, None), False
            out.add((i, d["package_id"], d["file_name"], d["resource"], *counts, valid))
        return out

    def quarantine(self):
        out = set()
        for i in self.accepted_ids():
            d = self.deliveries[i]
            for line_no, line, _, ragged, bad in self.problems(i):
                if ragged or bad:
                    out.add((i, d["package_id"], d["resource"], line_no, line,
                             "ragged_row" if ragged else "type_error", len(bad)))
        return out

    def read_resource(self, res: str, narrow: bool = False):
        out = set()
        for i in self.accepted_ids():
            d = self.deliveries[i]
            if d["resource"] != res:
                continue
            for line_no, _, cells, ragged, bad in self.problems(i):
                if ragged or bad:
                    continue
                vals = []
                for k, c in enumerate(cells):
                    v = typed(c, self.fields[res][k][1])
                    if narrow and self.integral(res, k) and v is not None:
                        v = int(v)
                    vals.append(v)
                out.add((i, d["package_id"], line_no, *vals))
        return out

    def check_header(self):
        out = set()
        for i, d in self.deliveries.items():
            res = d["resource"]
            if res is None:
                continue
            header, declared = d["header"], [f for f, _ in self.fields[res]]
            for pos, name in enumerate(declared):
                if name in header:
                    if header.index(name) != pos:
                        out.add((i, d["file_name"], name, "misordered"))
                elif any(h.lower() == name.lower() for h in header):
                    out.add((i, d["file_name"], name, "wrong_case"))
                else:
                    out.add((i, d["file_name"], name, "missing"))
            for h in header:
                if h not in declared and not any(h.lower() == n.lower() for n in declared):
                    out.add((i, d["file_name"], h, "extra"))
        return out

    def rows_in_force(self):
        best = {}
        for i in self.accepted_ids():
            d = self.deliveries[i]
            key = (d["package_id"], d["resource"])
            if key not in best or (d["sent_at"], i) > best[key]:
                best[key] = (d["sent_at"], i)
        out = set()
        for (pkg, res), (_, i) in best.items():
            for line_no, _, cells, ragged, bad in self.problems(i):
                if ragged or bad:
                    continue
                clean_cells = tuple(
                    (c if c != "" else None) if self.fields[res][k][1] == "string" else (c.strip() or None)
                    for k, c in enumerate(cells)
                )
                out.add((pkg, res, i, line_no, clean_cells))
        return out
