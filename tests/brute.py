"""Plain-Python versions of the file and catalog readers, row by row, used
as the expected results of the Spark jobs on small tables."""

import csv
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq

LONG = re.compile(r"^(-?[0-9]+)(\.0*)?$")
DATE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


def table(folder, name):
    return pq.read_table("{0}/{1}.parquet".format(folder, name)).to_pylist()


def lines_of(content):
    if content == "":
        return []
    if content.endswith("\n"):
        content = content[:-1]
        if content.endswith("\r"):
            content = content[:-1]
    return re.split(r"\r?\n", content)


def fields_of(line, n):
    row = next(csv.reader([line]), [])
    row = row + [None] * (n - len(row))
    return row[:n]


def as_long(s):
    if s is None:
        return None
    m = LONG.match(s)
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2**63) <= v < 2**63 else None


def as_money(s):
    if s is None or s.strip() == "":
        return None
    try:
        d = Decimal(s.strip())
    except InvalidOperation:
        return None
    if not d.is_finite():
        return None
    q = d.quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    return q if abs(q) < Decimal(10) ** 14 else None


def as_date(s):
    if s is None or not DATE.match(s):
        return None
    try:
        return date(int(s[:4]), int(s[5:7]), int(s[8:10]))
    except ValueError:
        return None


def as_text(s):
    return None if s is None or s == "" else s


REPORT_TYPES = [
    as_date, as_long, as_text, as_long, as_text, as_text, as_money,
    as_long, as_long, as_long, as_long, as_long, as_money,
]

PLAN_TYPES = [
    as_date, as_text, as_text, as_text, as_text, as_text, as_text, as_text, as_text,
    as_long, as_long, as_money, as_long, as_money,
]


def bind(line, types):
    return [t(v) for t, v in zip(types, fields_of(line, len(types)))]


def report_rows(folder):
    out = []
    for f in table(folder, "landed_files"):
        if f["kind"] != "delivery_report":
            continue
        lines = lines_of(f["content"])
        for line in lines[12 : len(lines) - 1]:
            out.append((f["file_id"], *bind(line, REPORT_TYPES)))
    return out


def report_rows_by_content(folder):
    out = []
    for f in table(folder, "landed_files"):
        if f["kind"] != "delivery_report":
            continue
        for line in lines_of(f["content"]):
            first = fields_of(line, 1)[0]
            if as_date(first) is not None:
                out.append((f["file_id"], *bind(line, REPORT_TYPES)))
    return out


def plan_rows(folder):
    out = []
    for f in table(folder, "landed_files"):
        if f["kind"] != "plan_export":
            continue
        for line in lines_of(f["content"])[1:]:
            out.append((f["file_id"], *bind(line, PLAN_TYPES)))
    return out


def verdicts(folder):
    out = []
    for f in table(folder, "landed_files"):
        if f["kind"] != "delivery_report":
            continue
        lines = lines_of(f["content"])
        n = len(lines)
        header_ok = n >= 12 and len(fields_of_all(lines[11])) == 13 and fields_of_all(lines[11])[0] == "Date"
        total_ok = n >= 13 and (fields_of(lines[-1], 1)[0] or "").startswith("Grand Total")
        match = False
        if total_ok:
            vals = [fields_of(l, 8)[7] for l in lines[12 : n - 1]]
            parsed = [0 if (v or "") == "" else as_long(v) for v in vals]
            tv = fields_of(lines[-1], 8)[7]
            total = 0 if (tv or "") == "" else as_long(tv)
            match = None not in parsed and total is not None and total == sum(parsed)
        out.append((f["file_id"], n, max(n - 13, 0), header_ok, total_ok, match))
    return out


def fields_of_all(line):
    return next(csv.reader([line]), [])


def number_pages(pages, listing_of):
    """page_no per stored page index, following token chains breadth-first."""
    page_no = {}
    by_token = {}
    for i, p in enumerate(pages):
        by_token.setdefault((listing_of(p), p["request_token"]), []).append(i)
    frontier = [(i, 0) for i, p in enumerate(pages) if p["request_token"] is None]
    while frontier:
        nxt = []
        for i, k in frontier:
            if i in page_no and page_no[i] <= k:
                continue
            page_no[i] = k
            token = pages[i]["next_page_token"]
            if token:
                for j in by_token.get((listing_of(pages[i]), token), []):
                    if j not in page_no or page_no[j] > k + 1:
                        nxt.append((j, k + 1))
        frontier = nxt
    return page_no


LISTINGS = {
    "profiles": ("profile_pages", lambda p: ""),
    "reports": ("report_pages", lambda p: p["profile_id"]),
    "files": ("file_pages", lambda p: p["report_id"]),
}


def page_order(folder):
    out = []
    for kind, (name, listing_of) in LISTINGS.items():
        pages = table(folder, name)
        numbers = number_pages(pages, listing_of)
        for i, p in enumerate(pages):
            no = numbers.get(i)
            last = no is not None and not p["next_page_token"]
            out.append((kind, listing_of(p), p["request_token"], no, last))
    return out


def flattened(folder, kind):
    name, listing_of = LISTINGS[kind]
    pages = table(folder, name)
    numbers = number_pages(pages, listing_of)
    out = []
    for i, p in enumerate(pages):
        if i not in numbers:
            continue
        for pos, item in enumerate(p["items"]):
            out.append((listing_of(p), numbers[i], pos, item))
    return out
