from __future__ import annotations

import decimal
import re

import pytest

from siteledger.operators import boq_upload as bu
from siteledger.sources.tables import Tables
from tests.oracle import duck

TYPES = ["Material", "Labour", "Equipment", "Subcontract", "Preliminary"]
NUM = re.compile(r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")


def _num(v):
    m = NUM.match((v or "").replace(",", "").strip())
    if not m:
        return decimal.Decimal(0)
    d = decimal.Decimal(m.group(0))
    if abs(d) >= 10**14:
        return decimal.Decimal(0)
    return d.quantize(decimal.Decimal("0.0001"), rounding=decimal.ROUND_HALF_UP)


def parse(text):
    """A line-by-line reading of the paste rules, written independently of the Spark job."""
    out, dropped = [], []
    for no, line in enumerate(re.split(r"\r?\n", text or ""), start=1):
        if not line.strip():
            continue
        cols = line.split("\t") if "\t" in line else line.split(",")
        cols = [re.sub(r'^"|"$', "", c.strip()) for c in cols]
        c0 = cols[0] if cols else ""
        c1 = cols[1] if len(cols) > 1 else ""
        if re.match(r"^row\s*type$", c0, re.I) or re.search("title", c1, re.I) or not c0 or not c1:
            dropped.append(no)
            continue

        def get(i, cols=cols):
            return cols[i] if len(cols) > i else None

        t = (get(2) or "").lower()
        qty, rate = _num(get(5)), _num(get(6))
        out.append((
            no,
            "Section" if c0.lower().startswith("sec") else "Sub-Section",
            c1,
            next((x for x in TYPES if x.lower() == t), "Material"),
            get(3) or None,
            get(4) or None,
            qty,
            rate,
            (qty * rate).quantize(decimal.Decimal("0.0001"), rounding=decimal.ROUND_HALF_UP),
            get(7) or None,
        ))
    return out, dropped


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parse_matches_line_reading(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    uploads = duck(root).execute("SELECT DISTINCT name, content FROM boq_upload").fetchall()
    want, want_dropped = set(), set()
    for name, content in uploads:
        kept, dropped = parse(content)
        want |= {(name, *k) for k in kept}
        want_dropped |= {(name, d) for d in dropped}
    out = bu.apply_uploads(Tables(spark, root).boq_upload, Tables(spark, root).boq_line)
    got = {
        (r.upload, r.line_no, r.row_type, r.title, r.item_type, r.item_code, r.uom, r.qty, r.rate, r.amount, r.description)
        for r in out["kept"].collect()
    }
    assert got == want and want
    assert {(r.upload, r.line_no) for r in out["dropped"].collect()} == want_dropped


def test_apply_matches_sequential_replay(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    con = duck(root)
    uploads = con.execute(
        "SELECT DISTINCT name, project, mode, uploaded_at, content FROM boq_upload ORDER BY uploaded_at, name"
    ).fetchall()
    state: dict[str, list] = {}
    for p, idx, name in con.execute("SELECT parent, idx, name FROM boq_line").fetchall():
        state.setdefault(p, []).append((idx, name))
    for name, project, mode, _, content in uploads:
        kept, _ = parse(content)
        if not kept:
            continue
        rows = state.setdefault(project, [])
        if (mode or "").strip().lower() == "replace":
            rows.clear()
        top = max((i for i, _ in rows), default=0)
        for n, k in enumerate(kept, start=1):
            rows.append((top + n, f"BOQ-{name}-{k[0]}"))
    want = {(p, i, n) for p, rows in state.items() for i, n in rows}
    out = bu.apply_uploads(Tables(spark, root).boq_upload, Tables(spark, root).boq_line)
    got = {(r.parent, r.idx, r.name) for r in out["lines"].collect()}
    assert got == want
    again = bu.apply_uploads(Tables(spark, root).boq_upload, out["lines"].checkpoint())
    assert {(r.parent, r.idx, r.name) for r in again["lines"].collect()} == got
