"""A brute-force, record-at-a-time model of the warehouse load, for tests only.

It walks the batches in order with plain dictionaries, exactly as the rules
read, and is meant to be obviously right rather than fast.
"""

from __future__ import annotations

import datetime as dt
import math
import re

import pandas as pd

GENDER = {"Мужчина", "Женщина"}
EDUCATION = {"Начальное", "Среднее", "Высшее", "Два высших"}
JOB = {"Работает по найму", "ИП", "Самозанятый", "Безработный"}
FAMILY = {"В браке", "Не в браке"}

B_COLS = [
    "client_id", "fio", "passport", "gender", "birth_date", "education", "count_of_children",
    "job_type", "region", "family_status", "address", "phone", "income",
]
B_MANDATORY = ["client_id", "fio", "passport", "gender", "birth_date", "education", "job_type", "income"]
C_COLS = ["client_id", "loan_name", "loan_amount", "loan_start_date", "loan_end_date", "payment_numbers", "paid_amount"]
R_COLS = ["client_id", "loan_name", "payment_number", "payment_date", "payment_fact_date", "paid_fact_amount"]


def isnull(v) -> bool:
    return v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT


def batch_of(name: str):
    m = re.search(r"_(\d+)\.json$", name or "")
    return int(m.group(1)) if m else None


def whole_in(v, lo, hi) -> bool:
    return float(v) == math.floor(float(v)) and lo <= float(v) <= hi


def rows(df: pd.DataFrame, cols) -> list[tuple]:
    out = []
    for rec in df[cols + ["file_name"]].itertuples(index=False, name=None):
        out.append(tuple(None if isnull(v) else v for v in rec))
    return out


def borrower_rule(r: dict):
    if any(r[c] is None for c in B_MANDATORY):
        return "not_null"
    if r["gender"] not in GENDER or r["education"] not in EDUCATION or r["job_type"] not in JOB:
        return "domain"
    if r["family_status"] is not None and r["family_status"] not in FAMILY:
        return "domain"
    if r["count_of_children"] is not None and not whole_in(r["count_of_children"], -32768, 32767):
        return "type"
    if not whole_in(r["income"], -(2**31), 2**31 - 1):
        return "type"
    return None


def load(borrowers: pd.DataFrame, credits: pd.DataFrame, repayments: pd.DataFrame) -> dict:
    """Return core tables, mart and per-batch summary as pandas frames."""
    b_recs, c_recs, r_recs = {}, {}, {}
    for src, cols, bucket in ((borrowers, B_COLS, b_recs), (credits, C_COLS, c_recs), (repayments, R_COLS, r_recs)):
        for rec in rows(src, cols):
            d = dict(zip(cols + ["file_name"], rec))
            k = batch_of(d["file_name"])
            bucket.setdefault(k, []).append(d)
    batches = sorted(set(b_recs) | set(c_recs) | set(r_recs))

    client_pass, pass_client = {}, {}
    core_b, core_c, core_p = {}, {}, {}
    mart, summary, quarantine = [], [], []
    for k in batches:
        # borrowers
        raw = b_recs.get(k, [])
        distinct = {}
        for d in raw:
            distinct.setdefault(tuple(d[c] for c in B_COLS), d)
        valid = [d for d in distinct.values() if borrower_rule(d) is None]
        per_client, per_pass = {}, {}
        for d in valid:
            per_client.setdefault(d["client_id"], set()).add(tuple(d[c] for c in B_COLS))
            per_pass.setdefault(d["passport"], set()).add(d["client_id"])
        refused_keys = set()
        added_b = 0
        for d in distinct.values():
            rule = borrower_rule(d)
            if rule is None:
                c, p = d["client_id"], d["passport"]
                if len(per_client[c]) > 1 or len(per_pass[p]) > 1:
                    rule = "conflict"
                elif c in client_pass and client_pass[c] != p:
                    rule = "conflict"
                elif p in pass_client and pass_client[p] != c:
                    rule = "conflict"
            if rule is not None:
                refused_keys.add(tuple(d[c] for c in B_COLS))
                quarantine.append(("borrowers", d["file_name"], d["client_id"], d["passport"], rule))
        for d in valid:
            key = tuple(d[c] for c in B_COLS)
            if key in refused_keys:
                continue
            c, p = d["client_id"], d["passport"]
            if c not in core_b:
                added_b += 1
            client_pass[c] = p
            pass_client[p] = c
            core_b[c] = dict(d, batch=k)
        rej_b = sum(1 for d in raw if tuple(d[c] for c in B_COLS) in refused_keys)
        summary.append((k, "clients", len(raw), rej_b, added_b))

        # loans
        raw = c_recs.get(k, [])
        new_loans = {}
        rej_c = 0
        for d in raw:
            key = (d["client_id"], d["loan_name"])
            if any(d[c] is None for c in C_COLS):
                rule = "not_null"
            elif not (whole_in(d["loan_amount"], -(2**31), 2**31 - 1) and whole_in(d["paid_amount"], -(2**31), 2**31 - 1)
                      and whole_in(d["payment_numbers"], -32768, 32767)):
                rule = "type"
            elif d["client_id"] not in core_b:
                rule = "orphan"
            else:
                rule = None
            if rule is None:
                if key not in core_c:
                    cand = tuple(d[c] for c in C_COLS)
                    if key not in new_loans or cand < new_loans[key][0]:
                        new_loans[key] = (cand, d)
            elif key not in core_c:
                rej_c += 1
                quarantine.append(("credits", d["file_name"], d["client_id"], d["loan_name"], rule))
        for key, (_, d) in new_loans.items():
            core_c[key] = dict(d, batch=k)
        summary.append((k, "loans", len(raw), rej_c, len(new_loans)))

        # payments
        raw = r_recs.get(k, [])
        new_pay = {}
        rej_p = 0
        for d in raw:
            key = (d["client_id"], d["loan_name"], d["payment_number"])
            if any(d[c] is None for c in R_COLS):
                rule = "not_null"
            elif not (whole_in(d["payment_number"], -32768, 32767) and whole_in(d["paid_fact_amount"], -(2**31), 2**31 - 1)):
                rule = "type"
            elif (d["client_id"], d["loan_name"]) not in core_c:
                rule = "orphan"
            else:
                rule = None
            if rule is None:
                if key not in core_p:
                    cand = tuple(d[c] for c in R_COLS)
                    if key not in new_pay or cand < new_pay[key][0]:
                        new_pay[key] = (cand, d)
            elif key not in core_p:
                rej_p += 1
                quarantine.append(("repayments", d["file_name"], d["client_id"], f"{d['loan_name']}#{d['payment_number']}", rule))
        for key, (_, d) in new_pay.items():
            loan = core_c[(d["client_id"], d["loan_name"])]
            status = d["payment_fact_date"] > d["payment_date"] or d["paid_fact_amount"] < loan["paid_amount"]
            core_p[key] = dict(d, batch=k, status=bool(status))
            b = core_b[d["client_id"]]
            mart.append(
                {
                    **{c: b[c] for c in ["client_id", "fio", "passport", "gender", "birth_date", "education",
                                         "count_of_children", "job_type", "region", "family_status", "income"]},
                    **{c: loan[c] for c in ["loan_name", "loan_amount", "loan_start_date", "loan_end_date", "paid_amount"]},
                    **{c: d[c] for c in ["payment_number", "payment_date", "payment_fact_date", "paid_fact_amount"]},
                    "status": bool(status),
                }
            )
        summary.append((k, "payments", len(raw), rej_p, len(new_pay)))
        summary.append((k, "mart", 0, 0, len(new_pay)))

    return {
        "core_borrowers": pd.DataFrame([{c: v[c] for c in B_COLS} for v in core_b.values()]),
        "core_credits": pd.DataFrame([{**{c: v[c] for c in C_COLS}, "batch": v["batch"]} for v in core_c.values()]),
        "core_repayments": pd.DataFrame(
            [{**{c: v[c] for c in R_COLS}, "status": v["status"], "batch": v["batch"]} for v in core_p.values()]
        ),
        "mart": pd.DataFrame(mart),
        "summary": pd.DataFrame(summary, columns=["batch", "entity", "records_read", "records_rejected", "rows_added"]),
        "quarantine": pd.DataFrame(quarantine, columns=["table_name", "file_name", "client_id", "record_key", "reason"]),
    }


def bucket(amount: int) -> str:
    if amount < 50000:
        return "До 50 000"
    if amount < 100000:
        return "До 100 000"
    if amount < 500000:
        return "До 500 000"
    return "От 500 000"


def pct(part: int, whole: int):
    if whole == 0:
        return None
    return (part * 20000 + whole) // (2 * whole) / 100


def report(mart: pd.DataFrame) -> pd.DataFrame:
    groups: dict = {}
    for r in mart.itertuples(index=False):
        due = pd.Timestamp(r.payment_date)
        period = dt.date(due.year, due.month, 1)
        g = groups.setdefault((period, bucket(r.loan_amount)), {"loans": set(), "over": set(), "issued": 0, "paid": 0})
        g["loans"].add((r.client_id, r.loan_name))
        g["issued"] += int(r.loan_amount)
        if r.status:
            g["over"].add((r.client_id, r.loan_name))
            g["paid"] += int(r.paid_fact_amount)
    out = []
    for (period, b), g in sorted(groups.items(), key=lambda kv: (kv[0][0], kv[0][1].encode())):
        out.append(
            (period, period.year, period.month, b, len(g["loans"]), len(g["over"]),
             pct(len(g["over"]), len(g["loans"])), g["issued"], g["paid"])
        )
    return pd.DataFrame(
        out,
        columns=["period", "year", "month", "loan_amount_bucket", "total_loans", "total_overdue_loans",
                 "pct_overdue_loans", "sum_issued_loans", "sum_overdue_payments"],
    )
