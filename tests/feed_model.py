"""A plain-Python, record-at-a-time model of the deal-feed load, used as the
brute-force expectation for the Spark load. It reads pages in arrival order
and applies each record in turn, as a row store would."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from tenderlens import vocab

_DATE = re.compile(r"^\d{4}-\d{2}-\d{2}$")
LIMIT = Decimal(10) ** 16


def _num(v):
    """Decimal of a JSON value, or the string 'bad' when it is not a number."""
    if isinstance(v, bool):
        return "bad"
    try:
        d = Decimal(str(v).strip())
    except InvalidOperation:
        return "bad"
    return d if d.is_finite() else "bad"


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    return str(v)


def deal_id_of(rec: dict):
    v = rec.get("deal_id")
    if v is None:
        return None
    d = _num(v)
    if d == "bad":
        return None
    return int(d.to_integral_value(rounding="ROUND_FLOOR"))


def tier(rec: dict):
    cat = (_text(rec.get("category_name")) or "").lower()
    if any(s in cat for s in vocab.NON_CONSTRUCTION_STEMS):
        return None
    if any(s in cat for s in vocab.CONSTRUCTION_STEMS):
        return 1
    parties = ((_text(rec.get("customer_name")) or "") + " " + (_text(rec.get("provider_name")) or "")).lower()
    if any(s in parties for s in vocab.CONSTRUCTION_STEMS):
        return 2
    return None


def first_region(text: str):
    low = text.lower()
    for r in vocab.REGIONS:
        if r.lower() in low:
            return r
    return None


def parse(rec: dict) -> dict:
    """Parsed deal columns plus ``reason`` (None when accepted)."""
    nums = {k: _num(rec[k]) if rec.get(k) is not None else Decimal(0)
            for k in ("start_cost", "deal_cost", "participants_count")}
    reason = None
    if any(v == "bad" for v in nums.values()):
        reason = "bad_number"
    start = deal = disc = None
    if reason is None:
        start = nums["start_cost"].quantize(Decimal("0.01"), ROUND_HALF_UP)
        deal = nums["deal_cost"].quantize(Decimal("0.01"), ROUND_HALF_UP)
        if abs(start) >= LIMIT or abs(deal) >= LIMIT:
            reason = "amount_overflow"
        else:
            disc = ((start - deal) / start * 100).quantize(Decimal("0.01"), ROUND_HALF_UP) if start > 0 \
                else Decimal("0.00")
            if disc <= -1000:
                reason = "discount_overflow"
    customer = _text(rec.get("customer_name")) or ""
    provider = _text(rec.get("provider_name")) or ""
    if reason is None and (len(customer) > 500 or len(provider) > 500):
        reason = "too_long"
    inn = (_text(rec.get("provider_inn")) or "").strip()
    stir = inn if inn and len(inn) <= 9 else None
    date_text = (_text(rec.get("deal_date")) or "").split("T")[0]
    deal_date = None
    if _DATE.match(date_text):
        try:
            deal_date = dt.date.fromisoformat(date_text)
        except ValueError:
            deal_date = None
    category = _text(rec.get("category_name")) or ""
    parts = None
    if nums["participants_count"] != "bad":
        parts = int(nums["participants_count"])
    ok = reason in (None, "discount_overflow", "too_long")
    return {
        "reason": reason,
        "start_cost": start if ok else None,
        "deal_cost": deal if ok else None,
        "discount_pct": disc if reason is None or reason == "too_long" else None,
        "customer_name": customer, "provider_stir": stir, "provider_name": provider,
        "deal_date": deal_date, "deal_description": category, "participants_count": parts,
        "region": first_region(customer) or first_region(category),
    }


def records(pages: list[dict]):
    """(page row, position, record) in arrival order, object records only."""
    for p in sorted(pages, key=lambda r: (r["fetched_at"], r["run_id"], r["page"])):
        try:
            body = json.loads(p["body"]) if p["body"] else None
        except ValueError:
            body = None
        if not isinstance(body, list):
            continue
        for i, rec in enumerate(body):
            if isinstance(rec, dict):
                yield p, i, rec


def load(pages: list[dict], stored: dict[int, dict]):
    """Apply the load record by record; returns (deals, rejects, stats)."""
    deals = {k: dict(v) for k, v in stored.items()}
    rejects, stats = [], {}
    for p in pages:
        s = stats.setdefault(p["run_id"], dict(pages=0, found=0, no_id=0, skipped=0, failed=0,
                                                inserted=0, updated=0, last_page=p["page"]))
        s["pages"] += 1
        s["last_page"] = max(s["last_page"], p["page"])
    for p, pos, rec in records(pages):
        s = stats[p["run_id"]]
        s["found"] += 1
        did = deal_id_of(rec)
        if did is None:
            s["no_id"] += 1
            continue
        if tier(rec) is None:
            s["skipped"] += 1
            continue
        row = parse(rec)
        if row.pop("reason") is not None:
            s["failed"] += 1
            rejects.append((p["run_id"], p["page"], pos, did))
            continue
        if did in deals:
            s["updated"] += 1
            keep = {k: deals[did][k] for k in ("provider_stir", "scraped_at")}
            deals[did] = {**row, **keep, "deal_id": did}
        else:
            s["inserted"] += 1
            deals[did] = {**row, "deal_id": did, "scraped_at": p["fetched_at"]}
    return deals, rejects, stats


_QUOTES = re.compile(r"[«»\"']")
_FORMS = re.compile(r"\b(?:" + "|".join(vocab.LEGAL_FORMS) + r")\b", re.IGNORECASE)
_SPACES = re.compile(r"\s+")


def canonical(name: str) -> str:
    s = _FORMS.sub("", _QUOTES.sub("", name))
    return _SPACES.sub(" ", s).strip().upper()


def _json(body):
    try:
        return json.loads(body) if body else None
    except ValueError:
        return None


def _dec62(v):
    if v is None:
        return None
    d = _num(v)
    if d == "bad":
        return None
    d = d.quantize(Decimal("0.01"), ROUND_HALF_UP)
    return d if abs(d) < 10000 else None


def listing_load(pages: list[dict], companies: dict[str, dict]) -> dict[str, dict]:
    """Apply listing records one at a time to a dict of companies by STIR."""
    comps = {k: dict(v, raw_names=list(v["raw_names"] or [])) for k, v in companies.items()}
    for p in sorted(pages, key=lambda r: (r["fetched_at"], r["run_id"], r["type_id"], r["page"])):
        body = _json(p["body"])
        inner = body.get("data") if isinstance(body, dict) else None
        recs = inner.get("data") if isinstance(inner, dict) else None
        if not isinstance(recs, list):
            continue
        for rec in recs:
            if not isinstance(rec, dict) or rec.get("inn") is None:
                continue
            inn = _text(rec["inn"]).strip()
            if not inn or len(inn) > 9:
                continue
            if "name" in rec and rec["name"] is None:
                continue
            name = _text(rec["name"]) if "name" in rec else ""
            score = None
            if rec.get("sumbal") is not None:
                score = _num(rec["sumbal"])
                if score == "bad":
                    continue
                score = score.quantize(Decimal("0.01"), ROUND_HALF_UP)
                if abs(score) >= 10000:
                    continue
            letter = _text(rec["rating"]) if "rating" in rec else ""
            region = _text(rec["viloyat_name"]) if "viloyat_name" in rec else ""
            canon = canonical(name)
            c = comps.get(inn)
            if c is None:
                comps[inn] = dict(canonical_name=canon, raw_names=[name], region=region,
                                  rating_letter=letter, rating_score=score, source="reyting")
                continue
            if c["canonical_name"] is None or len(canon) > len(c["canonical_name"]):
                c["canonical_name"] = canon
            if name not in c["raw_names"]:
                c["raw_names"].append(name)
            c["region"] = region if region is not None else c["region"]
            c["rating_letter"] = letter if letter is not None else c["rating_letter"]
            c["rating_score"] = score if score is not None else c["rating_score"]
            c["source"] = "both" if c["source"] == "etender" else (c["source"] or "reyting")
    return comps


def detail_indicators(docs: list[dict]):
    """(doc, indicator) pairs of successful documents, in arrival order."""
    agencies = dict(vocab.AGENCY_CATEGORIES)
    out = []
    for d in sorted(docs, key=lambda r: (r["fetched_at"], r["run_id"])):
        body = _json(d["body"])
        if not isinstance(body, dict) or body.get("success") is not True:
            continue
        data = body.get("data")
        if not isinstance(data, dict) or not data:
            continue
        ballar = data.get("ballar")
        if not isinstance(ballar, dict):
            continue
        for agency, node in ballar.items():
            items = node.get("data") if isinstance(node, dict) else None
            if not isinstance(items, list):
                continue
            for item in items:
                if not isinstance(item, dict):
                    continue
                name = next((_text(item[k]) for k in ("nomi_ru", "nomi_uz", "nomi")
                             if item.get(k) is not None and _text(item[k]) != ""), None)
                if name is None:
                    continue
                key = item.get("key")
                code = _text(key) if key is not None and _text(key) != "" else \
                    name.lower().strip().replace(" ", "_")[:100]
                if any(_num(item[k]) not in (None, "bad") and _dec62(item[k]) is None for k in ("ball", "max_ball") if item.get(k) is not None):
                    continue  # a number too large to store rejects its item alone
                out.append((d, dict(
                    company_stir=d["stir"], criterion_code=code, rating_date=d["fetched_at"].date(),
                    raw_value=(_text(item["qiymat"]) if "qiymat" in item else ""),
                    earned_points=_dec62(item.get("ball")), max_points=_dec62(item.get("max_ball")),
                    category_code=agencies.get(agency, vocab.DEFAULT_CATEGORY), name=name,
                    source_agency=_text(item.get("masul_ru")))))
    return out


def detail_load(docs, ratings: dict, criteria: dict, companies: dict):
    """Ratings, criteria and headcounts after applying documents in order."""
    ratings, criteria = dict(ratings), dict(criteria)
    heads = {k: dict(v) for k, v in companies.items()}
    per_doc: dict[tuple, dict] = {}
    for d, ind in detail_indicators(docs):
        key = (ind["company_stir"], ind["criterion_code"], ind["rating_date"])
        ratings[key] = (ind["raw_value"], ind["earned_points"], ind["max_points"])
        if ind["criterion_code"] not in criteria:
            criteria[ind["criterion_code"]] = (ind["category_code"], ind["name"], ind["name"],
                                              ind["source_agency"], ind["max_points"], None)
        if ind["criterion_code"] in (vocab.WORKERS_KEY, vocab.ENGINEERS_KEY) and ind["raw_value"] is not None:
            try:
                v = int(float(ind["raw_value"]))
            except (ValueError, OverflowError):
                continue
            doc = per_doc.setdefault((d["fetched_at"], d["run_id"], d["stir"]), {})
            doc[ind["criterion_code"]] = v
    for (_, _, stir), vals in sorted(per_doc.items()):
        if stir not in heads:
            continue
        if vals.get(vocab.WORKERS_KEY, 0) > 0:
            heads[stir]["employee_count"] = vals[vocab.WORKERS_KEY]
        if vals.get(vocab.ENGINEERS_KEY, 0) > 0:
            heads[stir]["specialist_count"] = vals[vocab.ENGINEERS_KEY]
    return ratings, criteria, heads


def companies_from_deals(pages: list[dict], companies: dict[str, dict]) -> dict[str, dict]:
    """Provider upserts of construction deals with a usable STIR, rejected or
    not, applied one at a time."""
    comps = {k: dict(v, raw_names=list(v["raw_names"] or [])) for k, v in companies.items()}
    for _, _, rec in records(pages):
        if deal_id_of(rec) is None or tier(rec) is None:
            continue
        row = parse(rec)
        stir = row["provider_stir"]
        if stir is None:
            continue
        c = comps.get(stir)
        if c is None:
            comps[stir] = dict(canonical_name=canonical(row["provider_name"]), raw_names=[row["provider_name"]],
                               region=row["region"], source="etender")
            continue
        if row["provider_name"] not in c["raw_names"]:
            c["raw_names"].append(row["provider_name"])
        if c["region"] is None:
            c["region"] = row["region"]
    return comps
