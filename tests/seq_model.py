"""A plain sequential model of the box office, one command at a time, for tests.

It follows the written rules directly (a dictionary of occupied seats, a loop
over commands in seq order) so that the distributed jobs can be checked
against it on whole tables.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

WS = ("[\u0009-\u000d \u0085   -     　﻿]")
TRIM = re.compile(f"^{WS}+|{WS}+$")
ADMIN_KINDS = {"upsert", "delete", "register_employee", "toggle_employee"}


def trim(s):
    return None if s is None else TRIM.sub("", s)


def norm(s):
    return None if s is None else trim(s).upper()


def rows(source, name):
    return pq.read_table(os.path.join(source, f"{name}.parquet")).to_pylist()


def distinct_log(source, kinds):
    seen = {}
    for r in rows(source, "pos_commands"):
        if r["kind"] in kinds and r["seq"] not in seen:
            seen[r["seq"]] = r
    return [seen[k] for k in sorted(seen)]


def actor_reason(r, staff):
    e = staff.get(r["actor_id"])
    if e is None:
        return "UNAUTHENTICATED"
    if not e["active"]:
        return "INACTIVE_ACTOR"
    if r["kind"] in ADMIN_KINDS and e["role"] != "admin":
        return "FORBIDDEN"
    return None


def price(list_price, promo):
    if promo is None:
        return list_price
    if promo["kind"] == "percent":
        p = (list_price * (Decimal(100) - promo["amount"]) / Decimal(100)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    elif promo["kind"] == "fixed":
        p = list_price - promo["amount"]
    else:
        p = list_price
    return max(p, Decimal("0.00"))


def seat_ledger(source, with_cancellations=True):
    """seq -> (kind, accepted, reason, tickets, paid_total)."""
    staff = {e["employee_id"]: e for e in rows(source, "employees")}
    show_room = {}
    for s in rows(source, "shows"):
        show_room.setdefault(s["show_id"], s["room_id"])
    seat_info = {}
    for s in rows(source, "seats"):
        seat_info.setdefault(s["seat_id"], s)
    base = {}
    for t in rows(source, "seat_types"):
        base.setdefault(t["seat_type_id"], t["base_price"])
    promos = {}
    for p in sorted(rows(source, "promotions"), key=lambda p: p["promo_id"]):
        promos.setdefault(p["code"], p)
    tickets = rows(source, "tickets")
    occupied = Counter((t["show_id"], t["seat_id"]) for t in tickets if t["status"] == "sold")
    by_code = {}
    for t in sorted(tickets, key=lambda t: (t["status"] != "sold", t["ticket_id"])):
        if t["code"] is not None:
            by_code.setdefault(t["code"], t)
    cancelled = set()
    kinds = {"sell_tickets", "cancel_ticket"} if with_cancellations else {"sell_tickets"}
    out = {}
    for r in distinct_log(source, kinds):
        if r["kind"] == "cancel_ticket":
            reason = actor_reason(r, staff)
            t = by_code.get(norm(r["code"]))
            if reason is None and (r["code"] is None or r["code"] == ""):
                reason = "MISSING_FIELD"
            if reason is None and (t is None or t["status"] != "sold" or t["ticket_id"] in cancelled):
                reason = "NOT_CANCELLABLE"
            if reason is None:
                cancelled.add(t["ticket_id"])
                occupied[(t["show_id"], t["seat_id"])] -= 1
            out[r["seq"]] = ("cancel_ticket", reason is None, reason, 1 if reason is None else 0, Decimal("0"))
            continue
        reason = actor_reason(r, staff)
        seat_ids = r["seat_ids"]
        if reason is None and (r["show_id"] in (None, 0) or not seat_ids or r["buyer"] in (None, "")):
            reason = "MISSING_FIELD"
        code = norm(r["promo_code"])
        code = None if code == "" else code
        promo = promos.get(code) if code is not None else None
        if reason is None and code is not None and promo is None:
            reason = "PROMO_UNKNOWN"
        day = r["ts"].date()
        promo_ok = promo is None or (promo["active"] and promo["start_date"] <= day <= promo["end_date"])
        total = Decimal("0")
        if reason is None:
            room = show_room.get(r["show_id"])
            for pos, s in enumerate(seat_ids):
                info = seat_info.get(s) if s is not None else None
                if room is None:
                    reason = "SHOW_UNKNOWN"
                elif info is None:
                    reason = "SEAT_UNKNOWN"
                elif info["room_id"] != room:
                    reason = "ROOM_MISMATCH"
                elif not promo_ok:
                    reason = "PROMO_NOT_VALID"
                elif occupied[(r["show_id"], s)] > 0 or s in seat_ids[:pos]:
                    reason = "SEAT_TAKEN"
                if reason is not None:
                    break
                total += price(base[info["seat_type_id"]], promo)
        if reason is None:
            for s in seat_ids:
                occupied[(r["show_id"], s)] = 1
        out[r["seq"]] = ("sell_tickets", reason is None, reason, len(seat_ids) if reason is None else 0,
                         total if reason is None else Decimal("0"))
    return out


def _json_int(v, bits):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None
    if isinstance(v, str) and re.fullmatch(r"\s*[+-]?[0-9]+\s*", v):
        n = int(v)
        return n if -(2 ** (bits - 1)) <= n < 2 ** (bits - 1) else None
    return None


def carts(source):
    """(cart_id, product_id) -> quantity still in the cart."""
    known = {p["product_id"] for p in rows(source, "products")}
    state = {}
    for r in distinct_log(source, {"cart_event"}):
        cart, product, action, delta = r["cart_id"], r["product_id"], r["action"], r["delta"]
        if cart is None or product is None:
            continue
        items = state.setdefault(cart, {})
        if action == "add":
            if product in known:
                items[product] = items.get(product, 0) + 1
        elif action in ("plus", "minus") and delta is not None and product in items:
            q = items[product] + delta
            if q <= 0:
                del items[product]
            else:
                items[product] = q
    return {(c, p): q for c, items in state.items() for p, q in items.items()}


# --- catalogue and staff changes -----------------------------------------------------------

MISSING = object()
TIME_RE = re.compile(r"^([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?$")


def _body(r):
    """(parsed body or None, bad_json)."""
    import json
    if r["body"] is None:
        return None, False
    try:
        v = json.loads(r["body"], object_pairs_hook=_no_dup)
    except ValueError:
        return None, True
    return (v, False) if isinstance(v, dict) else (None, True)


def _no_dup(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def _get(v, f):
    return MISSING if v is None else v.get(f, MISSING)


def _falsy(x):
    return (x is MISSING or x is None or x == "" or x is False
            or (isinstance(x, (int, float)) and not isinstance(x, bool) and x == 0))


def _text(x):
    import json
    if x is MISSING or x is None:
        return None
    if isinstance(x, str):
        return trim(x)
    return trim(json.dumps(x, separators=(",", ":")))


def _num_text(x):
    if isinstance(x, bool) or x is MISSING or x is None:
        return None
    if isinstance(x, (int, float)):
        return repr(x)
    return x if isinstance(x, str) else None


def _leading_int(x):
    t = _num_text(x)
    m = re.match(r"^\s*([+-]?[0-9]+)", t) if t is not None else None
    return int(m.group(1)) if m else None


def _leading_money(x):
    t = _num_text(x)
    m = re.match(r"^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))", t) if t is not None else None
    if not m:
        return None
    return Decimal(m.group(1)).quantize(Decimal("0.01"), ROUND_HALF_UP)


def _strict_int(x):
    if isinstance(x, bool):
        return None
    if isinstance(x, int):
        return x
    if isinstance(x, str) and re.fullmatch(r"\s*[+-]?[0-9]+\s*", x):
        return int(x)
    return None


def _date(x):
    import datetime as dt
    if not isinstance(x, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", x):
        return None
    try:
        return dt.date.fromisoformat(x)
    except ValueError:
        return None


def _time(x):
    if not isinstance(x, str) or not TIME_RE.match(x):
        return None
    parts = x.split(":")
    return f"{int(parts[0]):02d}:{parts[1]}:{parts[2] if len(parts) > 2 else '00'}"


def upserts(source, entity):
    """seq -> (accepted, reason, target_id) for the upsert requests of one entity."""
    staff = {e["employee_id"]: e for e in rows(source, "employees")}
    table = {"movies": "movies", "shows": "shows", "promotions": "promotions", "products": "products"}[entity]
    key_col = {"movies": "movie_id", "shows": "show_id", "promotions": "promo_id", "products": "product_id"}[entity]
    stored = rows(source, table)
    ids = {r[key_col] for r in stored}
    movies = {r["movie_id"] for r in rows(source, "movies")}
    rooms = {r["room_id"] for r in rows(source, "rooms")}

    def key_of_row(r):
        if entity == "products":
            return r["name"]
        if entity == "promotions":
            return r["code"]
        if entity == "shows":
            return f"{r['room_id']}|{r['show_date']}|{r['show_time']}"
        return None

    holder, key_of = {}, {}
    for r in sorted(stored, key=lambda r: str(r[key_col])):
        k = key_of_row(r)
        if k is not None:
            holder[k] = str(r[key_col])
            key_of[str(r[key_col])] = k
    out = {}
    for r in distinct_log(source, {"upsert"}):
        if r["entity"] != entity:
            continue
        v, bad = _body(r)
        reason = "BAD_JSON" if bad else actor_reason(r, staff)
        target = r["target_id"]
        g = lambda f: _get(v, f)
        key = None
        after = None
        if entity == "movies":
            dur = _leading_int(g("duration_min"))
            title, genre = _text(g("title")), _text(g("genre"))
            checks = [
                (any(_falsy(g(f)) for f in ("title", "duration_min", "genre", "synopsis", "image_url")), "MISSING_FIELD"),
                (lambda: dur is None, "BAD_TYPE"),
                (lambda: target is not None and target not in ids, "NOT_FOUND"),
                (lambda: dur <= 0 or dur > 2 ** 31 - 1 or len(title) > 150 or len(genre) > 50, "CHECK_FAILED"),
            ]
        elif entity == "products":
            price = _leading_money(g("price"))
            name = _text(g("name"))
            key = name
            checks = [
                (any(_falsy(g(f)) for f in ("name", "price", "image_url")), "MISSING_FIELD"),
                (lambda: price is None, "BAD_TYPE"),
                (lambda: target is not None and target not in ids, "NOT_FOUND"),
                (lambda: price < 0 or price >= 10 ** 8 or len(name) > 100, "CHECK_FAILED"),
            ]
        elif entity == "promotions":
            need = ("code", "description", "kind", "amount", "start_date", "end_date")
            amount, start, end = _leading_money(g("amount")), _date(g("start_date")), _date(g("end_date"))
            act = g("active")
            code = _text(g("code"))
            key = code.upper() if code is not None else None
            upd = target is not None
            checks = [
                (any(_falsy(g(f)) for f in need) or (upd and (act is MISSING or act is None)), "MISSING_FIELD"),
                (lambda: amount is None or start is None or end is None or (upd and not isinstance(act, bool)), "BAD_TYPE"),
                (lambda: upd and target not in ids, "NOT_FOUND"),
                (lambda: g("kind") not in ("percent", "fixed") or amount <= 0 or amount >= 10 ** 8
                 or end < start or len(key) > 20, "CHECK_FAILED"),
            ]
        else:
            mv, rm, day, tm = (_strict_int(g("movie_id")), _strict_int(g("room_id")), _date(g("show_date")),
                               _time(g("show_time")))
            key = f"{rm}|{day}|{tm}"
            after = None if (mv in movies and rm in rooms) else "UNKNOWN_PARENT"
            checks = [
                (any(_falsy(g(f)) for f in ("movie_id", "room_id", "show_date", "show_time")), "MISSING_FIELD"),
                (lambda: mv is None or rm is None or day is None or tm is None, "BAD_TYPE"),
                (lambda: target is not None and target not in ids, "NOT_FOUND"),
            ]
        for cond, why in checks:
            if reason is not None:
                break
            if (cond() if callable(cond) else cond):
                reason = why
        if reason is None and key is not None:
            owner = str(target) if target is not None else f"new:{r['seq']}"
            current = holder.get(key)
            if current is not None and current != owner:
                reason = "SLOT_TAKEN" if entity == "shows" else "DUPLICATE_KEY"
            else:
                reason = after
            if reason is None:
                old = key_of.get(owner)
                if old is not None and holder.get(old) == owner:
                    del holder[old]
                holder[key] = owner
                key_of[owner] = key
        out[r["seq"]] = (reason is None, reason, target)
    return out


def deletes(source):
    """seq -> (entity, accepted, reason, shows_removed, tickets_removed) for movie and show deletes."""
    staff = {e["employee_id"]: e for e in rows(source, "employees")}
    movies = {r["movie_id"] for r in rows(source, "movies")}
    shows = {r["show_id"]: r["movie_id"] for r in rows(source, "shows")}
    per_show = Counter(t["show_id"] for t in rows(source, "tickets"))
    out = {}
    for r in distinct_log(source, {"delete"}):
        if r["entity"] not in ("movies", "shows"):
            continue
        reason = actor_reason(r, staff)
        t = r["target_id"]
        if reason is None and t is None:
            reason = "MISSING_FIELD"
        alive = (t in movies) if r["entity"] == "movies" else (t in shows)
        if reason is None and not alive:
            reason = "NOT_FOUND"
        gone = []
        if reason is None:
            if r["entity"] == "movies":
                movies.discard(t)
                gone = [s for s, m in shows.items() if m == t]
            else:
                gone = [t]
            for s in gone:
                del shows[s]
        out[r["seq"]] = (r["entity"], reason is None, reason, len(gone), sum(per_show[s] for s in gone))
    return out


def staff_changes(source):
    """(register verdicts, toggle verdicts) keyed by seq."""
    employees = rows(source, "employees")
    staff = {e["employee_id"]: e for e in employees}
    names = {e["username"] for e in employees}
    reg = {}
    for r in distinct_log(source, {"register_employee"}):
        v, bad = _body(r)
        reason = "BAD_JSON" if bad else actor_reason(r, staff)
        user, name, role = _text(_get(v, "username")), _text(_get(v, "name")), _get(v, "role")
        if reason is None and any(_falsy(_get(v, f)) for f in ("username", "name", "role")):
            reason = "MISSING_FIELD"
        if reason is None and user in names:
            reason = "DUPLICATE_KEY"
        if reason is None and (role not in ("admin", "cashier") or len(user) > 50 or len(name) > 100):
            reason = "CHECK_FAILED"
        if reason is None:
            names.add(user)
        reg[r["seq"]] = (reason is None, reason, user if reason is None else None)
    active = {e["employee_id"]: e["active"] for e in employees}
    tog = {}
    for r in distinct_log(source, {"toggle_employee"}):
        reason = actor_reason(r, staff)
        t = r["target_id"]
        if reason is None and t is None:
            reason = "MISSING_FIELD"
        if reason is None and t not in active:
            reason = "NOT_FOUND"
        if reason is None and t == r["actor_id"]:
            reason = "SELF_TOGGLE"
        after = None
        if reason is None:
            active[t] = not active[t]
            after = active[t]
        tog[r["seq"]] = (reason is None, reason, after)
    return reg, tog


def _upsert_rules(r, entity, staff, rooms):
    """(pre, check, key, movie_ref, room_ok) of one upsert, as the merged catalogue fold needs them."""
    v, bad = _body(r)
    pre = "BAD_JSON" if bad else actor_reason(r, staff)
    g = lambda f: _get(v, f)
    target = r["target_id"]
    check = key = movie_ref = None
    room_ok = None
    if entity == "movies":
        dur = _leading_int(g("duration_min"))
        missing = any(_falsy(g(f)) for f in ("title", "duration_min", "genre", "synopsis", "image_url"))
        bad_type = dur is None
        if not missing and not bad_type:
            title, genre = _text(g("title")), _text(g("genre"))
            if dur <= 0 or dur > 2 ** 31 - 1 or len(title) > 150 or len(genre) > 50:
                check = "CHECK_FAILED"
    elif entity == "products":
        price = _leading_money(g("price"))
        key = _text(g("name"))
        missing = any(_falsy(g(f)) for f in ("name", "price", "image_url"))
        bad_type = price is None
        if not missing and not bad_type and (price < 0 or price >= 10 ** 8 or len(key) > 100):
            check = "CHECK_FAILED"
    elif entity == "promotions":
        need = ("code", "description", "kind", "amount", "start_date", "end_date")
        amount, start, end = _leading_money(g("amount")), _date(g("start_date")), _date(g("end_date"))
        act = g("active")
        code = _text(g("code"))
        key = code.upper() if code is not None else None
        upd = target is not None
        missing = any(_falsy(g(f)) for f in need) or (upd and (act is MISSING or act is None))
        bad_type = amount is None or start is None or end is None or (upd and not isinstance(act, bool))
        if not missing and not bad_type and (g("kind") not in ("percent", "fixed") or amount <= 0
                                             or amount >= 10 ** 8 or end < start or len(key) > 20):
            check = "CHECK_FAILED"
    else:
        mv, rm, day, tm = (_strict_int(g("movie_id")), _strict_int(g("room_id")), _date(g("show_date")),
                           _time(g("show_time")))
        key = f"{rm}|{day}|{tm}"
        movie_ref, room_ok = mv, rm in rooms
        missing = any(_falsy(g(f)) for f in ("movie_id", "room_id", "show_date", "show_time"))
        bad_type = mv is None or rm is None or day is None or tm is None
    if pre is None and missing:
        pre = "MISSING_FIELD"
    if pre is None and bad_type:
        pre = "BAD_TYPE"
    return pre, check, key, movie_ref, room_ok


def catalog_changes(source):
    """seq -> (entity, kind, accepted, reason) for all catalogue requests in one arrival order."""
    staff = {e["employee_id"]: e for e in rows(source, "employees")}
    rooms = {r["room_id"] for r in rows(source, "rooms")}
    used = {l["product_id"] for l in rows(source, "concession_lines")}
    exists, holder, key_of, show_movie = set(), {}, {}, {}
    for e, col, keyf in (("movies", "movie_id", None), ("shows", "show_id", "slot"),
                         ("promotions", "promo_id", "code"), ("products", "product_id", "name")):
        for r in sorted(rows(source, e), key=lambda r: str(r[col])):
            rid = r[col]
            exists.add((e, rid))
            if keyf is not None:
                k = f"{r['room_id']}|{r['show_date']}|{r['show_time']}" if keyf == "slot" else r[keyf]
                holder[(e, k)] = rid
                key_of[(e, rid)] = k
            if e == "shows":
                show_movie[rid] = r["movie_id"]

    def remove(e, rid):
        exists.discard((e, rid))
        k = key_of.pop((e, rid), None)
        if k is not None and holder.get((e, k)) == rid:
            del holder[(e, k)]

    out = {}
    for r in distinct_log(source, {"upsert", "delete"}):
        e = r["entity"]
        if e not in ("movies", "shows", "promotions", "products"):
            continue
        t = r["target_id"]
        if r["kind"] == "delete":
            reason = actor_reason(r, staff)
            if reason is None and t is None:
                reason = "MISSING_FIELD"
            if reason is None and (e, t) not in exists:
                reason = "NOT_FOUND"
            if reason is None and e == "products" and t in used:
                reason = "IN_USE"
            if reason is None:
                remove(e, t)
                if e == "movies":
                    for s, m in list(show_movie.items()):
                        if m == t and ("shows", s) in exists:
                            remove("shows", s)
            out[r["seq"]] = (e, "delete", reason is None, reason)
            continue
        pre, check, key, movie_ref, room_ok = _upsert_rules(r, e, staff, rooms)
        reason = pre
        if reason is None and t is not None and (e, t) not in exists:
            reason = "NOT_FOUND"
        if reason is None:
            reason = check
        owner = t if t is not None else f"new:{r['seq']}"
        if reason is None and key is not None and holder.get((e, key)) not in (None, owner):
            reason = "SLOT_TAKEN" if e == "shows" else "DUPLICATE_KEY"
        if reason is None and e == "shows" and (("movies", movie_ref) not in exists or not room_ok):
            reason = "UNKNOWN_PARENT"
        if reason is None:
            exists.add((e, owner))
            if key is not None:
                old = key_of.get((e, owner))
                if old is not None and holder.get((e, old)) == owner:
                    del holder[(e, old)]
                holder[(e, key)] = owner
                key_of[(e, owner)] = key
            if e == "shows":
                show_movie[owner] = movie_ref
        out[r["seq"]] = (e, "upsert", reason is None, reason)
    return out
