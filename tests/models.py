"""Plain one-at-a-time Python models of the ordered operators, for comparison."""

from __future__ import annotations

import datetime
from collections import deque


def norm(s):
    return None if s is None else s.strip(" ").lower()


def stock_model(movements, inventory, most=None):
    """movements: dicts (seq, ts, inventory_id, action, amount, role); inventory: id -> (qty, thr).
    Returns {seq: (inventory_id, accepted, reason, new_quantity, old_quantity)}."""
    seen, out, q = set(), {}, {k: v[0] for k, v in inventory.items()}
    for m in sorted(movements, key=lambda m: m["seq"]):
        if m["seq"] in seen:
            continue
        seen.add(m["seq"])
        item, action, amount = m["inventory_id"], m["action"], m["amount"]
        role = (m["role"] or "admin").lower() if m["role"] is not None else "admin"
        reason = None
        if item is None or action is None or amount is None:
            reason = "malformed"
        elif (action == "use" and role != "doctor") or (action == "add" and role == "doctor"):
            reason = "forbidden"
        elif item not in q:
            reason = "item_missing"
        elif action == "use" and q[item] < amount:
            reason = "insufficient_stock"
        elif action not in ("use", "add"):
            reason = "bad_action"
        else:
            new = q[item] - amount if action == "use" else q[item] + amount
            if new < 0:
                reason = "negative_result"
            elif most is not None and new > most:
                reason = "quantity_overflow"
            else:
                out[m["seq"]] = (item, True, None, new, q[item])
                q[item] = new
                continue
        out[m["seq"]] = (item, False, reason, None, None)
    return out


def fatigue_model(admissions, critical_patients, limit=5, window=datetime.timedelta(hours=12),
                  rest=datetime.timedelta(hours=8)):
    """admissions: dicts (admission_id, admission_date, patient_id, doctor_id).
    Returns sorted episodes (doctor_id, start, until, blocked)."""
    by_doc = {}
    for a in admissions:
        by_doc.setdefault(a["doctor_id"], []).append(a)
    episodes = []
    for doc, rows in by_doc.items():
        rows.sort(key=lambda a: (a["admission_date"], a["admission_id"]))
        kept = deque()
        current = None
        for a in rows:
            t = a["admission_date"]
            if current is not None and current[0] <= t < current[1]:
                current[2] += 1
                continue
            if current is not None:
                episodes.append((doc, current[0], current[1], current[2]))
                current = None
            if a["patient_id"] in critical_patients:
                kept.append(t)
                count = sum(1 for k in kept if t - window <= k <= t)
                if count >= limit:
                    current = [t, t + rest, 0]
        if current is not None:
            episodes.append((doc, current[0], current[1], current[2]))
    return sorted(episodes)


SPEC = {
    "critical": {"icu", "emergency", "surgery", "cardiology", "neurology"},
    "high": {"emergency", "surgery", "orthopedics", "cardiology", "neurology"},
    "medium": {"general", "orthopedics", "pediatrics", "ent"},
    "low": {"general", "dermatology", "ent", "pediatrics"},
}
BEDS = {"critical": {"icu"}, "high": {"emergency", "icu"}, "medium": {"general", "emergency"}, "low": {"general"}}


def admit_model(requests, patients, doctors, beds, admissions, fatigue=True):
    """Sequential admission model.  requests: dicts (seq, ts, valid, admission_id,
    patient_id, doctor_id, bed_id); patients: id -> level; doctors: id -> (spec,
    status, until); beds: id -> (type, status); admissions: list of dicts.
    Returns {seq: reason or None}."""
    active_pat = {}
    ids = set()
    crit_times = {}
    for a in admissions:
        ids.add(a["admission_id"])
        if norm(a["status"]) == "active":
            active_pat[a["patient_id"]] = active_pat.get(a["patient_id"], 0) + 1
        if norm(patients.get(a["patient_id"], None)) == "critical" and a["patient_id"] in patients:
            crit_times.setdefault(a["doctor_id"], []).append(a["admission_date"])
    bed_status = {b: v[1] for b, v in beds.items()}
    doc_state = {d: (norm(v[1]) == "fatigued", v[2]) for d, v in doctors.items()}
    out = {}
    for r in sorted(requests, key=lambda r: r["seq"]):
        p, d, b, a, ts = r["patient_id"], r["doctor_id"], r["bed_id"], r["admission_id"], r["ts"]
        level = norm(patients.get(p))
        fat, until = doc_state.get(d, (False, None))
        if fatigue:
            is_fat = fat and (until is None or until > ts)
        else:
            is_fat = norm(doctors[d][1]) == "fatigued" if d in doctors else False
        reason = None
        if not r["valid"]:
            reason = "malformed"
        elif p not in patients:
            reason = "patient_missing"
        elif d not in doctors:
            reason = "doctor_missing"
        elif is_fat:
            reason = "doctor_fatigued"
        elif norm(doctors[d][0]) not in SPEC.get(level, set()):
            reason = "specialization_not_allowed"
        elif active_pat.get(p, 0) > 0:
            reason = "patient_already_active"
        elif b not in beds:
            reason = "bed_missing"
        elif norm(bed_status[b]) != "available":
            reason = "bed_not_available"
        elif norm(beds[b][0]) not in BEDS.get(level, set()):
            reason = "bed_type_not_allowed"
        elif a in ids:
            reason = "duplicate_admission_id"
        out[r["seq"]] = reason
        if reason is None:
            ids.add(a)
            active_pat[p] = active_pat.get(p, 0) + 1
            bed_status[b] = "Occupied"
            doc_state[d] = (False, until)
            if fatigue and level == "critical":
                crit_times.setdefault(d, []).append(ts)
                n = sum(1 for x in crit_times[d] if ts - datetime.timedelta(hours=12) <= x <= ts)
                if n >= 5:
                    doc_state[d] = (True, ts + datetime.timedelta(hours=8))
    return out


def census_model(requests, patients, doctors, beds, admissions):
    """Admits and discharges in seq order; before each request, Fatigued doctors
    whose deadline is at or before its ts become Available.  requests: dicts (seq,
    ts, kind, valid, admission_id, patient_id, doctor_id, bed_id, discharge_date as
    a date or None).  Returns ({seq: reason}, {bed_id: status}, {doctor_id: (status, fatigued_until)})."""
    adm = {a["admission_id"]: dict(a) for a in admissions}
    p_act, d_act, crit = {}, {}, {}
    for a in admissions:
        if norm(a["status"]) == "active":
            p_act[a["patient_id"]] = p_act.get(a["patient_id"], 0) + 1
            d_act[a["doctor_id"]] = d_act.get(a["doctor_id"], 0) + 1
        if a["patient_id"] in patients and norm(patients[a["patient_id"]]) == "critical":
            crit.setdefault(a["doctor_id"], []).append(a["admission_date"])
    bed = {b: v[1] for b, v in beds.items()}
    doc = {d: [v[1], v[2]] for d, v in doctors.items()}
    out = {}
    for r in sorted(requests, key=lambda r: r["seq"]):
        ts = r["ts"]
        for d, st in doc.items():
            if norm(st[0]) == "fatigued" and st[1] is not None and st[1] <= ts:
                doc[d] = ["Available", None]
        if r["kind"] == "admit":
            p, d, b, a = r["patient_id"], r["doctor_id"], r["bed_id"], r["admission_id"]
            level = norm(patients.get(p))
            st = doc.get(d)
            reason = None
            if not r["valid"]:
                reason = "malformed"
            elif p not in patients:
                reason = "patient_missing"
            elif d not in doctors:
                reason = "doctor_missing"
            elif norm(st[0]) == "fatigued" and (st[1] is None or st[1] > ts):
                reason = "doctor_fatigued"
            elif norm(doctors[d][0]) not in SPEC.get(level, set()):
                reason = "specialization_not_allowed"
            elif p_act.get(p, 0) > 0:
                reason = "patient_already_active"
            elif b not in beds:
                reason = "bed_missing"
            elif norm(bed[b]) != "available":
                reason = "bed_not_available"
            elif norm(beds[b][0]) not in BEDS.get(level, set()):
                reason = "bed_type_not_allowed"
            elif a in adm:
                reason = "duplicate_admission_id"
            out[r["seq"]] = reason
            if reason is None:
                adm[a] = {"admission_id": a, "admission_date": ts, "status": "Active", "patient_id": p,
                          "doctor_id": d, "bed_id": b}
                p_act[p] = p_act.get(p, 0) + 1
                d_act[d] = d_act.get(d, 0) + 1
                bed[b] = "Occupied"
                doc[d][0] = "Busy"
                if level == "critical":
                    crit.setdefault(d, []).append(ts)
                    n = sum(1 for x in crit[d] if ts - datetime.timedelta(hours=12) <= x <= ts)
                    if n >= 5:
                        doc[d] = ["Fatigued", ts + datetime.timedelta(hours=8)]
        else:
            a = r["admission_id"]
            reason = None
            if not r["valid"] or r["discharge_date"] is None:
                reason = "malformed"
            elif a not in adm:
                reason = "admission_missing"
            elif norm(adm[a]["status"]) == "discharged":
                reason = "already_discharged"
            elif r["discharge_date"] < adm[a]["admission_date"].date():
                reason = "date_before_admission"
            out[r["seq"]] = reason
            if reason is None:
                row = adm[a]
                was_active = norm(row["status"]) == "active"
                row["status"] = "Discharged"
                if was_active:
                    p_act[row["patient_id"]] -= 1
                    d_act[row["doctor_id"]] -= 1
                bed[row["bed_id"]] = "Available" if row["bed_id"] in bed else None
                if row["doctor_id"] in doc and d_act.get(row["doctor_id"], 0) == 0:
                    doc[row["doctor_id"]][0] = "Available"
    return out, {b: s for b, s in bed.items() if b in beds}, {d: tuple(s) for d, s in doc.items()}
