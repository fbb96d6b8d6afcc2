"""A plain model of the service: requests and stock movements applied one at a time to dicts of rows."""

from __future__ import annotations

import datetime
import unicodedata

from tests.models import BEDS, SPEC, norm

HOUR = datetime.timedelta(hours=1)


def spelled(text, domain):
    return next((x for x in domain if norm(text) == x.lower()), None)


def folded(name):
    return "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.combining(c)).casefold()


class Service:
    """`tables`: name -> list of row dicts.  `rows` holds them by key and changes with every call.

    `expires`: whether rests that are over end before every request, whichever doctor it names.
    """

    def __init__(self, tables, expires=True):
        self.expires = expires
        keys = {"resource_catalog": "resource_id"}
        self.rows = {name: {r[keys.get(name, f"{name}_id")]: dict(r) for r in rows} for name, rows in tables.items()}

    def _stays(self, key, value):
        return sum(norm(a["status"]) == "active" and a[key] == value for a in self.rows["admission"].values())

    @staticmethod
    def _tired(doctor, ts):
        until = doctor["fatigued_until"]
        return norm(doctor["availability_status"]) == "fatigued" and (until is None or until > ts)

    def apply(self, r):
        """The reason for refusing request or movement `r`, or None."""
        if r["kind"] == "stock_movement":
            return self.stock_movement(r)
        for d in self.rows["doctor"].values() if self.expires else ():
            if norm(d["availability_status"]) == "fatigued" and d["fatigued_until"] and d["fatigued_until"] <= r["ts"]:
                d.update(availability_status="Available", fatigued_until=None)
        if r["kind"] == "unknown":
            return "unknown_route"
        return getattr(self, r["kind"])(r) if r["valid"] else "malformed"

    def register_patient(self, r):
        if r["patient_id"] in self.rows["patient"]:
            return "duplicate_id"
        if not 0 <= r["age"] <= 120:
            return "bad_age"
        gender = spelled(r["gender"], ["Male", "Female", "Other"])
        if not gender:
            return "bad_gender"
        self.rows["patient"][r["patient_id"]] = {
            "patient_id": r["patient_id"], "name": r["name"], "age": r["age"], "gender": gender,
            "emergency_level": r["emergency_level"]}

    def admit(self, r):
        rows, patient = self.rows, self.rows["patient"].get(r["patient_id"])
        doctor, bed = rows["doctor"].get(r["doctor_id"]), rows["bed"].get(r["bed_id"])
        if not patient:
            return "patient_missing"
        if not doctor:
            return "doctor_missing"
        if self._tired(doctor, r["ts"]):
            return "doctor_fatigued"
        level = norm(patient["emergency_level"])
        if norm(doctor["specialization"]) not in SPEC.get(level, ()):
            return "specialization_not_allowed"
        if self._stays("patient_id", r["patient_id"]):
            return "patient_already_active"
        if not bed:
            return "bed_missing"
        if norm(bed["status"]) != "available":
            return "bed_not_available"
        if norm(bed["bed_type"]) not in BEDS.get(level, ()):
            return "bed_type_not_allowed"
        if r["admission_id"] in rows["admission"]:
            return "duplicate_admission_id"
        rows["admission"][r["admission_id"]] = {
            "admission_id": r["admission_id"], "admission_date": r["ts"], "discharge_date": None, "status": "Active",
            "patient_id": r["patient_id"], "doctor_id": r["doctor_id"], "bed_id": r["bed_id"]}
        bed["status"], doctor["availability_status"] = "Occupied", "Busy"
        recent = [a for a in rows["admission"].values() if a["doctor_id"] == r["doctor_id"]
                  and norm(rows["patient"].get(a["patient_id"], {}).get("emergency_level")) == "critical"
                  and r["ts"] - 12 * HOUR <= a["admission_date"] <= r["ts"]]
        if level == "critical" and len(recent) >= 5:
            doctor.update(availability_status="Fatigued", fatigued_until=r["ts"] + 8 * HOUR)

    def discharge(self, r):
        try:
            day = datetime.date.fromisoformat(r["discharge_date"])
        except ValueError:
            return "malformed"
        row = self.rows["admission"].get(r["target_id"])
        if not row:
            return "admission_missing"
        if norm(row["status"]) == "discharged":
            return "already_discharged"
        if day < row["admission_date"].date():
            return "date_before_admission"
        row.update(status="Discharged", discharge_date=day)
        if row["bed_id"] in self.rows["bed"]:
            self.rows["bed"][row["bed_id"]]["status"] = "Available"
        if row["doctor_id"] in self.rows["doctor"] and not self._stays("doctor_id", row["doctor_id"]):
            self.rows["doctor"][row["doctor_id"]]["availability_status"] = "Available"

    def doctor_status(self, r):
        status = spelled(r["availability_status"], ["Available", "Busy", "On Leave", "Fatigued"])
        doctor = self.rows["doctor"].get(r["target_id"])
        if not status:
            return "bad_status"
        if not doctor:
            return "doctor_missing"
        if self._tired(doctor, r["ts"]) and status != "Fatigued":
            return "doctor_fatigued"
        doctor.update(availability_status=status, fatigued_until=r["ts"] + 8 * HOUR if status == "Fatigued" else None)

    def bed_status(self, r):
        status = spelled(r["status"], ["Available", "Occupied", "Maintenance"])
        if not status:
            return "bad_status"
        if r["target_id"] not in self.rows["bed"]:
            return "bed_missing"
        self.rows["bed"][r["target_id"]]["status"] = status

    def add_bed(self, r):
        kind = spelled(r["bed_type"], ["General", "ICU", "Private", "Semi-Private"])
        if not kind:
            return "bad_bed_type"
        if r["bed_id"] in self.rows["bed"]:
            return "duplicate_id"
        if r["ward_id"] not in self.rows["ward"]:
            return "ward_missing"
        self.rows["bed"][r["bed_id"]] = {
            "bed_id": r["bed_id"], "bed_type": kind, "status": "Available", "ward_id": r["ward_id"]}

    def remove_bed(self, r):
        bed = self.rows["bed"].get(r["target_id"])
        if not bed:
            return "bed_missing"
        if norm(bed["status"]) == "occupied":
            return "bed_occupied"
        if any(a["bed_id"] == r["target_id"] for a in self.rows["admission"].values()):
            return "bed_referenced"
        del self.rows["bed"][r["target_id"]]

    def register_inventory(self, r):
        catalog, stock = self.rows["resource_catalog"], self.rows["inventory"]
        same = [i for i, x in catalog.items() if folded(x["resource_name"]) == folded(r["resource_name"])]
        resource = min(same, default=max(catalog, default=0) + 1)
        catalog.setdefault(resource, {"resource_id": resource, "resource_name": r["resource_name"]})
        if any((x["hospital_id"], x["resource_id"]) == (r["hospital_id"], resource) for x in stock.values()):
            return "already_tracked"
        if r["hospital_id"] not in self.rows["hospital"]:
            return "hospital_missing"
        if r["quantity"] < 0 or r["threshold_level"] < 0:
            return "bad_amount"
        new = max(stock, default=0) + 1
        stock[new] = {"inventory_id": new, "resource_id": resource,
                      **{k: r[k] for k in ("quantity", "threshold_level", "hospital_id")}}

    def mark_read(self, r):
        if r["target_id"] not in self.rows["notification"]:
            return "notification_missing"
        self.rows["notification"][r["target_id"]]["is_read"] = True

    def stock_movement(self, r):
        action, amount, item = r["action"], r["amount"], self.rows["inventory"].get(r["inventory_id"])
        if None in (r["inventory_id"], action, amount):
            return "malformed"
        doctor = (r["role"] or "admin").lower() == "doctor"
        if (action == "use" and not doctor) or (action == "add" and doctor):
            return "forbidden"
        if not item:
            return "item_missing"
        old = item["quantity"]
        if action == "use" and old < amount:
            return "insufficient_stock"
        if action not in ("use", "add"):
            return "bad_action"
        new = old - amount if action == "use" else old + amount
        if new < 0:
            return "negative_result"
        if new > 2**31 - 1:
            return "quantity_overflow"
        item["quantity"] = new
        resource = self.rows["resource_catalog"].get(item["resource_id"])
        if new <= item["threshold_level"] < old and resource:
            i = max(self.rows["notification"], default=0) + 1
            self.rows["notification"][i] = {
                "notification_id": i, "type": "Critical", "is_read": False, "created_at": r["ts"],
                "message": f'Low Stock Alert: "{resource["resource_name"]}" is at {new} (Threshold: {item["threshold_level"]})'}
