"""The reports' shared visit filter and its named date presets.

A :class:`VisitFilter` turns its non-empty parameters into conditions that all must hold.
Date bounds become a range on the integer ``visit_date_id`` (pushed down to the Parquet
scan); conditions on dimension attributes are evaluated on the small dimension table first
and applied to the facts as a semi join on the key, so the fact table is never widened.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.dates import date_from_key, parse_filter_date, to_key


def _text(value) -> str | None:
    if value is None:
        return None
    text = str(value).strip()
    return text or None


def _same(col_name: str, value: str):
    """Equality ignoring case."""
    return F.lower(F.col(col_name)) == F.lit(value.lower())


@dataclass(frozen=True)
class VisitFilter:
    start_date: str | None = None
    end_date: str | None = None
    state: str | None = None
    patient_state: str | None = None
    hospital_state: str | None = None
    disease: str | None = None
    specialization: str | None = None
    hospital_id: int | None = None
    visit_type: str | None = None
    strict: bool = False

    def bounds(self) -> tuple[_dt.date | None, _dt.date | None]:
        lo = parse_filter_date(self.start_date)
        hi = parse_filter_date(self.end_date)
        if self.strict:
            for raw, parsed in ((self.start_date, lo), (self.end_date, hi)):
                if _text(raw) and parsed is None:
                    raise ValueError(f"unparseable date: {raw}")
        return lo, hi

    def is_empty(self) -> bool:
        lo, hi = self.bounds()
        return (lo is None and hi is None and not any(_text(v) for v in (
            self.state, self.patient_state, self.hospital_state, self.disease,
            self.specialization, self.visit_type)) and self.hospital_id in (None, ""))

    def apply(self, visits: DataFrame, wh) -> DataFrame:
        """Keep the visits meeting every given condition.

        ``state`` and ``hospital_state`` both mean the state of the visit's own hospital;
        ``patient_state`` the patient's. Text compares equal ignoring case. A condition on a
        dimension row that is missing fails.
        """
        out = visits
        lo, hi = self.bounds()
        if lo is not None or hi is not None:
            # A bound also requires a real date, as a calendar join would.
            out = out.where(date_from_key(F.col("visit_date_id")).isNotNull())
            if lo is not None:
                out = out.where(F.col("visit_date_id") >= F.lit(to_key(lo)))
            if hi is not None:
                out = out.where(F.col("visit_date_id") <= F.lit(to_key(hi)))
        if self.hospital_id not in (None, ""):
            out = out.where(F.col("hospital_id") == F.lit(int(self.hospital_id)))
        vt = _text(self.visit_type)
        if vt:
            out = out.where(_same("visit_type", vt))

        hospital_conds = [_same("state", s) for s in (_text(self.state), _text(self.hospital_state)) if s]
        if hospital_conds:
            keys = wh.hospitals.where(_all(hospital_conds)).select("hospital_id")
            out = out.join(keys, "hospital_id", "left_semi")
        ps = _text(self.patient_state)
        if ps:
            keys = wh.patients.where(_same("state", ps)).select("patient_id")
            out = out.join(keys, "patient_id", "left_semi")
        ds = _text(self.disease)
        if ds:
            keys = wh.diseases.where(_same("disease_name", ds)).select("disease_id")
            out = out.join(keys, "disease_id", "left_semi")
        sp = _text(self.specialization)
        if sp:
            keys = wh.doctors.where(_same("specialization", sp)).select("doctor_id")
            out = out.join(keys, "doctor_id", "left_semi")
        return out

    @classmethod
    def preset(cls, name: str, today: _dt.date, **others) -> "VisitFilter":
        """A filter bounded by a named date preset relative to ``today``."""
        lo, hi = preset_range(name, today)
        fmt = "%Y-%m-%d"
        return cls(start_date=lo.strftime(fmt) if lo else None,
                   end_date=hi.strftime(fmt) if hi else None, **others)

    def with_(self, **changes) -> "VisitFilter":
        return replace(self, **changes)


def _all(conds):
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


# Named date presets, in display order.
PRESETS = ["today", "last_7_days", "last_30_days", "last_90_days", "this_month",
           "last_month", "this_year", "all_time"]


def preset_range(name: str, today: _dt.date) -> tuple[_dt.date | None, _dt.date | None]:
    """Inclusive (start, end) of a preset; (None, None) for all time."""
    one = _dt.timedelta(days=1)
    if name == "today":
        return today, today
    if name == "last_7_days":
        return today - 6 * one, today
    if name == "last_30_days":
        return today - 29 * one, today
    if name == "last_90_days":
        return today - 89 * one, today
    if name == "this_month":
        return today.replace(day=1), today
    if name == "last_month":
        last = today.replace(day=1) - one
        return last.replace(day=1), last
    if name == "this_year":
        return today.replace(month=1, day=1), today
    if name == "all_time":
        return None, None
    raise ValueError(f"unknown date preset: {name}")
