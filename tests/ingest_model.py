"""A row-at-a-time model of upload resolution, used to check the set-based implementation."""

from __future__ import annotations

import re

_EDGE = re.compile(r"^\s+|\s+$")


def strip(v):
    return "" if v is None else _EDGE.sub("", v)


def key(v):
    s = strip(v).lower()
    return s or None


def resolve_in_order(rows, patients, hospitals, doctors, diseases):
    """rows: valid upload rows (dicts) already sorted in upload order.

    Returns {(source_file, line_no, copy): (patient_id, p_created, hospital_id, h_created,
    doctor_id, d_created, disease_id, s_created)}.
    """
    by_phone, by_email = {}, {}
    for p in patients:
        for m, k in ((by_phone, key(p["phone"])), (by_email, key(p["email"]))):
            if k is not None:
                m[k] = min(m.get(k, p["patient_id"]), p["patient_id"])
    next_patient = max([p["patient_id"] for p in patients] or [0]) + 1

    hosp = {}
    for h in hospitals:
        k = (key(h["hospital_name"]) or "", key(h["state"]) or "")
        hosp[k] = min(hosp.get(k, h["hospital_id"]), h["hospital_id"])
    next_hosp = max([h["hospital_id"] for h in hospitals] or [0]) + 1

    docs = {}
    for d in doctors:
        k = (key(d["doctor_name"]) or "", d["hospital_id"])
        if k[1] is not None:
            docs[k] = min(docs.get(k, d["doctor_id"]), d["doctor_id"])
    next_doc = max([d["doctor_id"] for d in doctors] or [0]) + 1

    dis = {}
    for d in diseases:
        k = key(d["disease_name"])
        if k is not None:
            dis[k] = min(dis.get(k, d["disease_id"]), d["disease_id"])
    next_dis = max([d["disease_id"] for d in diseases] or [0]) + 1

    out = {}
    for r in rows:
        hk = (key(r["hospital_name"]) or "", key(r["hospital_state"]) or key(r["state"]) or "")
        if hk in hosp:
            hid, hc = hosp[hk], False
        else:
            hid, hc = next_hosp, True
            hosp[hk] = hid
            next_hosp += 1
        dk = (key(r["doctor_name"]) or "", hid)
        if dk in docs:
            did, dc = docs[dk], False
        else:
            did, dc = next_doc, True
            docs[dk] = did
            next_doc += 1
        sk = key(r["disease_name"])
        if sk is None:
            sid, sc = None, False
        elif sk in dis:
            sid, sc = dis[sk], False
        else:
            sid, sc = next_dis, True
            dis[sk] = sid
            next_dis += 1
        ph, em = key(r["phone"]), key(r["email"])
        cands = [x for x in (by_phone.get(ph) if ph else None, by_email.get(em) if em else None) if x is not None]
        if cands:
            pid, pc = min(cands), False
        else:
            pid, pc = next_patient, True
            next_patient += 1
            if ph:
                by_phone.setdefault(ph, pid)
            if em:
                by_email.setdefault(em, pid)
        out[(r["source_file"], r["line_no"], r["copy"])] = (pid, pc, hid, hc, did, dc, sid, sc)
    return out
