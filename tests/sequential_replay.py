"""A plain-Python replay of the lifecycle rules, one claim and one action at a time,
to check the distributed replay against."""

from __future__ import annotations

import pandas as pd

ROLE = {"approve": "Manager", "reject": "Manager", "edit": "Manager", "delete": "Manager",
        "reimburse": "Finance Officer", "resubmit": "Employee"}
FROM = {"approve": "pending", "reject": "pending", "edit": "pending", "reimburse": "approved",
        "resubmit": "rejected"}
TO = {"approve": "approved", "reject": "rejected", "edit": "pending", "delete": "removed",
      "reimburse": "reimbursed", "resubmit": "pending"}


def state_of(status):
    if status in ("Pending Manager Review", "Pending", "Pending Review"):
        return "pending"
    if status in ("Approved by Manager", "Approved"):
        return "approved"
    if status in ("Rejected by Manager", "Rejected"):
        return "rejected"
    if status == "Reimbursed":
        return "reimbursed"
    return "other"


def blank(v) -> bool:
    return v is None or (isinstance(v, float) and pd.isna(v)) or str(v).strip() == ""


def replay(reports: pd.DataFrame, actions: pd.DataFrame, patches: pd.DataFrame) -> dict[int, tuple]:
    claims = {int(r.report_id): (state_of(r.status), None if pd.isna(r.submitted_by) else int(r.submitted_by))
              for r in reports.itertuples()}
    blank_title = {}
    for p in patches.drop_duplicates("action_id").itertuples():
        cols = list(p.set_columns) if p.set_columns is not None else []
        blank_title[int(p.action_id)] = "title" in cols and blank(p.title)
    acts = actions.drop_duplicates("action_id").sort_values(["ts", "action_id"])
    out = {}
    for rid, g in acts.groupby("report_id", sort=False):
        known = int(rid) in claims
        s, owner = claims.get(int(rid), (None, None))
        for a in g.itertuples():
            act = a.action
            if not known or s == "removed":
                out[int(a.action_id)] = (False, "unknown_claim", None)
                continue
            refusal = None
            if a.actor_role != ROLE.get(act):
                refusal = "wrong_role"
            elif act != "delete" and s != FROM[act]:
                refusal = "wrong_state"
            elif act == "resubmit" and (owner is None or int(a.actor_id) != owner):
                refusal = "not_owner"
            elif act in ("approve", "reject", "reimburse") and blank(a.actor_name):
                refusal = "missing_actor"
            elif act == "reject" and blank(a.reason):
                refusal = "missing_reason"
            elif act == "edit" and blank_title.get(int(a.action_id), False):
                refusal = "blank_title"
            if refusal is None:
                s = TO[act]
            out[int(a.action_id)] = (refusal is None, refusal, s)
    return out


STATUS = {"approve": "Approved by Manager", "reject": "Rejected by Manager", "reimburse": "Reimbursed",
          "resubmit": "Pending Manager Review"}


def apply_log(reports: pd.DataFrame, actions: pd.DataFrame, patches: pd.DataFrame) -> dict[int, dict]:
    """Lifecycle columns of every claim left after the accepted actions, applied one by one."""
    decisions = replay(reports, actions, patches)
    claims = {int(r.report_id): {"status": r.status, "manager_name": r.manager_name,
                                 "decision_date": r.decision_date, "rejection_reason": r.rejection_reason,
                                 "reimbursed_by": r.reimbursed_by, "reimbursed_date": r.reimbursed_date}
              for r in reports.itertuples()}
    acts = actions.drop_duplicates("action_id").sort_values(["ts", "action_id"])
    for a in acts.itertuples():
        ok, _, _ = decisions[int(a.action_id)]
        if not ok:
            continue
        c = claims[int(a.report_id)]
        day = pd.Timestamp(a.ts).tz_localize(None).date() if pd.Timestamp(a.ts).tzinfo else pd.Timestamp(a.ts).date()
        name = None if a.actor_name is None else str(a.actor_name).strip()
        if a.action == "delete":
            claims.pop(int(a.report_id))
            continue
        if a.action in STATUS:
            c["status"] = STATUS[a.action]
        if a.action in ("approve", "reject"):
            c["manager_name"], c["decision_date"] = name, day
        if a.action == "reject":
            c["rejection_reason"] = a.reason
        if a.action == "resubmit":
            c["manager_name"] = c["decision_date"] = c["rejection_reason"] = None
        if a.action == "reimburse":
            c["reimbursed_by"], c["reimbursed_date"] = name, day
    return claims
