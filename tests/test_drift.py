import numpy as np
import pandas as pd
import pytest

from claimlens.operators.drift import CODED, MEASURED
from claimlens.plans import catalog
from claimlens.sources.tables import Tables


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_drift_matches_a_plain_computation(spark, request, folder):
    base = request.getfixturevalue(folder)
    t = Tables(spark, base)
    reports, training = t.reports.toPandas(), t.training_claims.toPandas()
    quarter = pd.to_datetime(reports.submission_date).dt.to_period("Q").dt.start_time.dt.date
    expected = {}
    for f in MEASURED + CODED:
        a, b = reports[f], training[f]
        unseen = ~a.isin(b.dropna()) & ~(a.isna() & b.isna().any())
        if f in MEASURED:
            a, b = a.astype(float), b.astype(float)
            ordered = np.sort(b)
            edges = np.unique([ordered[-(-k * len(b) // 10) - 1] for k in range(1, 10)])
            unseen = (a < b.min()) | (a > b.max())
            a, b = (pd.Series(np.searchsorted(edges, v, side="left"), index=v.index) for v in (a, b))
        a, b = a.astype(object).where(a.notna(), "none"), b.astype(object).where(b.notna(), "none")
        a, b = a.map(lambda v: str(int(v)) if v != "none" else v), b.map(lambda v: str(int(v)) if v != "none" else v)
        for day, own in a.groupby(quarter):
            p, q = own.value_counts(normalize=True), b.value_counts(normalize=True)
            bins = p.index.union(q.index)
            p, q = p.reindex(bins, fill_value=0).clip(lower=1e-4), q.reindex(bins, fill_value=0).clip(lower=1e-4)
            expected[day, f] = (len(own), pytest.approx(((p - q) * np.log(p / q)).sum()), pytest.approx(unseen[own.index].mean()))
    got = {(r.quarter, r.feature): (r.claims, r.psi, r.unseen_share) for r in catalog.feature_drift(spark, base).collect()}
    assert got == expected
