"""Traveller clusters equal the connected components found by a plain union-find."""

from tarmac import catalog
from tarmac.plans.warehouse import Warehouse


def brute_force_clusters(rows):
    parent = {r.id: r.id for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    first_by_key = {}
    for r in rows:
        keys = []
        if r.passenger_passport_number is not None and r.last_name is not None and r.date_of_birth is not None:
            keys.append(("doc", r.passenger_passport_number.upper(), r.last_name.upper(), r.date_of_birth))
        if r.loyalty_number is not None:
            keys.append(("loyalty", r.loyalty_number))
        for k in keys:
            if k in first_by_key:
                union(first_by_key[k], r.id)
            else:
                first_by_key[k] = r.id
    members = {}
    for r in rows:
        members.setdefault(find(r.id), []).append(r.id)
    out = {}
    for ids in members.values():
        for i in ids:
            out[i] = (min(ids), len(ids))
    return out


def _check(spark, folder):
    rows = Warehouse.open(spark, folder).passengers.collect()
    want = brute_force_clusters(rows)
    got = {r.id: (r.cluster_id, r.cluster_size) for r in catalog.traveler_identity_clusters(spark, folder).collect()}
    assert got == want


def test_clusters_on_sample(spark, sf001):
    _check(spark, sf001)


def test_clusters_on_odd_rows(spark, odd_dir):
    _check(spark, odd_dir)
