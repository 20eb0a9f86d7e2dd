"""Identity components and near-duplicate keys against brute force."""

from __future__ import annotations

import os

import pytest

from tests.oracle import duck
from trialbridge.plans import user_import


def _key(v):
    if v is None:
        return None
    k = v.strip().lower()
    return k or None


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_identity_components_match_union_find(spark, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    accounts = duck(base, "SELECT user_name__v, user_email__v FROM user_account")
    persons = duck(base, "SELECT email__clin FROM study_person")
    parent: dict[str, str] = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def add(x):
        parent.setdefault(x, x)

    for u, e in accounts.itertuples(index=False):
        a, b = _key(u), _key(e)
        for k in (a, b):
            if k:
                add(k)
        if a and b:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    for (e,) in persons.itertuples(index=False):
        if _key(e):
            add(_key(e))
    members: dict[str, list[str]] = {}
    for k in parent:
        members.setdefault(find(k), []).append(k)
    want = {k: (min(m), len(m)) for m in members.values() for k in m}
    got = {r.key: (r.component, r.size) for r in user_import.person_identity_components(spark, base).collect()}
    assert got == want


def test_components_of_a_long_chain(spark):
    from trialbridge.operators.directory import connected_components
    # A made-up chain of 200 keys plus a separate pair and a lone node.
    chain = [(f"k{i:03d}", f"k{i + 1:03d}") for i in range(199)] + [("x1", "x2")]
    edges = spark.createDataFrame(chain, "a string, b string")
    nodes = spark.createDataFrame([(n,) for e in chain for n in e] + [("solo",)], "node string")
    got = {r.node: r.label for r in connected_components(spark, nodes, edges).collect()}
    assert all(got[f"k{i:03d}"] == "k000" for i in range(200))
    assert got["x2"] == "x1" and got["solo"] == "solo"


def _one_edit(a: str, b: str) -> bool:
    """Whether one character inserted, deleted or replaced turns ``a`` into ``b``."""
    short, long = sorted((a, b), key=len)
    i = next((i for i, (x, y) in enumerate(zip(short, long)) if x != y), len(short))
    return a != b and len(long) - len(short) <= 1 and short[i + (len(short) == len(long)):] == long[i + 1:]


def test_near_duplicate_keys_match_brute_force_without_a_broadcast(spark, capsys):
    from trialbridge.operators.directory import near_duplicate_user_keys
    # Made-up user names: repeated letters, letter-case variants, accents, symbols beyond 16 bits, swapped neighbours.
    names = ["a", "b", "ab", "ba", "aab", "aaab", "abb", "Aab", "aAB", "abab", "baba", "zoe", "zoë", "Zoë", "zo", "ozë", "x😀", "x😁", "x",
             "mei.gauth1", "mei.gauth12", "mei.gauth21", "mei.gauth112", "MEI.gauth12", "ei.gauth12", "nobody.near", ""]
    systems = {n: {"CDMS", "CTMS"} if i % 3 == 0 else {"CDMS"} if i % 3 == 1 else {"CTMS"} for i, n in enumerate(names)}
    found = near_duplicate_user_keys(spark.createDataFrame([(s, n) for n in names for s in systems[n]], "system string, user_key string"))
    want = {(a, b, int(a.lower() != b.lower()), bool(systems[a] & systems[b])) for a in names for b in names
            if "" < a < b and (a.lower() == b.lower() or _one_edit(a.lower(), b.lower()))}
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(want) and {*rows} == want
    # A broadcast side, here as large as the directory, would pass through the driver.
    found.explain()
    assert "Broadcast" not in capsys.readouterr().out
