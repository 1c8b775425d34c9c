"""Sign-ups registered in batches get the decisions of one run over all of them."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.errors import AnalysisException

from lodestone.operators.admission import admit
from lodestone.plans import accounts
from lodestone.session import fresh_output_dir
from tests.conftest import make


def one_at_a_time(requests):
    """{id: (reason, id of the account in the way)}, requests taken in order."""
    emails, users, out = {}, {}, {}
    for i, email, user in requests:
        if not email or not user:
            out[i] = ("required", None)
        elif email in emails:
            out[i] = ("email_taken", emails[email])
        elif user in users:
            out[i] = ("username_taken", users[user])
        else:
            emails[email] = users[user] = i
            out[i] = (None, None)
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_monthly_batches_equal_one_at_a_time(spark, seed):
    rnd = random.Random(seed)
    # Made-up requests that reuse emails and usernames within and across months; ids and months disagree.
    rows = [(i, rnd.choice([*(f"{c}@x.io" for c in "abcdefgh"), "", None, "A@x.io"]), rnd.choice([*"mnopqrstuvw", ""]),
             dt.datetime(2024, rnd.choice([1, 2, 2, 5]), rnd.randint(1, 28), 23, 59)) for i in range(1, 121)]
    rows += [(200, "late@x.io", "late", dt.datetime(2024, 1, 31, 23, 59, 59, 999999)), (201, "late@x.io", "z", dt.datetime(2024, 2, 1))]
    want = one_at_a_time([r[:3] for r in sorted(rows, key=lambda r: (r[3].month, r[0]))])
    rnd.shuffle(rows)
    signups = make(spark, "signups", [dict(id=i, email=e, username=u, submitted_at=t, commodities=[]) for i, e, u, t in rows])
    store = fresh_output_dir(spark, "test-store")
    got = accounts.register_signup_batches(signups, store).collect()
    assert {r.id: (r.reason, r.taken_by) for r in got} == want and len(got) == len(rows)
    assert all(r.accepted == (r.reason is None) for r in got)
    assert {r.id: r.batch for r in got} == {i: t.date().replace(day=1) for i, _, _, t in rows}
    held = accounts.stored_accounts(spark, store).collect()
    assert {r.id for r in held} == {i for i, (reason, _) in want.items() if reason is None}
    with pytest.raises(AnalysisException):
        accounts.register_batch(signups, store, "2024-02-01")


def test_each_round_settles_the_head_of_every_chain(spark):
    # A made-up chain in which each request hinges on the one before, and rows that no one contests.
    chain = [(i, f"e{(i + 1) // 2}", f"u{i // 2}") for i in range(12)]
    rows = chain + [(100 + i, f"free{i}", f"free{i}") for i in range(20)]
    got = admit(spark.createDataFrame(rows, "id long, email string, username string")).collect()
    assert {r.id: (r.reason, r.taken_by) for r in got} == one_at_a_time(rows)
