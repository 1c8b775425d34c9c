"""Streaming jobs equal their batch definitions under any batching, arrival order, retried
deliveries and a stop and restart."""

from __future__ import annotations

import tempfile
from pathlib import Path

import pyarrow.parquet as pq

from lodestone.plans.accounts import subscription_tiers
from lodestone.sources.tables import scan_table
from lodestone.streaming import raise_dilution, subscriptions
from tests.conftest import make


def _split(source: Path, out: Path, parts: int, seed: int) -> list[Path]:
    """Writes the table's rows as `parts` files in shuffled order, some rows twice."""
    table = pq.read_table(source).to_pandas()
    shuffled = table.sample(frac=1.0, random_state=seed)
    again = table.sample(frac=0.05, random_state=seed + 1)
    rows = shuffled._append(again) if hasattr(shuffled, "_append") else shuffled
    files = []
    n = len(rows)
    for i in range(parts):
        chunk = rows.iloc[i * n // parts:(i + 1) * n // parts]
        path = out / f"part-{i:03d}.parquet"
        chunk.to_parquet(path, index=False)
        files.append(path)
    return files


def test_tier_stream_equals_batch_across_restart(spark, sf001):
    work = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    landing = work / "events"
    staging = work / "staging"
    landing.mkdir()
    staging.mkdir()
    files = _split(Path(sf001) / "billing_events.parquet", staging, 6, seed=3)
    signups = scan_table(spark, sf001, "signups")
    customers = scan_table(spark, sf001, "billing_customers")
    table, checkpoint = str(work / "table"), str(work / "checkpoint")

    for f in files[:3]:
        f.rename(landing / f.name)
    q = subscriptions.start_tier_stream(spark, str(landing), signups, customers, table, checkpoint,
                                        max_files_per_trigger=1)
    q.awaitTermination()
    for f in files[3:]:
        f.rename(landing / f.name)
    q = subscriptions.start_tier_stream(spark, str(landing), signups, customers, table, checkpoint,
                                        max_files_per_trigger=2, compact_every=2)
    q.awaitTermination()

    streamed = subscriptions.account_tiers(spark, table, signups)
    batch = subscription_tiers(signups, scan_table(spark, sf001, "billing_events"), customers)
    assert sorted(streamed.collect()) == sorted(batch.collect())


def test_tier_stream_restart_without_new_events_changes_nothing(spark, sf0001):
    work = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    landing = work / "events"
    landing.mkdir()
    _split(Path(sf0001) / "billing_events.parquet", landing, 3, seed=5)
    signups = scan_table(spark, sf0001, "signups")
    customers = scan_table(spark, sf0001, "billing_customers")
    table, checkpoint = str(work / "table"), str(work / "checkpoint")
    subscriptions.start_tier_stream(spark, str(landing), signups, customers, table, checkpoint).awaitTermination()
    first = sorted(subscriptions.account_tiers(spark, table, signups).collect())
    subscriptions.start_tier_stream(spark, str(landing), signups, customers, table, checkpoint).awaitTermination()
    assert sorted(subscriptions.account_tiers(spark, table, signups).collect()) == first


def _dilution(raises, snapshots):
    """{(raise, snapshot): percentage} by plain Python."""
    out = {}
    for r in raises:
        for s in snapshots:
            if r.date and r.asx_code == s.asx_code and 1 <= (s.changed.date() - r.date).days <= 7:
                known = r.amount is not None and s.market_cap and r.amount == r.amount and s.market_cap == s.market_cap
                out[r.id, s.id] = r.amount / s.market_cap * 100 if known else None
    return out


def test_dilution_stream_equals_batch_across_restart(spark, sf001):
    work = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    folders = {}
    for i, table in enumerate(("capital_raises", "market_data")):
        folders[table] = (work / f"{table}-staging", work / table)
        for folder in folders[table]:
            folder.mkdir()
        if table == "capital_raises":  # raises aren't delivered twice
            source = pq.read_table(Path(sf001) / f"{table}.parquet")
            for part in range(4):
                rows = source.take(list(range(part, source.num_rows, 4)))
                pq.write_table(rows, folders[table][0] / f"part-{part}.parquet")
        else:
            _split(Path(sf001) / f"{table}.parquet", folders[table][0], 4, seed=i)
    table, checkpoint = str(work / "table"), str(work / "checkpoint")
    landing = [str(folders[t][1]) for t in folders]
    # The number of files of each table that arrive before each of four starts of the stream.
    for arrivals in ({"market_data": 2}, {"capital_raises": 2}, {"capital_raises": 1, "market_data": 1}, {"capital_raises": 1, "market_data": 1}):
        for name, files in arrivals.items():
            staging, arrived = folders[name]
            for part in sorted(staging.iterdir())[:files]:
                part.rename(arrived / part.name)
        raise_dilution.start_dilution_stream(spark, *landing, table, checkpoint, max_files_per_trigger=1).awaitTermination()

    raises = scan_table(spark, sf001, "capital_raises")
    snapshots = scan_table(spark, sf001, "market_data")
    want = _dilution(raises.collect(), snapshots.collect())
    got = raise_dilution.dilution_pairs(spark, table).collect()
    assert len(got) == len(want) > 0
    assert {(r.raise_id, r.snapshot_id): r.raised_pct for r in got} == want
    assert sorted(raise_dilution.raise_dilution(raises, snapshots).collect()) == sorted(got)


def test_bounded_lateness_keeps_timely_pairs(spark):
    work = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    table, checkpoint = str(work / "table"), str(work / "checkpoint")
    landing = [str(work / t) for t in ("raises", "snapshots")]
    for month in range(1, 5):  # made-up rows, in the order of their dates
        make(spark, "capital_raises", [dict(id=month, asx_code="AAA", date=f"2024-0{month}-10", amount=5.0)]).write.mode("append").parquet(landing[0])
        make(spark, "market_data", [dict(id=month, asx_code="AAA", changed=f"2024-0{month}-12", market_cap=50.0)]).write.mode("append").parquet(landing[1])
        raise_dilution.start_dilution_stream(spark, *landing, table, checkpoint, lateness="20 days").awaitTermination()
    assert sorted((r.raise_id, r.snapshot_id, r.raised_pct) for r in raise_dilution.dilution_pairs(spark, table).collect()) == [(m, m, 10.0) for m in range(1, 5)]
