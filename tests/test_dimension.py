"""Dimension seeding, insert-if-absent loads, versions and as-of enrichment."""

from __future__ import annotations

import pandas as pd

from roadpulse.operators import dimension as dm
from roadpulse.sources.tables import read_table
from tests.conftest import assert_same_rows


def test_plates_brands_and_drivers(spark):
    ids = spark.createDataFrame([(0,), (27,), (100,), (149,), (1234567,)], "vehicle_id long")
    got = {r.vehicle_id: r for r in dm.derive(ids).collect()}
    assert [got[i].license_plate for i in (0, 27, 100, 149)] == ["AA000000A", "BB000027C", "WD000100K", "TF000149O"]
    assert got[1234567].license_plate.endswith("123456" + got[1234567].license_plate[-1])
    assert [dm.DEFAULT_BRANDS.index(got[i].vehicle_brand) + 1 for i in (0, 27, 100, 149)] == [1, 3, 1, 5]
    assert [dm.DEFAULT_DRIVERS.index(got[i].driver_name) + 1 for i in (0, 27, 100, 149)] == [1, 28, 1, 50]


def test_insert_absent_keeps_existing_rows_and_is_idempotent(spark):
    existing = spark.createDataFrame([(1, "Volvo", "Ana", "P1")], dm.DIMENSION_COLUMNS)
    incoming = spark.createDataFrame([(1, "MAN", "Other", "P9"), (2, "MAN", "Bo", "P2")], dm.DIMENSION_COLUMNS)
    once = dm.insert_absent(existing, incoming, "inserted")
    assert sorted(once.collect()) == sorted([(1, "Volvo", "Ana", "P1", "existing"), (2, "MAN", "Bo", "P2", "inserted")])
    twice = dm.insert_absent(once.drop("origin"), incoming, "inserted")
    assert sorted((r.vehicle_id, r.driver_name) for r in twice.collect()) == [(1, "Ana"), (2, "Bo")]


def brute_versions(dim: pd.DataFrame, upd: pd.DataFrame) -> pd.DataFrame:
    cols = ["vehicle_brand", "driver_name", "license_plate"]
    rows = []
    upd = upd.drop_duplicates()

    def key(r):
        return tuple((r[c] is not None, (r[c] or "").encode()) for c in cols)

    for vid in sorted(set(dim.vehicle_id) | set(upd.vehicle_id)):
        versions = [(None, *dim[dim.vehicle_id == vid][cols].iloc[0], "table")] if vid in set(dim.vehicle_id) else []
        u = upd[upd.vehicle_id == vid]
        for at, g in sorted(u.groupby("updated_at"), key=lambda x: x[0]):
            best = min((r for _, r in g.iterrows()), key=key)
            versions.append((at, *[best[c] for c in cols], "update"))
        for i, v in enumerate(versions):
            nxt = versions[i + 1][0] if i + 1 < len(versions) else None
            rows.append((vid, i + 1, v[0], nxt, *v[1:]))
    return pd.DataFrame(rows, columns=["vehicle_id", "version", "valid_from", "valid_to", *cols, "source"])


def test_versions_match_brute_force(spark, sf001, odd):
    for folder in (sf001, odd):
        dim, upd = read_table(spark, folder, "vehicle_description"), read_table(spark, folder, "description_updates")
        got = dm.versions(dim, upd).toPandas()
        upd_pd = upd.toPandas()
        upd_pd = upd_pd.astype(object).where(upd_pd.notna(), None)
        expected = brute_versions(dim.toPandas(), upd_pd)
        assert_same_rows(got, expected)


def test_as_of_enrichment_picks_the_version_in_force(spark, sf001):
    dim, upd = read_table(spark, sf001, "vehicle_description"), read_table(spark, sf001, "description_updates")
    versions = dm.versions(dim, upd)
    alerts = spark.createDataFrame(
        [(int(r.vehicle_id), "ENGINE_OVERHEAT", 220, int(r.ts), i) for i, r in
         enumerate(read_table(spark, sf001, "vehicle_info").select("vehicle_id", "ts").collect())],
        "vehicle_id long, alert_type string, alert_value int, ts long, source_seq long")
    got = dm.enrich_as_of(alerts, versions).toPandas().set_index("source_seq")
    v = versions.toPandas()
    for seq, row in got.sample(300, random_state=1).iterrows():
        t = pd.Timestamp(row.ts, unit="ms")
        cand = v[(v.vehicle_id == row.vehicle_id) & (v.valid_from.isna() | (v.valid_from.dt.tz_localize(None) <= t))]
        if cand.empty:
            assert row.driver_name is None
        else:
            best = cand.sort_values("version").iloc[-1]
            assert row.driver_name == best.driver_name and row.license_plate == best.license_plate
