"""Documents made from the relational tables: ids, embedded names and validation."""

from __future__ import annotations

from sensorlens.model import load_model
from sensorlens.operators.migration import FIELDS
from sensorlens.plans import jobs
from sensorlens.sources.tables import current_table


def test_documents_refer_to_each_other(spark, odd):
    m = load_model(spark, odd)
    found = jobs.migrate_to_documents(spark, odd).toPandas()
    assert found["doc_id"].is_unique and found["doc_id"].str.fullmatch("[0-9a-f]{24}").all()
    names = {"observations": "observations"} | {c: c for c in FIELDS}
    for collection in names:
        assert (found["collection"] == collection).sum() == getattr(m, collection).count()
    documents = {c: g.set_index("source_id") for c, g in found.groupby("collection")}
    for child, parent, key in (
        ("municipalities", "zones", "zone_id"), ("municipalities", "departments", "department_id"),
        ("stations", "municipalities", "municipality_id"), ("observations", "stations", "station_id"), ("observations", "sensors", "sensor_id"),
    ):
        by_id = documents[parent].set_index("doc_id")["name"]
        own = documents[child]
        known = own[key].isin(by_id.index)
        assert known.any()
        assert (own.loc[known, key].map(by_id) == own.loc[known, key.replace("_id", "_name")]).all()
        # Without a parent, the old id stays.
        assert own.loc[~known, key.replace("_id", "_name")].isna().all()
        assert not own.loc[~known, key].dropna().isin(documents[parent].index).any()
    old = {r["station_id"]: r["municipality_id"] for r in m.stations.collect()}
    municipality = documents["municipalities"]["doc_id"]
    assert all(documents["stations"].loc[s, "municipality_id"] == municipality[str(k)] for s, k in old.items())


def test_only_valid_documents_are_stored(spark, odd):
    found = jobs.migrate_to_documents(spark, odd).toPandas()
    for collection, fields in FIELDS.items():
        own = found[found["collection"] == collection]
        valid = own[fields].notna().all(axis=1)
        for field in fields:
            if field.endswith("name") or field == "unit":
                valid &= own[field].str.len().fillna(0) >= (2 if field == "unit" else 3)
        if collection == "observations":
            valid &= own["value"].between(-100, 200)
        assert (own["stored"] == valid).all()
        stored = current_table(spark, f"documents/{collection}")
        assert stored.count() == valid.sum() and stored.columns == ["doc_id", *fields]
    assert current_table(spark, "documents/quarantine").count() == (~found["stored"]).sum() > 0
