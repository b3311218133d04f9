"""Extraction from both payload layouts.  The bodies are made up for the test."""

from lakeline.sources.payload import extract

BODIES = [
    (1, '{"event_id": "7", "event_date": "2024-01-02", "amount_str": "1.50", "region_code": "us-x"}'),
    (2, '{"id": 9, "ts": "2024-06-01T10:15:00.000000Z", "amount": {"value": "2.00", "currency": "EUR"},'
        ' "region": "EU-X", "device": {"os": "ios", "app_version": "1.2"}, "tags": ["a", "a", "b"],'
        ' "amount_str": null}'),
    (3, '{"id": 10, "ts": "2024-06-01T11:00:00Z", "amount": {"value": "3.00", "currency": "USD"},'
        ' "region": "US-X", "device": null, "tags": []}'),
    (4, '{"event_id": "8", "event_date": "2024-01'),
    (5, '{"event_id": "9", "amount_str": "4.00", "amount_str": null}'),
    (6, '[1, 2]'),
    (7, '{"other": 1}'),
]


def test_layouts_and_fields(spark):
    df = spark.createDataFrame(BODIES, "record_id bigint, body string")
    got = {r["record_id"]: r for r in extract(df).collect()}
    assert [got[i]["layout"] for i in range(1, 8)] == [
        "flat", "nested", "nested", "invalid", "flat", "invalid", "invalid"]
    assert (got[1]["event_id"], got[1]["amount_str"], got[1]["region_code"]) == ("7", "1.50", "us-x")
    assert got[2]["event_id"] == "9" and got[2]["event_date"] == "2024-06-01"
    assert got[2]["amount_str"] == "2.00" and got[2]["currency"] == "EUR"
    assert got[2]["tags"] == ["a", "a", "b"] and got[2]["device_os"] == "ios"
    assert got[3]["device_os"] is None and got[3]["tags"] == []
    assert got[4]["event_id"] is None and got[4]["tags"] is None
    assert got[5]["event_id"] == "9" and got[5]["amount_str"] in ("4.00", None)


def test_fields_of_another_type_cost_the_line_nothing_else(spark):
    drifted = [
        (1, '{"id": 4, "ts": "2024-06-01T10:15:00Z", "amount": "2.50", "region": "EU-X", "device": "phone", "tags": "a"}'),
        (2, '{"id": "5", "amount": {"value": "7.10", "currency": 978}, "region": ["EU-X"], "device": [1], "tags": [1, "b", null]}'),
        (3, '{"event_id": 6, "event_date": "2024-02-03", "amount_str": 3, "region_code": null}'),
        (4, '{"id": 4} trailing'),
        (5, None),
        (6, ' {"id": null}\n'),
        (7, '{"id": 8, "amount": 12}'),
    ]
    got = {r["record_id"]: r for r in extract(spark.createDataFrame(drifted, "record_id bigint, body string")).collect()}
    assert [got[i]["layout"] for i in range(1, 8)] == ["nested", "nested", "flat", "invalid", "invalid", "nested", "nested"]
    assert (got[1]["event_id"], got[1]["event_date"], got[1]["region_code"]) == ("4", "2024-06-01", "EU-X")
    assert (got[1]["amount_str"], got[1]["device_os"], got[1]["tags"]) == (None, None, None)
    assert (got[2]["amount_str"], got[2]["currency"], got[2]["tags"]) == ("7.10", "978", ["1", "b", None])
    assert (got[3]["event_id"], got[3]["amount_str"]) == ("6", "3")
