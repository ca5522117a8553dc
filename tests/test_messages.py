"""Encoding and decoding of keyed JSON sensor messages."""

from __future__ import annotations

import datetime
import json

from pyspark.sql import functions as F

from sentinela.schemas import DECODED_COLUMNS, EVENT_FIELDS, EVENT_SCHEMA
from sentinela.sources.tables import read_table
from sentinela.streaming.decode import (
    decode_messages,
    encode_events,
    key_payload_mismatch,
    malformed_messages,
    risk_alerts,
)

T0 = datetime.datetime(2024, 3, 4, 10, 0, 0)


def _messages(spark, values, keys=None):
    keys = keys or [b"HURTO_PERSONA"] * len(values)
    data = [
        (k, v if v is None else (v.encode() if isinstance(v, str) else v), "t", 0, i, T0, 0)
        for i, (k, v) in enumerate(zip(keys, values))
    ]
    return spark.createDataFrame(
        data, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    )


# A made-up sensor event for the tests.
GOOD = {
    "sensor_id": 17, "timestamp": 1709546400, "datetime": "2024-03-04 05:00:00", "departamento": "BAHÍA GRANDE",
    "municipio": "EL LORICA", "tipo_evento": "HURTO_PERSONA", "zona": "URBANA", "latitud": 1.684026,
    "longitud": -78.109177, "nivel_riesgo": "ALTO", "temperatura": 23.45, "humedad": 74.71,
}


def test_decode_edge_cases(spark):
    values = [
        json.dumps(GOOD),  # escaped accents
        json.dumps(GOOD, ensure_ascii=False),  # raw UTF-8
        json.dumps({**GOOD, "sensor_id": "17"}),  # text in a numeric field
        json.dumps({k: v for k, v in GOOD.items() if k != "temperatura"} | {"Temperatura": 20.0}),
        json.dumps({**GOOD, "firmware": "v2", "nota": "x" * 500}),  # extra members
        json.dumps({**GOOD, "temperatura": "N/A"}),
        json.dumps(GOOD)[:60],  # cut off mid-message
        "",
        None,
        b"\xff\xfe" + json.dumps(GOOD).encode(),  # not UTF-8
        "[1, 2]",
        json.dumps(GOOD) + " trailing",
    ]
    decoded = decode_messages(_messages(spark, values))
    assert decoded.columns == DECODED_COLUMNS
    got = decoded.collect()
    assert len(got) == len(values)
    assert got[0]["departamento"] == "BAHÍA GRANDE" and got[1]["departamento"] == "BAHÍA GRANDE"
    assert got[0]["sensor_id"] == 17 and abs(got[0]["temperatura"] - 23.45) < 1e-5
    assert got[2]["sensor_id"] is None and got[2]["departamento"] == "BAHÍA GRANDE"
    assert got[3]["temperatura"] is None and got[3]["humedad"] is not None
    assert got[4]["sensor_id"] == 17
    assert got[5]["temperatura"] is None and got[5]["humedad"] is not None
    for r in got[6:]:
        assert all(r[f] is None for f in EVENT_FIELDS)
        assert r["event_key"] == "HURTO_PERSONA" and r["kafka_timestamp"] == T0


def test_malformed_messages(spark):
    values = [json.dumps(GOOD), json.dumps({**GOOD, "sensor_id": "x"}), json.dumps(GOOD)[:30], "", None,
              b"\xff" + b"{}", "{}", "5"]
    got = [r["offset"] for r in malformed_messages(_messages(spark, values)).collect()]
    assert got == [2, 3, 4, 5, 7]


def test_key_payload_mismatch(spark):
    keys = [b"HURTO_PERSONA", b"ALERTA_SEGURIDAD", None, None, b""]
    values = [json.dumps(GOOD), json.dumps(GOOD), json.dumps({**GOOD, "tipo_evento": None}), "broken", json.dumps(GOOD)]
    decoded = decode_messages(_messages(spark, values, keys), keep=("partition", "offset"))
    got = [r["offset"] for r in key_payload_mismatch(decoded).collect()]
    assert got == [1, 4]


def test_alert_levels_are_exact(spark):
    levels = ["ALTO", "CRITICO", "alto", " ALTO", "ALTO ", "Critico", "CRÍTICO", None, "MEDIO"]
    values = [json.dumps({**GOOD, "nivel_riesgo": lv}) for lv in levels]
    got = [r["nivel_riesgo"] for r in risk_alerts(decode_messages(_messages(spark, values))).collect()]
    assert got == ["ALTO", "CRITICO"]


def test_encode_decode_round_trip_is_exact(spark, sf001):
    readings = read_table(spark, sf001, "sensor_readings")
    messages = encode_events(readings).withColumns(
        {"timestamp": F.lit(T0), "topic": F.lit("t"), "partition": F.lit(0), "offset": F.lit(0), "timestampType": F.lit(0)}
    )
    decoded = decode_messages(messages).select(*EVENT_FIELDS)
    assert decoded.schema == EVENT_SCHEMA
    assert decoded.exceptAll(readings.select(*EVENT_FIELDS)).count() == 0
    assert readings.exceptAll(decoded).count() == 0


def test_encode_key_null_when_empty(spark):
    df = spark.createDataFrame([("HURTO_PERSONA",), ("",), (None,)], "tipo_evento string")
    df = df.select("tipo_evento", *[F.lit(None).cast(f.dataType).alias(f.name) for f in EVENT_SCHEMA.fields if f.name != "tipo_evento"])
    got = [r["key"] for r in encode_events(df).collect()]
    assert got == [bytearray(b"HURTO_PERSONA"), None, None]
    payload = json.loads(encode_events(df).first()["value"])
    assert set(payload) == set(EVENT_FIELDS) and payload["sensor_id"] is None


def test_drop_redeliveries_with_a_hot_group_of_copies(spark):
    from sentinela.streaming.decode import drop_redeliveries

    hot = json.dumps(GOOD)
    values = [hot] * 500 + [json.dumps({**GOOD, "sensor_id": i}) for i in range(100, 120)] + [None, None, ""]
    messages = _messages(spark, values)
    got = drop_redeliveries(messages).select("key", "value", "timestamp")
    assert got.count() == messages.select("key", "value", "timestamp").distinct().count() == 23


def test_sensor_faults_and_risk_spellings(spark):
    from sentinela.streaming.windows import risk_spellings, sensor_faults

    payloads = [
        {**GOOD, "temperatura": -999.0},
        {**GOOD, "temperatura": None},
        {**GOOD, "temperatura": "N/A", "humedad": None},
        {k: v for k, v in GOOD.items() if k != "temperatura"},
        {**GOOD, "nivel_riesgo": "alto"},
        {**GOOD, "nivel_riesgo": "CRÍTICO"},
        {**GOOD, "nivel_riesgo": " ALTO"},
        {**GOOD, "nivel_riesgo": "Critico"},
    ]
    events = decode_messages(_messages(spark, [json.dumps(p) for p in payloads]))
    faults = sensor_faults(events).first().asDict()
    assert faults == {"sensor_id": 17, "total_eventos": 8, "temp_falla": 1, "temp_ausente": 3,
                      "humedad_ausente": 1, "PORCENTAJE_FALLA": 50.0}
    spellings = {r["nivel_riesgo"]: (r["nivel_canonico"], r["es_canonico"], r["total_eventos"])
                 for r in risk_spellings(events).collect()}
    assert spellings == {"ALTO": ("ALTO", True, 4), "alto": ("ALTO", False, 1), "CRÍTICO": ("CRITICO", False, 1),
                         " ALTO": ("ALTO", False, 1), "Critico": ("CRITICO", False, 1)}


def _python_malformed(value) -> bool:
    if value is None or len(value) == 0:
        return True
    try:
        return not isinstance(json.loads(bytes(value).decode("utf-8")), dict)
    except (UnicodeDecodeError, ValueError):
        return True


def test_malformed_messages_match_python_parser(spark, sf001):
    from sentinela.sources.messages import read_messages

    messages = read_messages(spark, sf001)
    expected = {(r["partition"], r["offset"]) for r in messages.collect() if _python_malformed(r["value"])}
    got = {(r["partition"], r["offset"]) for r in malformed_messages(messages).collect()}
    assert got == expected and len(got) > 0


def _python_field(value, kind):
    if kind == "int":
        ok = isinstance(value, int) and not isinstance(value, bool) and -(2**31) <= value < 2**31
        return value if ok else None
    if kind == "long":
        return value if isinstance(value, int) and not isinstance(value, bool) else None
    if kind == "float":
        return float(value) if isinstance(value, (int, float)) and not isinstance(value, bool) else None
    return value if isinstance(value, str) else None


def test_decoded_fields_match_python_parser(spark, sf001):
    from sentinela.sources.messages import read_messages

    kinds = {f.name: {"IntegerType()": "int", "LongType()": "long", "FloatType()": "float"}.get(str(f.dataType), "str")
             for f in EVENT_SCHEMA.fields}
    messages = read_messages(spark, sf001)
    decoded = {(r["partition"], r["offset"]): r for r in decode_messages(messages, keep=("partition", "offset")).collect()}
    checked = 0
    for m in messages.collect():
        got = decoded[(m["partition"], m["offset"])]
        payload = None if _python_malformed(m["value"]) else json.loads(bytes(m["value"]).decode("utf-8"))
        for name, kind in kinds.items():
            want = None if payload is None else _python_field(payload.get(name), kind)
            have = got[name]
            if kind == "float" and want is not None and have is not None:
                assert abs(have - want) <= 1e-6 * max(1.0, abs(want)), (m["offset"], name)
            else:
                assert have == want, (m["offset"], name, have, want)
            checked += 1
    assert checked == 12 * messages.count()


def test_only_one_strict_json_object_is_accepted(spark):
    # made-up payloads that are not one JSON object each, though a lenient parser reads some field
    bad = [
        '{"sensor_id":1}{"sensor_id":2}', '{"sensor_id":1} x}', "{'sensor_id':1}", '{"sensor_id":1,"temperatura":NaN}', '{"sensor_id":1}] }',
        '{"sensor_id":1},{"sensor_id":2}', '[{"sensor_id":1}]', "null", "17", " ", '{"sensor_id":1', '{"sensor_id":1}]',
    ]
    good = ['{"sensor_id":1,"temperatura":"NaN"}', ' {"sensor_id":1}\n', '{"sensor_id":1,"temperatura":"x"}']
    messages = _messages(spark, bad + good)
    assert sorted(r["offset"] for r in malformed_messages(messages).collect()) == list(range(len(bad)))
    decoded = decode_messages(messages, ["offset"]).select("offset", "sensor_id", "temperatura").collect()
    assert {r["offset"]: (r["sensor_id"], r["temperatura"]) for r in decoded} == {
        i: (None if i < len(bad) else 1, None) for i in range(len(bad + good))
    }
