"""CSV loading by header name, and the risk-level classifier on data with a known signal."""

from __future__ import annotations

import random

from sentinela.plans.risk_model import fit_risk_model, held_out_accuracy, score_events
from sentinela.schemas import EVENT_SCHEMA, INCIDENT_COLUMNS
from sentinela.sources.incidents import read_incident_csv


def test_csv_binds_columns_by_header_name(spark, scratch):
    import os

    first = f"{scratch}/a"
    second = f"{scratch}/b"
    os.makedirs(first)
    os.makedirs(second)
    with open(f"{first}/part.csv", "w", encoding="utf-8") as fh:
        fh.write("CANTIDAD,HORA_HECHO,MUNICIPIO,DEPARTAMENTO,EXTRA\n")
        fh.write('3,08:10,"BOGOTÁ, D.C.", EL PÁRAMO ,x\n')
        fh.write('x,09:15,"dice ""hola""",,y\n')
    with open(f"{second}/part.csv", "w", encoding="utf-8") as fh:
        fh.write("DEPARTAMENTO,MUNICIPIO,FECHA_HECHO,HORA_HECHO,GENERO,GRUPO_ETARIO,ARMA_MEDIO,ZONA,CANTIDAD\n")
        fh.write("ALTIPLANO CENTRAL,SAN JOSÉ DE BOGOTÁ,2024-03-05,07:00,MASCULINO,ADULTOS,ARMA DE FUEGO,URBANA,1\n")
    got = read_incident_csv(spark, [first, second])
    assert got.columns == INCIDENT_COLUMNS
    records = sorted((tuple(r) for r in got.collect()), key=str)
    assert ("ALTIPLANO CENTRAL", "SAN JOSÉ DE BOGOTÁ", "2024-03-05", "07:00", "MASCULINO", "ADULTOS",
            "ARMA DE FUEGO", "URBANA", 1) in records
    assert (" EL PÁRAMO ", "BOGOTÁ, D.C.", None, "08:10", None, None, None, None, 3) in records
    assert (None, 'dice "hola"', None, "09:15", None, None, None, None, None) in records


def test_files_of_one_folder_are_bound_by_their_own_headers(spark, tmp_path):
    (tmp_path / "a b.csv").write_text("MUNICIPIO,DEPARTAMENTO,EXTRA\nTown A,Dept A,x\n")
    (tmp_path / "c.csv").write_text("DEPARTAMENTO,MUNICIPIO,CANTIDAD\nDept C,Town C,4\n")
    (tmp_path / "d.csv").write_text("DEPARTAMENTO,MUNICIPIO,CANTIDAD\nDept D,Town D,5\n")
    (tmp_path / "empty.csv").write_text("")
    got = read_incident_csv(spark, str(tmp_path)).select("DEPARTAMENTO", "MUNICIPIO", "CANTIDAD")
    assert sorted(tuple(r)[:2] for r in got.collect()) == [(f"Dept {x}", f"Town {x}") for x in "ACD"]
    assert got.agg({"CANTIDAD": "sum"}).first()[0] == 9


def test_csv_header_with_byte_order_mark(spark, scratch):
    import os

    folder = f"{scratch}/bom"
    os.makedirs(folder)
    with open(f"{folder}/part.csv", "w", encoding="utf-8-sig") as fh:
        fh.write("DEPARTAMENTO, MUNICIPIO ,CANTIDAD\n")
        fh.write("EL PÁRAMO,SANTA ROSA, 2\n")
        fh.write("EL PÁRAMO,SANTA ROSA,1.5\n")
    got = [tuple(r) for r in read_incident_csv(spark, folder).collect()]
    assert got == [("EL PÁRAMO", "SANTA ROSA", None, None, None, None, None, None, 2),
                   ("EL PÁRAMO", "SANTA ROSA", None, None, None, None, None, None, None)]


def _labelled_readings(spark, n=3000):
    # Made-up readings whose risk follows the event type, for a learnable signal.
    rnd = random.Random(3)
    risk_of = {"HURTO_PERSONA": "BAJO", "HURTO_VEHICULO": "MEDIO", "ALERTA_SEGURIDAD": "ALTO", "EMERGENCIA_MEDICA": "CRITICO"}
    types = list(risk_of)
    data = []
    for i in range(n):
        t = rnd.choice(types)
        risk = risk_of[t] if rnd.random() < 0.9 else rnd.choice(list(risk_of.values()))
        spelled = rnd.choice([risk, risk.lower(), f" {risk}"])
        data.append((i % 50, 1709510400 + i, f"2024-03-04 {i % 24:02d}:00:00", "D", None, t, "URBANA",
                     1.0, -70.0, spelled, rnd.choice([20.0, None, -999.0]), 50.0))
    data.append((1, 1709510400, None, None, None, None, None, None, None, None, None, None))
    return spark.createDataFrame(data, EVENT_SCHEMA)


def test_classifier_learns_a_clear_signal(spark):
    readings = _labelled_readings(spark)
    assert held_out_accuracy(readings) > 0.85


def test_classifier_scores_every_event(spark):
    readings = _labelled_readings(spark, 500)
    model = fit_risk_model(readings)
    scored = score_events(model, readings, ["sensor_id", "tipo_evento"])
    assert scored.count() == readings.count()
    assert scored.where("prediccion IS NULL OR probabilidad < 0 OR probabilidad > 1").count() == 0


def test_classifier_beats_the_majority_class_on_readings(spark, sf001):
    from pyspark.sql import functions as F

    from sentinela.plans.risk_model import normalized_risk

    readings = spark.read.parquet(f"{sf001}/sensor_readings.parquet")
    labelled = readings.withColumn("_known", normalized_risk()).where(F.col("_known").isNotNull())
    majority = labelled.groupBy("_known").count().agg(F.max("count")).first()[0] / labelled.count()
    assert held_out_accuracy(readings) > majority + 0.03


def test_csv_quoted_empty_is_text_and_unquoted_empty_is_null(spark, scratch):
    import os

    folder = f"{scratch}/empties"
    os.makedirs(folder)
    with open(f"{folder}/part.csv", "w", encoding="utf-8") as fh:
        fh.write("DEPARTAMENTO,MUNICIPIO,FECHA_HECHO,CANTIDAD\n")
        fh.write('"",,"",\n')
    got = tuple(read_incident_csv(spark, folder).first())
    assert got == ("", None, "", None, None, None, None, None, None)


def test_classifier_query_scores_every_topic_record(spark, sf001):
    from sentinela.plans.risk_model import risk_level_classifier

    scored = risk_level_classifier(spark, sf001)
    assert scored.columns == ["partition", "offset", "sensor_id", "tipo_evento", "nivel_riesgo", "nivel_canonico",
                              "prediccion", "probabilidad"]
    messages = spark.read.parquet(f"{sf001}/sensor_messages.parquet")
    assert scored.count() == messages.count()
    assert scored.where("prediccion IS NULL").count() == 0


def test_finding_csv_layouts_takes_no_more_jobs_for_more_files(spark, tmp_path):
    def jobs(files: int) -> int:
        folder = tmp_path / str(files)
        folder.mkdir()
        for i in range(files):
            header = "MUNICIPIO,DEPARTAMENTO" if i % 2 else "DEPARTAMENTO,MUNICIPIO"
            (folder / f"{i}.csv").write_text(f"{header}\n{i},x\n", encoding="utf-8")
        spark.sparkContext.setJobGroup(f"csv {files}", "")
        df = read_incident_csv(spark, str(folder))
        spark.sparkContext.setJobGroup("other", "")
        assert df.count() == files and df.where("DEPARTAMENTO = 'x'").count() == files // 2
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"csv {files}"))

    assert jobs(2) == jobs(30)
