"""The batch reports over a handful of incidents whose results can be worked out by hand."""

from __future__ import annotations

import pytest

from sentinela.plans import batch_report as B
from sentinela.plans import incident_reports as R
from sentinela.schemas import INCIDENT_COLUMNS

# Made up for the tests: band limits in the hours, one town name in two departments, tied counts,
# and a last row without a department, which cleaning drops. Each row occurs as often as its first number says.
INCIDENTS = [
    (3, "NORTE", "VILLA SOL", "2023-05-01", "05:59", "FEMENINO", "ADULTOS", "PIEDRA", "RURAL"),
    (3, "SUR", "VILLA SOL", "2023-05-02", "06:00", "MASCULINO", "JOVENES", "PIEDRA", "URBANA"),
    (2, "SUR", "PUERTO LUNA", "2023-05-03", "11:59", "MASCULINO", "ADULTOS", "MOTO", "URBANA"),
    (1, "ESTE", "ALTO MAR", "2023-05-04", "18:00", "NO REPORTA", "ADULTOS", "MOTO", "URBANA"),
    (1, "OESTE", "BAJO MAR", "2023-05-06", "22:00", "FEMENINO", "JOVENES", "MOTO", "RURAL"),
    (2, None, "ALTO MAR", "2023-05-04", "12:00", "FEMENINO", "ADULTOS", "MOTO", "URBANA"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("incidents"))
    rows = [(*row, 1) for times, *row in INCIDENTS for _ in range(times)]
    spark.createDataFrame(rows, INCIDENT_COLUMNS).write.parquet(f"{path}/incident_reports.parquet")
    return path


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_audit_and_places(spark, folder):
    assert _rows(R.cleaning_audit_report(spark, folder)) == [(12, 2, 10)]
    assert _rows(R.top_departments(spark, folder))[:2] == [("SUR", 5), ("NORTE", 3)]
    towns = {(town, department): n for town, department, n in _rows(R.top_municipalities(spark, folder))}
    assert towns[("VILLA SOL", "NORTE")] == towns[("VILLA SOL", "SUR")] == 3


def test_shares_and_weekdays(spark, folder):
    assert _rows(R.share_by_zone(spark, folder)) == [("URBANA", 6, 60.0), ("RURAL", 4, 40.0)]
    assert set(_rows(R.share_by_time_band(spark, folder))) == {("MAÑANA", 5, 50.0), ("MADRUGADA", 4, 40.0), ("NOCHE", 1, 10.0)}
    assert _rows(R.count_by_weekday(spark, folder)) == [(2, 3), (3, 3), (4, 2), (5, 1), (7, 1)]


def test_batch_job(spark, folder):
    stacked = B.batch_incident_report(spark, folder)
    assert stacked.where("REPORTE = 'share_by_zone'").count() == 2
    assert stacked.where("REPORTE = 'dataset_overview'").first()["TOTAL"] == 10
