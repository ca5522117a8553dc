"""The command-line jobs, run in-process on the test session."""

from __future__ import annotations

from sentinela.__main__ import main
from sentinela.plans import incident_reports as R
from sentinela.sources.messages import read_messages


def test_batch_report_job_writes_reports(spark, sf001, scratch):
    main(["batch-report", "--parquet", sf001, "--output", f"{scratch}/out"])
    reports = spark.read.parquet(f"{scratch}/out/reports")
    assert reports.select("REPORTE").distinct().count() == 10
    audit = spark.read.parquet(f"{scratch}/out/audit").first()
    assert tuple(audit) == tuple(R.cleaning_audit_report(spark, sf001).first())


def test_publish_job_writes_one_message_per_reading(spark, sf001, scratch):
    main(["publish", "--input", sf001, "--out", f"{scratch}/messages"])
    readings = spark.read.parquet(f"{sf001}/sensor_readings.parquet")
    assert spark.read.parquet(f"{scratch}/messages").count() == readings.count()


def test_monitor_job_runs_until_timeout(spark, sf001, scratch):
    read_messages(spark, sf001).write.parquet(f"{scratch}/topic")
    main(["monitor", "--files", f"{scratch}/topic", "--root", f"{scratch}/monitor", "--timeout", "25"])
    assert spark.read.parquet(f"{scratch}/monitor/eventos/output").count() == read_messages(spark, sf001).count()
    assert spark.streams.active == []


def test_batch_report_job_reads_csv(spark, sf001, scratch):
    from sentinela.sources.incidents import read_incidents

    incidents = read_incidents(spark, sf001)
    (
        incidents.write.option("header", True).option("quote", '"').option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(f"{scratch}/csv")
    )
    main(["batch-report", "--csv", f"{scratch}/csv", "--output", f"{scratch}/out"])
    from_csv = spark.read.parquet(f"{scratch}/out/reports").where("REPORTE = 'dataset_overview'").first()["TOTAL"]
    assert from_csv == R.dataset_overview(spark, sf001).first()["TOTAL_REGISTROS"]
