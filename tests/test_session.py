"""Jobs bring the session settings they rely on."""

from sensorlake import jobs
from sensorlake.session import SQL_SETTINGS


def test_job_configures_a_new_session(spark, small):
    fresh = spark.newSession()
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    assert fresh.conf.get(key) != SQL_SETTINGS[key]
    jobs.zip_members(fresh, small)
    assert {k: fresh.conf.get(k) for k in SQL_SETTINGS} == SQL_SETTINGS
