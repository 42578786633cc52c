"""Files that lack a declared column are refused instead of being read as NULLs."""

import pytest

from sessionscope import jobs
from sessionscope.sources import SCHEMAS, Telemetry
from tables import write_tables


def test_renamed_column_is_an_error(spark, tmp_path):
    root = write_tables(spark, str(tmp_path), {})
    assert jobs.ingest_telemetry(spark, root).count() == 0
    renamed = spark.createDataFrame([], SCHEMAS["requests"]).withColumnRenamed("blocking_session_id", "blocker")
    renamed.coalesce(1).write.mode("overwrite").parquet(f"{root}/requests.parquet")
    with pytest.raises(ValueError, match="requests.*blocking_session_id"):
        jobs.ingest_telemetry(spark, root)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_given_tables_have_every_column(spark, data_root, folder):
    t = Telemetry(spark, f"{data_root}/{folder}")
    t.check_columns()
    for name, schema in SCHEMAS.items():
        assert t.raw(name).columns == schema.fieldNames()
