import pytest


@pytest.fixture()
def docs(spark):
    """Builds documents from (doc_id, text) or (doc_id, text, source), with a column that operators might use themselves."""

    def build(rows):
        rows = [(*row, None)[:3] + (f"own-{row[0]}",) for row in rows]
        return spark.createDataFrame(rows, "doc_id bigint, text string, source string, size string")

    return build
