import pytest

from tests.llm.corpora import DOCUMENTS_SCHEMA, edge_case_rows, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus") / "odd")
    with_conflicting_columns(
        spark.createDataFrame(edge_case_rows(), DOCUMENTS_SCHEMA)
    ).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
