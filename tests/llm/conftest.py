import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import make_edge_case_rows
from tests.support import read_rows


@pytest.fixture(scope="session")
def corpus_dir(data_root, tmp_path_factory) -> str:
    """Copy the smallest realistic dataset to a temporary folder, appending edge-case rows to the documents."""
    folder = tmp_path_factory.mktemp("corpus")
    for name in ("documents", "embeddings", "benchmark", "labels"):
        table = pq.read_table(data_root / "sf0.001" / f"{name}.parquet")
        if name == "documents":
            edge_cases = [
                {"doc_id": doc_id, "text": text}
                for doc_id, text in make_edge_case_rows()
            ]
            table = pa.concat_tables(
                [table, pa.Table.from_pylist(edge_cases, table.schema)]
            )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="session")
def corpus_rows(corpus_dir) -> list[tuple]:
    return [(row["doc_id"], row["text"]) for row in read_rows(corpus_dir, "documents")]
