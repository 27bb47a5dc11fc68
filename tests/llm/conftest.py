import shutil

import pyarrow.parquet as pq
import pytest

from starmart.llm.tables import BENCHMARK, DOCUMENTS
from starmart.sources.parquet import table_path
from tests.building import write_rows
from tests.llm.corpus import EDGE_CASE_ROWS


@pytest.fixture(scope="session")
def sample_rows(data_dir):
    """Return the sample documents as (doc_id, text) rows, followed by the edge cases."""
    columns = pq.read_table(table_path(data_dir, DOCUMENTS)).to_pydict()
    return [*zip(columns["doc_id"], columns["text"]), *EDGE_CASE_ROWS]


@pytest.fixture(scope="session")
def corpus_dir(data_dir, sample_rows, tmp_path_factory):
    """Create a directory with ``sample_rows`` as its documents table, plus the sample benchmark."""
    output_dir = str(tmp_path_factory.mktemp("corpus"))
    write_rows(table_path(output_dir, DOCUMENTS), DOCUMENTS, sample_rows)
    shutil.copyfile(table_path(data_dir, BENCHMARK), table_path(output_dir, BENCHMARK))
    return output_dir
