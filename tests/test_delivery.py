import io
import json
import urllib.error
import urllib.request
from collections import Counter
from itertools import product

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from edgewarden import Reader, read_store
from edgewarden.jobs.indexing import index_push_external
from edgewarden.search.delivery import Outbox
from edgewarden.search.documents import build_store_documents
from edgewarden.search.services import BulkHttpService, DeliveryError, deliver_partition
from tests.support.compare import assert_same_rows, make_df, query_duckdb
from tests.support.odd_tables import write_parquet_tables


def test_delivers_each_visible_element_once(spark, odd_dir, tmp_path):
    output = tmp_path / "with space"
    receipts = index_push_external(
        spark, odd_dir, batch_size=32, output=str(output)
    ).collect()
    delivered, ids = [], set()
    for file in (output / "drop").iterdir():
        lines = [json.loads(line) for line in file.read_bytes().splitlines()]
        ids |= {action["index"]["_id"] for action in lines[::2]}
        delivered += [
            (d["kind"], d["row_key"], len(d["fields"]), file.stem) for d in lines[1::2]
        ]
    expected_sql = (
        "SELECT kind, row_key, n_fields FROM index_documents WHERE moment = 'before'"
    )
    assert_same_rows(
        [row[:3] for row in delivered], query_duckdb(odd_dir, expected_sql)
    )
    assert_same_rows(
        receipts, [(kind, key, batch_id) for kind, key, _, batch_id in delivered]
    )
    assert len(ids) == len(delivered)
    assert max(Counter(row.batch_id for row in receipts).values()) == 32


def test_subsequent_deliveries_upsert_and_delete_all_or_selected_elements(
    spark, tmp_path
):
    output = tmp_path / "output"

    def deliver(run_name, vertices, selected=None):
        rows = [
            {"row_key": key, "visibility": label} for key, label in vertices.items()
        ]
        tables = {"store_vertices": rows, "store_edges": [], "user_auths": []}
        keys = selected and make_df(
            spark, product(["vertex"], selected), "kind STRING, row_key STRING"
        )
        data_dir = write_parquet_tables(tmp_path / run_name, tables)
        receipts = index_push_external(
            spark, data_dir, elements=keys, output=str(output)
        ).collect()
        files = {output / "drop" / f"{row.batch_id}.ndjson" for row in receipts}
        lines = [
            json.loads(line)
            for file in files
            for line in file.read_bytes().splitlines()
        ]
        indexed = {line["row_key"] for line in lines if "row_key" in line}
        deleted = {row.row_key for row in receipts} - indexed
        assert len(deleted) == sum("delete" in line for line in lines)
        return indexed, deleted

    assert deliver("first", {"a": "", "b": "", "c": ""}) == ({"a", "b", "c"}, set())
    updated_vertices = {"a": "", "c": "sealed", "d": ""}
    assert deliver("second", updated_vertices, ["b", "d", "x"]) == ({"d"}, {"b"})
    assert deliver("third", updated_vertices) == ({"a", "d"}, {"c"})


def test_delivery_resumes_after_failure(spark, odd_dir, tmp_path):
    delivery_log = tmp_path / "received.log"
    delivery_log.touch()

    class FailingService:
        def __init__(self, capacity):
            self.capacity = capacity

        def deliver(self, batch_id, payload):
            if len(delivery_log.read_text().split()) >= self.capacity:
                raise ConnectionError("the service is down")
            with delivery_log.open("a") as log:
                print(batch_id, file=log)

    documents = build_store_documents(read_store(spark, odd_dir), Reader()).repartition(
        3
    )
    outbox = Outbox(spark, str(tmp_path / "outbox"))
    outbox.stage(documents)
    with pytest.raises(StreamingQueryException, match="the service is down"):
        outbox.drain(FailingService(capacity=1), files_per_wave=1)
    outbox.stage(documents)
    receipts = outbox.drain(FailingService(capacity=3), files_per_wave=1)
    assert_same_rows(
        receipts.select("kind", "row_key"), documents.select("kind", "row_key")
    )
    assert len(set(delivery_log.read_text().split())) == 3


def test_splits_batches_by_max_bytes_and_flushes_final_batch():
    class Recorder(list):
        def deliver(self, batch_id, payload):
            self.append(payload)

    sent = Recorder()
    rows = {
        "kind": ["edge"] * 4,
        "row_key": list("abcd"),
        "request": [b"1", b"22", b"4444", b"1"],
    }
    receipts = list(
        deliver_partition([pa.record_batch(rows)], sent, max_documents=9, max_bytes=3)
    )
    assert sent == [b"122", b"4444", b"1"]
    assert [batch.num_rows for batch in receipts] == [2, 1, 1]


@pytest.fixture
def server(monkeypatch):
    """Mock a search server with a fake URL and canned responses."""
    calls, responses = [], []

    def fake_urlopen(request, timeout):
        calls.append(request.full_url.rsplit("/", 1)[1])
        response = responses.pop(0)
        if isinstance(response, Exception):
            raise response
        return io.StringIO(
            json.dumps({"items": [{"index": {"status": s}} for s in response]})
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    service = BulkHttpService(
        "http://search.invalid/", "store", attempts=4, first_pause_seconds=0
    )
    return service, calls, responses


def test_retries_transient_errors_then_flushes(server):
    service, calls, responses = server
    unavailable = urllib.error.HTTPError("", 503, "", {}, None)
    responses += [TimeoutError(), unavailable, [201, 429], [200], []]
    service.deliver("batch", b"")
    assert calls == ["_bulk"] * 4 + ["_flush"]


@pytest.mark.parametrize(
    ("answer", "n_calls"), [([201, 400], 1), ([429], 4), (TimeoutError(), 4)]
)
def test_delivery_fails_on_rejected_documents_or_exhausted_retries(
    server, answer, n_calls
):
    service, calls, responses = server
    responses += [answer] * 9
    with pytest.raises(DeliveryError):
        service.deliver("batch", b"")
    assert calls == ["_bulk"] * n_calls
