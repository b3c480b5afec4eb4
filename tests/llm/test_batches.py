import os
import uuid

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

from strataline.llm import text
from strataline.llm.corpus import configure_small_batches
from strataline.llm.text import (
    ENCODE_BATCH_BYTES,
    WordEncodingCache,
    encode_by_word,
    broadcast_cached_model,
)


def test_configure_small_batches_limits_arrow_batch_size_and_preserves_overrides(spark):
    def measure_batches(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    def batch_size_per_row(texts: pa.Array) -> pa.Array:
        return pa.array([texts.nbytes] * len(texts))

    session = spark.newSession()
    session.conf.set("spark.sql.parquet.columnarReaderBatchSize", "77")
    configure_small_batches(session)
    assert session.conf.get("spark.sql.parquet.columnarReaderBatchSize") == "77"
    texts = session.range(2_000, numPartitions=1).selectExpr(
        "rpad(id, 10000, 'x') AS text"
    )
    for sizes in (
        texts.mapInArrow(measure_batches, "size long"),
        texts.select(F.arrow_udf(batch_size_per_row, "long")("text")),
    ):
        assert max(size for (size,) in sizes.collect()) < ENCODE_BATCH_BYTES


def test_model_is_built_once_per_worker(spark):
    get_model = broadcast_cached_model(
        spark, b"model", lambda content: f"{content.decode()} {uuid.uuid4()}"
    )

    def report_worker_model(batches):
        return (
            pa.record_batch({"worker": [os.getpid()], "model": [get_model()]})
            for _ in batches
        )

    tasks = (
        spark.range(32, numPartitions=32)
        .mapInArrow(report_worker_model, "worker long, model string")
        .collect()
    )
    assert len(set(tasks)) == len({task.worker for task in tasks}) and tasks[
        0
    ].model.startswith("model ")


def test_word_encodings_are_cached_until_cache_is_full(spark, monkeypatch):
    cache, cache_misses = WordEncodingCache(spark), []

    def encode_as_bytes(words):
        cache_misses.extend(words.to_pylist())
        return pa.array(
            [list(word.encode()) for word in words.to_pylist()], pa.list_(pa.int32())
        )

    def round_trip(line):
        (ids,) = encode_by_word(
            pc.ascii_split_whitespace(pa.array([line])),
            cache.remembering(encode_as_bytes),
        ).to_pylist()
        return bytes(ids).decode()

    assert [round_trip(line) for line in ("a bb a", "ccc bb d a")] == [
        "abba",
        "cccbbda",
    ]
    monkeypatch.setattr(text, "MEMO_BYTES", 0)
    assert [round_trip(line) for line in ("e d e", "bb e")] == ["ede", "bbe"]
    assert cache_misses == ["a", "bb", "ccc", "d", "e", "e"]
