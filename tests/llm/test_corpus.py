import pyarrow as pa
from pyspark.sql import functions as F

from pitwall.llm.corpus import ARROW_BATCH_BYTES, ARROW_BATCH_SETTING, map_texts

TEXT_BYTES = 100_000


def bytes_per_batch(session, num_texts: int, text_bytes: int = TEXT_BYTES) -> list[int]:
    def compute_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": [sum(map(len, batch["text"].to_pylist()))]})

    text = F.lpad(F.col("id").cast("string"), text_bytes, "a")
    df = session.range(num_texts, numPartitions=1).select(text.alias("text"))
    return [
        size for (size,) in map_texts(df, compute_batch_sizes, "size long").collect()
    ]


def test_processes_all_texts_in_size_limited_batches(spark):
    sizes = bytes_per_batch(spark.newSession(), 300)
    assert sum(sizes) == 300 * TEXT_BYTES
    assert max(sizes) <= ARROW_BATCH_BYTES + TEXT_BYTES


def test_does_not_split_text_exceeding_batch_limit(spark):
    assert (
        bytes_per_batch(spark.newSession(), 2, ARROW_BATCH_BYTES + 1)
        == [ARROW_BATCH_BYTES + 1] * 2
    )


def test_respects_session_batch_limit(spark):
    session = spark.newSession()
    session.conf.set(ARROW_BATCH_SETTING, str(4 * ARROW_BATCH_BYTES))
    assert bytes_per_batch(session, 300) == [300 * TEXT_BYTES]
