import numpy as np
import pyarrow as pa
from pyspark.sql.functions import lit, repeat

from gaugeworks.llm.batches import map_texts
from gaugeworks.llm.tokens import Vocabulary
from tests.llm.samples import create_documents_df, generate_text


def test_map_texts_limits_batch_size_without_truncating(spark):
    def measure_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"bytes": [sum(map(len, batch["text"].to_pylist()))]})

    docs = spark.range(200, numPartitions=1).select(
        repeat(lit("x"), 100_000).alias("text")
    )
    sizes = [
        row.bytes
        for row in map_texts(docs, measure_batch_sizes, "bytes bigint").collect()
    ]
    assert sum(sizes) == 200 * 100_000
    assert max(sizes) <= 4 * 1024 * 1024


def test_low_memory_limit_does_not_change_token_ids(spark, token_ids):
    texts = [None, "", *(generate_text(n, 2_000) for n in range(9))]
    encoded = Vocabulary(memory_mb=0.01).encode(
        create_documents_df(spark, texts), "doc_id"
    )
    actual = [
        np.frombuffer(ids, "<u4").tolist() for _, ids in sorted(encoded.collect())
    ]
    assert actual == list(map(token_ids, texts))
