"""Memory retained between jobs by a reused Python worker."""

import os
import weakref
from pathlib import Path

import pyarrow as pa
from pyspark.sql import functions as F

from wardlight.llm.batches import map_texts
from wardlight.llm.queries import TOKENIZER_NAME
from wardlight.llm.tokenizing import get_shared_encoder


def test_encoder_is_cached_per_job_and_released_before_other_work(spark, monkeypatch):
    tokenizer_definition = Path(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME).read_text(
        encoding="utf-8"
    )
    encoder_ref = weakref.ref(get_shared_encoder("job", tokenizer_definition))
    assert get_shared_encoder("job", tokenizer_definition) is encoder_ref()

    # Simulate the worker by running the UDF on a single batch in this process.
    monkeypatch.setattr(
        F, "arrow_udf", lambda batch_fn, _: lambda _: batch_fn(pa.array(["some text"]))
    )
    is_released = map_texts(
        lambda texts: pa.array([encoder_ref() is None]), "text", pa.bool_()
    )
    assert is_released.to_pylist() == [True]
