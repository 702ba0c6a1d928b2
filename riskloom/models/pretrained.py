"""Batch inference with a pretrained sequence classifier that has been exported to ONNX."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from riskloom.functions.classes import CLASSES
from riskloom.functions.numeric import finite
from riskloom.operators.keyed import repartition_for_compute

MAX_TOKENS = 512
# Limit the size because the model files are broadcast. BERT-base takes about half of this.
MAX_MODEL_BYTES = 1_000_000_000

# Files that make up an exported model.
NETWORK_FILE = "model.onnx"
TOKENIZER_FILE = "tokenizer.json"
CONFIG_FILE = "config.json"
# Maps the standard ONNX input names to the corresponding attributes of a tokenizer encoding.
_INPUT_TO_ENCODING_ATTR = {
    "input_ids": "ids",
    "attention_mask": "attention_mask",
    "token_type_ids": "type_ids",
}
# A text that any working model can score.
_HEALTH_CHECK_TEXT = "Results are out"

Predictor = Callable[[Sequence[str]], np.ndarray]


@dataclass(frozen=True)
class PretrainedModel:
    """A model that each Python worker loads once, by calling ``load``, and reuses for batch inference."""

    load: Callable[[], Predictor]
    class_order: Sequence[str]
    batch_size: int = 32

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, class_order: Sequence[str] | None = None
    ) -> "PretrainedModel":
        """Load an exported model from a folder that Spark can read.

        Class order varies between models, so it is read from the model's configuration unless
        ``class_order`` is given.
        """
        files_df = spark.read.load(
            f"{folder}/{{{NETWORK_FILE},{TOKENIZER_FILE},{CONFIG_FILE}}}", "binaryFile"
        )
        if files_df.agg(F.sum("length")).first()[0] > MAX_MODEL_BYTES:
            raise ValueError(
                f"The model in {folder} is larger than {MAX_MODEL_BYTES} bytes"
            )
        files = {
            name: bytes(content)
            for name, content in files_df.select(
                "_metadata.file_name", "content"
            ).collect()
        }
        if class_order is None:
            labels = json.loads(files[CONFIG_FILE])["id2label"]
            class_order = [labels[index] for index in sorted(labels, key=int)]
        return cls(
            partial(_load_network, spark.sparkContext.broadcast(files)), class_order
        )

    def logits(self, texts: DataFrame) -> DataFrame:
        """Replace the ``text`` column with ``logits``, which is null where inference fails."""
        load = self.load
        inference_udf = predict_batch_udf(
            lambda: _with_failure_isolation(load()),
            return_type=ArrayType(DoubleType()),
            batch_size=self.batch_size,
        ).asNondeterministic()
        keys = texts.drop("text").columns
        # Batch texts of similar length together to reduce padding.
        sorted_df = repartition_for_compute(texts, keys).sortWithinPartitions(
            F.length("text")
        )
        logits_df = sorted_df.select(*keys, inference_udf("text").alias("logits"))
        all_finite = F.forall("logits", lambda logit: finite(logit).isNotNull())
        return logits_df.withColumn("logits", F.when(all_finite, F.col("logits")))


def _with_failure_isolation(predict: Predictor) -> Predictor:
    """Wrap ``predict`` to bisect a failing batch and return NaN for only the texts that fail.

    If the health check text also fails, the model itself is broken, so the error propagates and fails the job.
    """

    def safe_predict(texts: Sequence[str]) -> np.ndarray:
        try:
            return np.asarray(predict(list(texts)), float)
        except Exception:
            if len(texts) == 1:
                predict([_HEALTH_CHECK_TEXT])
                return np.full((1, len(CLASSES)), np.nan)
            middle = len(texts) // 2
            return np.concatenate(
                [safe_predict(texts[:middle]), safe_predict(texts[middle:])]
            )

    return safe_predict


def _load_network(files: Broadcast) -> Predictor:
    import onnxruntime
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(files.value[TOKENIZER_FILE])
    tokenizer.enable_truncation(MAX_TOKENS)
    tokenizer.enable_padding(**((tokenizer.padding or {}) | {"length": None}))
    options = onnxruntime.SessionOptions()
    # Spark already runs one task per core.
    options.intra_op_num_threads = 1
    session = onnxruntime.InferenceSession(
        files.value[NETWORK_FILE],
        options,
        providers=onnxruntime.get_available_providers(),
    )
    inputs = {
        node.name: _INPUT_TO_ENCODING_ATTR[node.name] for node in session.get_inputs()
    }

    def predict(texts: Sequence[str]) -> np.ndarray:
        encodings = tokenizer.encode_batch(texts)
        feed = {
            name: np.array([getattr(enc, attr) for enc in encodings], np.int64)
            for name, attr in inputs.items()
        }
        return session.run(None, feed)[0]

    if predict([_HEALTH_CHECK_TEXT]).shape != (1, len(CLASSES)):
        raise ValueError(f"The model doesn't give {len(CLASSES)} logits per text")
    return predict
