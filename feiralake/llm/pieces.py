"""SentencePiece encoding with reproducible subword sampling (Kudo, 2018), and lossless decoding."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, make_valid_utf8, xxhash64

from feiralake.llm.piece_lattice import Vocabulary
from feiralake.llm.runtime import prepare_workers, text_udf

# Larger slices contain more repeated words, which share a single forward pass.
_SLICE_BYTES = 1 << 20


def encode_pieces(
    docs: DataFrame,
    model_file: str,
    key_col: str = "doc_id",
    alpha: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Add `piece_ids`, sampled from all segmentations of the full `text` that the model allows.

    An `alpha` of 0 samples uniformly, and large values approach the most likely segmentation.
    Sampling is deterministic given the `key_col` value, `seed` and text, so it is stable across
    retries and repartitioning. Use a new `seed` for each epoch. Only the driver reads `model_file`.

    Text is not normalised, so it round-trips exactly. Null text produces null, and empty text an
    empty list. Null keys are treated like any other key, and duplicate rows get the same pieces.
    An existing `piece_ids` column is overwritten and other columns are preserved. Empty input
    produces an empty result.
    """
    spark = docs.sparkSession
    vocabulary = spark.sparkContext.broadcast(Vocabulary.load(model_file))

    def sample(texts: pa.Array, seeds: pa.Array) -> pa.Array:
        return vocabulary.value.sample(texts, seeds.to_numpy().view(np.uint64), alpha)

    sample_udf = text_udf(spark, sample, "array<int>", _SLICE_BYTES, once=True)
    return docs.withColumn(
        "piece_ids", sample_udf("text", xxhash64(key_col, lit(seed)))
    )


def decode_pieces(df: DataFrame, model_file: str, output: str = "text") -> DataFrame:
    """Decode `piece_ids` into the `output` column, overwriting it if it exists.

    A null list produces null. Null, control and unknown IDs are skipped, and byte pieces that form
    invalid UTF-8 are replaced with U+FFFD.
    """
    spark = df.sparkSession
    prepare_workers(spark)
    vocabulary = spark.sparkContext.broadcast(Vocabulary.load(model_file))

    @arrow_udf("binary")
    def decode(piece_ids: pa.Array) -> pa.Array:
        return vocabulary.value.decode(piece_ids)

    decoded = decode(col("piece_ids").cast("array<int>"))
    return df.withColumn(output, make_valid_utf8(decoded.cast("string")))
