"""Table access and settings shared by the built-in queries and the corpus pipeline."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ledgerlight.llm.mixing import MixConfig
from ledgerlight.sources import folders

MIX_CONFIG = MixConfig(weights=(5, 2, 1), volume=1.5, max_epochs=2)
COUNTING_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(folders.join(data_dir, f"{name}.parquet"))


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a vocabulary file's path. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name))
