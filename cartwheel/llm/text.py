"""Words, word hashes and written intermediate tables shared by the text operators.

A word is a run of characters other than the six ASCII white-space characters,
which is exactly how ``bytes.split()`` cuts UTF-8 text.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.session import run_folder
from cartwheel.sources.tables import table_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` stored as a table in the shared work folder and read back, so later steps never recompute it."""
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def carried(names: list[str]) -> Column:
    """Columns that an operator hands on unseen, as one struct, so that their names cannot meet its own."""
    return F.struct(*[F.col(f"`{name}`") for name in names]).alias("_kept")


class WordHashes(dict):
    """XXH64 of words, remembered per task; emptied when ``limit`` distinct words are held."""

    def __init__(self, limit: int = 400_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def window_codes(ids: np.ndarray, width: int) -> np.ndarray:
    """One integer per window of ``width`` items; equal codes mean equal windows, with no collisions."""
    codes = np.unique(ids, return_inverse=True)[1]
    span = int(codes.max(initial=0)) + 1
    single, out = codes, codes[: max(0, len(ids) - width + 1)]
    reach = span
    for k in range(1, width):
        if reach * span >= 2**63:
            out = np.unique(out, return_inverse=True)[1]
            reach = int(out.max(initial=0)) + 1
        out = out * span + single[k : k + len(out)]
        reach *= span
    return out


def covered(starts: np.ndarray, width: int, length: int) -> np.ndarray:
    """Which of ``length`` positions lie in a window of ``width`` that begins at one of ``starts``."""
    steps = np.zeros(length + 1, np.int32)
    steps[starts] += 1
    np.subtract.at(steps, np.minimum(starts + width, length), 1)
    return np.cumsum(steps[:-1]) > 0
