"""Quality rules judged per host, with failure rates shrunk towards what is usual.

A single failed document says little about its host, and a host with three
documents may fail all of them by chance. Each rule's failures are added up per
host; a beta prior fitted to the hosts' own rates (method of moments) pulls the
rates of small hosts towards the mean; a host whose shrunken rate for any rule
passes the limit is rejected with all its documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.text import WordHashes, covered, window_codes, written

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SYMBOLS = b"#*$%&|<>"

#: Rule name to the SQL condition, over the counts, under which a document fails it.
RULES = {
    "thin_or_repetitive": "n_words < 50 OR 100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > word_chars",
    "duplicate_lines": "10 * n_dup_lines > n_words",
}


def count_text(text: str | None, hashes: WordHashes) -> tuple[int, int, int, int, int]:
    raw = (text or "").encode()
    words = raw.split()
    if not words:
        return 0, 0, len(raw) - len(raw.translate(None, SYMBOLS)), 0, 0
    spaces = len(raw) - sum(map(len, words))
    lines = [line for line in raw.split(b"\n") if line and not line.isspace()]
    repeated = 0
    if len(words) > 3:
        codes = window_codes(hashes.of(words), 3)
        _, place, times = np.unique(codes, return_inverse=True, return_counts=True)
        starts = np.flatnonzero(times[place] > 1)
        repeated = int(covered(starts, 3, len(words)).sum()) if len(starts) else 0
    return (len(words), len(text) - spaces, len(raw) - len(raw.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated)


def count_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    hashes = WordHashes()
    for batch in batches:
        rows = np.array([count_text(text.as_py(), hashes) for text in batch], np.int64).reshape(-1, len(COUNTS))
        yield pa.StructArray.from_arrays([pa.array(rows[:, k]) for k in range(len(COUNTS))], COUNTS)


def beta_prior(hosts: DataFrame, failures: str) -> Column:
    """Prior (a, b) fitted to the hosts' failure rates, as columns of a one-row frame.

    The spread of the rates beyond binomial noise sets the prior's weight
    ``a + b``, held between 2 and 10,000 documents.
    """
    rate = F.col(failures) / F.col("documents")
    mean = F.sum(failures) / F.sum("documents")
    noise = F.avg(1 / F.col("documents"))
    spread = F.coalesce(F.var_samp(rate), F.lit(0.0))
    usual = mean * (1 - mean)
    excess = spread - usual * noise
    weight = F.when(excess > 0, usual / excess - 1).otherwise(10_000.0)
    return F.struct(mean.alias("mean"), F.greatest(F.lit(2.0), F.least(F.lit(10_000.0), weight)).alias("weight"))


def judge_hosts(documents: DataFrame, host: str, rules: dict[str, str], limit: float) -> DataFrame:
    """One row per host: documents, shrunken failure rate per rule (``rate_<rule>``), and ``host_kept``."""
    fails = [F.sum(F.expr(f"CASE WHEN {rule} THEN 1 ELSE 0 END")).alias(f"_f_{name}") for name, rule in rules.items()]
    hosts = documents.groupBy(host).agg(F.count(F.lit(1)).alias("documents"), *fails)
    priors = hosts.agg(*[beta_prior(hosts, f"_f_{name}").alias(name) for name in rules]).first()
    rates = []
    for name in rules:
        mean, weight = (priors[name]["mean"] or 0.0, priors[name]["weight"] or 2.0) if priors[name] else (0.0, 2.0)
        rates.append(((F.col(f"_f_{name}") + mean * weight) / (F.col("documents") + weight)).alias(f"rate_{name}"))
    judged = hosts.select(host, "documents", *rates)
    return judged.withColumn("host_kept", F.greatest(*[F.col(f"rate_{n}") for n in rules], F.lit(0.0)) <= limit)


def apply_host_rules(documents: DataFrame, key: str = "doc_id", host: str = "source", text: str = "text",
                     rules: dict[str, str] | None = None, limit: float = 0.5) -> DataFrame:
    """Counts of every document, its own rule failure and the verdict with its host's.

    Returns key, the columns of ``COUNTS``, ``base_failed``, ``host_kept`` and
    ``kept``, one row per input row; other input columns are ignored. ``rules``
    must hold ``thin_or_repetitive``, which also rejects a document by itself.
    NULL and empty texts have no words and fail. Rows without a host form one
    host of their own.
    """
    rules = rules or RULES
    counts = F.arrow_udf(count_texts, "struct<" + ",".join(f"{name}: bigint" for name in COUNTS) + ">")
    counted = documents.select(F.col(key).alias("_key"), F.col(host).alias("_host"), counts(text).alias("_n"))
    counted = written(counted.select("_key", "_host", "_n.*"), "host-rules")
    hosts = judge_hosts(counted, "_host", rules, limit).select(F.col("_host").alias("_judged"), "host_kept")
    failed = F.expr(rules["thin_or_repetitive"])
    return (counted.join(hosts, F.col("_host").eqNullSafe(F.col("_judged")), "left")
            .select(F.col("_key").alias(key), *COUNTS, failed.alias("base_failed"), "host_kept",
                    (~failed & F.col("host_kept")).alias("kept")))
