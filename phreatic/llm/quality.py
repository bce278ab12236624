"""Document quality rules whose strictness follows the track record of the host.

1. Every document is measured (words, symbols, repeated lines and word triples, letters,
   capitals) and judged by two base rules and by softer rules.
2. Failures are counted per host. A host's failure rate is shrunk towards the rate of all
   hosts with a beta prior fitted to the hosts by moments, so few documents decide little.
3. The host's verdict is joined back. A document that breaks a base rule or two soft rules
   goes; one that breaks a single soft rule stays only on a trusted host. A document that
   breaks no rule always stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from phreatic.llm.rows import carried, small_batches, unpacked
from phreatic.llm.storage import stored
from phreatic.llm.words import Words, hash_words
from phreatic.sources.tables import table_path

SYMBOLS = b"#*$%&|<>"
#: Weight of the prior, in documents, where hosts do not differ beyond chance.
MOST_PRIOR_DOCUMENTS = 1000
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_letters", "n_capitals"]

_SYMBOL = np.isin(np.arange(256), np.frombuffer(SYMBOLS, dtype=np.uint8))
_CODE_POINT = (np.arange(256) & 0xC0) != 0x80
_CAPITAL = (np.arange(256) >= 65) & (np.arange(256) <= 90)
_LETTER = _CAPITAL | ((np.arange(256) >= 97) & (np.arange(256) <= 122)) | (np.arange(256) >= 0xC3)


@dataclass(frozen=True)
class Rules:
    """Limits of the rules. Shares are of words, of letters for capitals, of lines for none."""

    least_words: int = 50
    repeat_words: float = 0.5
    soft_repeat_words: float = 0.4
    symbols: float = 0.1
    duplicate_lines: float = 0.1
    capitals: float = 0.5
    shortest_mean_word: float = 2.0
    longest_mean_word: float = 20.0
    trusted_rate: float = 0.05


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(flags)])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def _repeated(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each key occurs again in its text, and whether it occurred before."""
    order = np.lexsort((keys, owners))
    same = (keys[order][1:] == keys[order][:-1]) & (owners[order][1:] == owners[order][:-1])
    again, before = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    before[order[1:]] = same
    again[order[1:]] = same
    again[order[:-1]] |= same
    return again, before


def _duplicate_lines(words: Words, text_bounds: np.ndarray) -> np.ndarray:
    """Lines with a word that equal an earlier line of the same text, white space included."""
    counts = np.zeros(len(words), dtype=np.int64)
    data = words.data.tobytes()
    for i, (start, end) in enumerate(zip(text_bounds[:-1].tolist(), text_bounds[1:].tolist(), strict=True)):
        lines = data[start:end].split(b"\n")
        if len(lines) > 1 and len(set(lines)) < len(lines):
            filled = [line for line in lines if line.split(None, 1)]
            counts[i] = len(filled) - len(set(filled))
    return counts


def measure(documents: DataFrame, host: str, keep_text: bool = True) -> DataFrame:
    """Host, counts and ``row``, all other columns, of each document; a NULL text has no words."""
    kept = carried(documents, F.col(host).alias("host"), "text")
    names = [name for name in kept.columns if keep_text or name != "text"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            parts = []
            for words in hash_words(batch.column("text")):
                data, bounds, owners = words.data, words.bounds, words.owners()
                triples, room = words.windows(3)
                again = np.zeros(len(triples), dtype=bool)
                again[room] = _repeated(triples[room], owners[room])[0]
                covered = again.copy()
                covered[1:] |= again[:-1]
                covered[2:] |= again[:-2]
                edges = words.text_bounds
                points = np.concatenate([[0], np.cumsum(_CODE_POINT[data])])
                parts.append(
                    np.stack(
                        [
                            np.diff(bounds),
                            _per_text(points[words.ends] - points[words.starts], bounds),
                            _per_text(_SYMBOL[data], edges),
                            _duplicate_lines(words, edges),
                            _per_text(covered, bounds),
                            _per_text(_LETTER[data], edges),
                            _per_text(_CAPITAL[data], edges),
                        ]
                    )
                )
            counts = np.concatenate(parts, axis=1) if parts else np.zeros((len(COUNTS), 0), dtype=np.int64)
            columns = [batch.column(name) for name in names]
            yield pa.record_batch([*columns, *map(pa.array, counts.astype(np.int64))], names=[*names, *COUNTS])

    fields = [kept.schema[name] for name in names]
    return kept.mapInArrow(count, T.StructType([*fields, *(T.StructField(c, T.LongType()) for c in COUNTS)]))


def judge(measured: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Add base_failed and soft_failed (how many soft rules a document breaks)."""
    words, letters = F.col("n_words"), F.col("n_letters")
    soft = [
        F.col("n_repeat_words") > rules.soft_repeat_words * words,
        F.col("n_symbols") > rules.symbols * words,
        F.col("n_dup_lines") > rules.duplicate_lines * words,
        F.col("n_capitals") > rules.capitals * letters,
        (F.col("word_chars") < rules.shortest_mean_word * words)
        | (F.col("word_chars") > rules.longest_mean_word * words),
    ]
    return measured.withColumns(
        {
            "base_failed": (words < rules.least_words) | (F.col("n_repeat_words") > rules.repeat_words * words),
            "soft_failed": sum((rule.cast("int") for rule in soft), F.lit(0)),
        }
    )


def host_rates(judged: DataFrame) -> DataFrame:
    """Documents, failures and shrunk failure rate of each host; a NULL host is a host.

    The beta prior has the mean and variance of the hosts' rates, less the variance that
    chance alone gives them. Hosts that agree fully get a prior worth a thousand documents.
    """
    failed = F.col("base_failed") | (F.col("soft_failed") > 0)
    hosts = stored(
        judged.groupBy("host").agg(
            F.count("*").alias("host_documents"), F.sum(failed.cast("long")).alias("host_failures")
        )
    )
    rate = F.col("host_failures") / F.col("host_documents")
    mean, spread, chance = hosts.agg(
        F.sum("host_failures") / F.sum("host_documents"), F.var_samp(rate), F.avg(1 / F.col("host_documents"))
    ).first()
    even = (mean or 0.0) * (1 - (mean or 0.0))
    variance = max((spread or 0.0) - even * (chance or 0.0), even / (MOST_PRIOR_DOCUMENTS + 1))
    strength = max(even / variance - 1, 1.0) if variance else MOST_PRIOR_DOCUMENTS
    shrunk = (F.col("host_failures") + strength * (mean or 0.0)) / (F.col("host_documents") + strength)
    return hosts.withColumn("host_rate", shrunk)


def with_verdicts(judged: DataFrame, rates: DataFrame, rules: Rules) -> DataFrame:
    """Add host_rate and ``kept`` to judged documents."""
    rates = rates.select("host", "host_rate")
    joined = judged.join(rates, judged["host"].eqNullSafe(rates["host"]), "left")
    allowed = F.when(rates["host_rate"] <= rules.trusted_rate, 1).otherwise(0)
    verdict = ~F.col("base_failed") & (F.col("soft_failed") <= allowed)
    return joined.withColumn("kept", verdict).drop("host")


def quality_verdicts(documents: DataFrame, host: str = "source", rules: Rules = Rules()) -> DataFrame:
    """Every row of ``documents`` without its text, with counts, host rate and ``kept``.

    An empty table gives an empty result. A caller's column with the name of a result is kept, and
    the result gets an underscore after its name.
    """
    judged = stored(judge(measure(documents, host, keep_text=False), rules))
    return unpacked(with_verdicts(judged, host_rates(judged), rules))


def good_documents(documents: DataFrame, host: str = "source", rules: Rules = Rules()) -> DataFrame:
    """The rows of ``documents`` that are kept, unchanged.

    Texts are measured twice, once to count per host and once to filter, so that no text is
    shuffled or stored.
    """
    rates = host_rates(judge(measure(documents, host, keep_text=False), rules))
    judged = judge(measure(documents, host), rules)
    return unpacked(with_verdicts(judged, rates, rules).where("kept").select("row", "text")).select(documents.columns)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict and counts of every document."""
    documents = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "source", "text")
    verdicts = quality_verdicts(documents)
    first = ["doc_id", *COUNTS[:5], "base_failed", "kept"]
    return verdicts.select(*first, "soft_failed", "host_rate")
