"""Token counts of a corpus for every context limit, from one exact histogram.

Documents are encoded once and grouped by encoded length. Sums over the
histogram's tail then answer, for any limit, how many documents are longer,
how many tokens fit if each document is cut at the limit, and where quantiles
lie. The histogram has one row per distinct length, never one per document.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The split pattern that belongs to the rank files of byte-level BPE.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# White space the pattern splits by, in runs too long for its look-ahead: the
# tokenizer backtracks through such a run and fails at several 100,000 characters.
_LONG_SPACE = re.compile(r"(?<![^\S\x1c-\x1f])[^\S\x1c-\x1f]{10000,}")

_COUNTERS: dict[int, TokenCounter] = {}


class TokenCounter:
    """Encoded lengths under the ranks of a byte-level BPE vocabulary."""

    def __init__(self, rank_file: bytes):
        import tiktoken

        pairs = (line.split() for line in rank_file.splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self._split = tiktoken.Encoding("split", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._whole = tiktoken.Encoding("whole", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})

    def count(self, text: str) -> int:
        """Tokens of the whole text. A long run of white space is encoded as the
        one piece that the pattern makes of it: all of it at the end of a text,
        elsewhere all but its last character."""
        total = at = 0
        for run in _LONG_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text))
            total += len(self._split.encode_ordinary(text[at : run.start()]))
            total += len(self._whole.encode_ordinary(text[run.start() : end]))
            at = end
        return total + len(self._split.encode_ordinary(text[at:]))


def _counter(vocabulary: _Vocabulary) -> TokenCounter:
    """The counter of a broadcast rank file, built once per worker process."""
    if vocabulary.id not in _COUNTERS:
        _COUNTERS[vocabulary.id] = TokenCounter(vocabulary.value)
    return _COUNTERS[vocabulary.id]


class _Vocabulary:
    """A broadcast rank file with a name for the per-process cache."""

    def __init__(self, broadcast):
        self.id, self._broadcast = broadcast._jbroadcast.id(), broadcast

    def __getstate__(self):
        return {"id": self.id, "_broadcast": self._broadcast}

    @property
    def value(self) -> bytes:
        return self._broadcast.value


def token_counts(documents: DataFrame, text_column: str = "text", vocabulary: str | None = None) -> DataFrame:
    """`documents` with `n_tokens`, the encoded length of the whole text.

    `vocabulary` is a byte-level BPE rank file; by default the multilingual
    one in the folder that TOKENIZER_DIR names. The file is read where the job
    is submitted and sent to the executors. A null text has no tokens.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = _Vocabulary(documents.sparkSession.sparkContext.broadcast(file.read()))

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(ranks)
        for texts in batches:
            yield pd.Series([counter.count(text) if text else 0 for text in texts], dtype="int64")

    return documents.withColumn("n_tokens", count(F.col(text_column).cast("string")))


def length_histogram(counted: DataFrame) -> DataFrame:
    """n_tokens, n_documents: how many documents have each encoded length."""
    return counted.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("n_documents"))


def limit_totals(histogram: DataFrame) -> DataFrame:
    """One row per distinct length taken as a context limit.

    n_documents and n_tokens_total count documents of just that length and
    their tokens; n_longer those beyond the limit; tokens_within the tokens
    left when every document is cut at the limit; documents_share the share of
    documents that fit whole, so the q-quantile of length is the first limit
    whose share reaches q. The running sums go over distinct lengths only.
    """
    up_to = Window.orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = Window.orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    fitting, everything = F.sum("n_documents").over(up_to), F.sum("n_documents").over(total)
    tokens = F.col("n_tokens") * F.col("n_documents")
    return histogram.select(
        F.col("n_tokens").alias("context_limit"),
        "n_documents",
        tokens.alias("n_tokens_total"),
        (everything - fitting).alias("n_longer"),
        (F.sum(tokens).over(up_to) + F.col("n_tokens") * (everything - fitting)).alias("tokens_within"),
        (fitting / everything).alias("documents_share"),
    )


def length_quantiles(totals: DataFrame, shares: Sequence[float] = (0.5, 0.9, 0.99)) -> DataFrame:
    """share, n_tokens: the smallest length that so many documents stay within."""
    columns = [F.min(F.when(F.col("documents_share") >= share, F.col("context_limit"))) for share in shares]
    rows = F.array(*(F.struct(F.lit(s).alias("share"), c.alias("n_tokens")) for s, c in zip(shares, columns, strict=True)))
    return totals.agg(rows.alias("rows")).select(F.inline("rows"))
