"""Count the tokens that a byte-level BPE tokenizer makes of each document.

Byte-level BPE never merges across pre-tokens, so a text's token count is the
sum over its pre-tokens. Each task counts the pieces of a pre-token once, in
batches by the tokenizer's own library, and joins these counts to the
pre-tokens of every document it reads; token ids are dropped at once and
nothing is shuffled. Pre-tokens are cut at white space here; the library cuts
further where letters, digits and marks meet.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.llm.words import slices
from vidpulse.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
LIMIT = 1024
# Distinct pre-tokens whose counts a task remembers; beyond it starts anew.
REMEMBERED = 1_000_000

# Unicode's white space. A run before a word leaves its last character to the
# next pre-token; only a space becomes part of the word there.
_BLANK = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_PIECES = re.compile(f" ?[^{_BLANK}]+|[{_BLANK}]+(?![^{_BLANK}])|[{_BLANK}]+")


class PieceCounts(dict):
    """Token counts of pre-tokens, filled as they are met."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        special = [token["content"] for token in json.loads(tokenizer_json)["added_tokens"]]
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))) or r"(?!)")

    def count(self, text: str) -> int:
        """Tokens of ``text``; a special token's string is one token, as in the library."""
        parts = self.special.split(text)
        total = len(parts) - 1
        for part in parts:
            pieces = _PIECES.findall(part)
            new = [piece for piece in set(pieces) if piece not in self]
            if new:
                if len(self) + len(new) > REMEMBERED:
                    self.clear()
                    new = list(set(pieces))
                self.update(zip(new, map(len, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)), strict=True))
            total += sum(map(self.__getitem__, pieces))
        return total


def _checked(tokenizer_json: str) -> str:
    """The tokenizer's text, if its tokens can be counted by pre-token."""
    settings = json.loads(tokenizer_json)
    pre = settings["pre_tokenizer"] or {}
    plain = all(not (t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"]) for t in settings["added_tokens"])
    if pre.get("type") != "ByteLevel" or pre["add_prefix_space"] or not pre.get("use_regex", True) or settings["normalizer"] or not plain:
        raise ValueError("only byte-level tokenizers without normalizer or prefix space can be counted by pre-token")
    return tokenizer_json


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Per document: doc_id and n_tokens of the whole text, without begin or end tokens; null counts as empty.

    The driver reads the tokenizer's file (a few megabytes) and broadcasts it.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(_checked(file.read()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = PieceCounts(tokenizer.value)
        for batch in slices(batches):
            totals = [counts.count(text.as_py() or "") for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), batch.column(2), pa.array(totals, pa.int64())],
                                  names=["doc_id", "n_bytes", "n_tokens"])

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", size).mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 1,024 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return count_tokens(read_table(spark, tables_dir, "documents"), path).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > LIMIT).alias("over_limit"))
